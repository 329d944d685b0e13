"""Signatures and points of sets: which sets they bring together and which they keep apart."""

import numpy as np
import pytest

from ledgerflow.llm.near_duplicates import count_points, group_signatures, link_points

LEAST = (4, 5)


def _points(sets: list[np.ndarray]) -> tuple[np.ndarray, list[bytes]]:
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate([np.sort(s) for s in sets])
    return sizes, count_points(hashes, np.concatenate([[0], np.cumsum(sizes)])).to_pylist()


def _hashes(rng: np.random.Generator, n: int) -> np.ndarray:
    return rng.integers(0, 2**64, n, np.uint64)


def test_large_unrelated_sets_stay_apart():
    rng = np.random.default_rng(3)
    sizes, points = _points([_hashes(rng, n) for n in (5000, 6000, 9000, 9500, 12_000, 20_000)])
    assert link_points(sizes, points, LEAST) == []


def test_similar_sets_of_any_sizes_are_connected():
    rng = np.random.default_rng(4)
    for n in (1, 7, 130, 2050, 4100, 8200, 33_000):
        whole = _hashes(rng, n)
        parts = [whole, whole[: -(-n * 4 // 5)], whole[n // 5 :]]  # each 80 % of the first or more
        sizes, points = _points([*parts, _hashes(rng, 3 * n + 50)])
        group = {0}
        links = link_points(sizes, points, LEAST)
        for _ in links:
            group |= {x for link in links if group & set(link) for x in link}
        assert group >= {0, 1, 2}, n


def test_full_counts_lower_no_bound():
    same = np.full(5000, 16, np.uint64)  # made up: every hash in one group
    sizes, points = _points([same, np.append(same, same)])
    assert link_points(sizes, points, (1, 2))


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(6)
    for n in (25, 100, 250, 400, 1000):
        hashes = np.concatenate([np.sort(_hashes(rng, n)) for _ in range(60)])
        _, signatures, _ = group_signatures(hashes, np.arange(61) * n, LEAST)
        assert len(np.unique(signatures)) == len(signatures), n


@pytest.mark.parametrize("least", [(4, 5), (85, 100), (1, 2)])
def test_barely_similar_sets_share_as_many_signatures_as_stated(least):
    part, whole = least
    rng = np.random.default_rng(7)
    for n in [*range(1, 80), 113, 177, 178, 277, 400, 677, 1058]:
        for own in {0, (n - -(-n * part // whole)) // 2, n - -(-n * part // whole)}:
            # Of n hashes in all, one set lacks ``own`` and the other as many more as it may.
            both = _hashes(rng, n)
            a, b = np.sort(both[own:]), np.sort(both[: -(-n * part // whole) + own])
            rows, keys, shared = group_signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), least)
            assert len(np.intersect1d(keys[rows == 0], keys[rows == 1])) >= shared.max() >= 1, (n, own)
