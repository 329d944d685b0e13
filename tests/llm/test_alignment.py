"""Tokenizer alignment against plain Python over both libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import alignment
from ledgerflow.llm.alignment import RunHeap, align_tokenizers, pack, unpack
from ledgerflow.llm.tokens import byte_level_tokens
from ledgerflow.workspace import run_dir


def brute_alignment(rows: list[tuple]) -> list[tuple]:
    """``rows`` are (doc_id, text)."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes = byte_level_tokens(os.path.join(folder, "byte_bpe_50k.json"))
    docs = []
    for doc_id, text in rows:
        a, b = [], []
        if text:
            for i in a_model.encode(" " + text, add_special_tokens=False).ids:
                a.append((i, a_bytes[i]))
            for i in b_model.encode(text):
                piece = b_model.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
                a, b = [], []
        links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, 0, 0
        while i < len(a):  # the byte at max(end_a, end_b) is in tokens i and j
            links.append((a[i][0], b[j][0]))
            next_a, next_b = end_a + len(a[i][1]), end_b + len(b[j][1])
            if next_a <= next_b:
                groups[-1][0].append(a[i][0])
                i, end_a = i + 1, next_a
            if next_b <= next_a:
                groups[-1][1].append(b[j][0])
                j, end_b = j + 1, next_b
            if next_a == next_b:
                groups.append(([], []))
        docs.append((doc_id, len(a), len(b), groups[:-1], links))
    counts = Counter(pair for *_, links in docs for pair in links)
    best: dict[int, int] = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    out = []
    for doc_id, n_a, n_b, groups, links in docs:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((
            doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("run_bytes, task_pairs, task_runs", [(1 << 22, 4_000_000, 256), (20_000, 1000, 3)])
def test_alignment_of_the_documents(spark, medium, monkeypatch, run_bytes, task_pairs, task_runs):
    monkeypatch.setattr(alignment, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(alignment, "TASK_PAIRS", task_pairs)
    monkeypatch.setattr(alignment, "TASK_RUNS", task_runs)
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    got = align_tokenizers(docs, run_dir(spark, "test")).collect()
    assert sorted(map(tuple, got), key=str) == brute_alignment(docs.select("doc_id", "text").collect())


def test_odd_texts(spark):
    texts = [
        None, "", " ", "\n", "a", "a▁b", "<s> </s> <unk> <|endoftext|> <0x41>", "x\x00y", "é\U0001f600� 中文", "a  b", "a  b", "word " * 30_000,
        " " * 5000,
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "again"), (None, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block long")
    got = align_tokenizers(docs, run_dir(spark, "test")).collect()
    assert sorted(map(tuple, got), key=str) == brute_alignment(rows)
    assert align_tokenizers(docs.limit(0), run_dir(spark, "test")).count() == 0


def test_merged_runs_count_every_pair():
    random, heap, want = np.random.default_rng(1), RunHeap(), Counter()
    for _ in range(100):
        pairs = np.unique(random.integers(0, 500, random.integers(1, 200)))
        counts = random.integers(1, 2**40, len(pairs))
        want.update(dict(zip(pairs.tolist(), counts.tolist(), strict=True)))
        heap.push(pairs, counts)
    pairs, counts = heap.merged()
    assert (np.diff(pairs) > 0).all() and dict(zip(pairs.tolist(), counts.tolist(), strict=True)) == want


def test_packed_numbers_come_back():
    for values in ([], [0], [0, 0, 255, 256], [2**40, 1, 2**62]):
        assert unpack(pack(np.array(values, np.int64)), len(values)).tolist() == values
