"""Operators on text against plain Python, round trips and held-out texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import archives, chat, contamination, language, merkle, near_duplicates, packing, quality, repeats, toxicity
from ledgerflow.llm.words import find_words, shingles, text_blocks
from ledgerflow.workspace import run_dir

DOCS = "doc_id long, text string, lang string"


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests."""
    random_ = random.Random(seed)
    return " ".join("".join(random_.choices("abcdefghilmnorstu", k=random_.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs, empty texts, repeated rows, a long text and near copies."""
    base = prose(1, 200).split()
    near = " ".join([*base[:100], "changed", *base[101:]])
    rows = [
        (1, " ".join(base), "aa"), (2, near, "aa"), (3, prose(2, 200), None), (3, prose(2, 200), None), (4, None, "aa"),
        (5, "", "bb"), (6, "  \n\t", "bb"), (7, prose(3, 60_000), "bb"), (8, "One two", "bb"), (9, "one TWO", "bb"), (None, "x\ny", None),
    ]
    return spark.createDataFrame(rows, DOCS)


def brute_groups(rows, size, part, whole):
    sets = []
    for doc, text, _ in rows:
        words = (text or "").lower().split()
        sets.append((doc, {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1 if words else 0))}))
    group = [doc for doc, _ in sets]
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and whole * len(a & b) >= part * len(a | b) and None not in (group[i], group[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return sorted(((doc, len(s), g) for (doc, s), g in zip(sets, group, strict=True)), key=str)


@pytest.mark.parametrize("size, part, whole", [(4, 85, 100), (5, 4, 5)])
def test_near_duplicate_groups(spark, odd_docs, size, part, whole):
    found = near_duplicates.near_duplicate_groups(odd_docs, run_dir(spark, "test"), size=size, least=(part, whole))
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_groups(odd_docs.collect(), size, part, whole)


def test_similar_sets_share_signatures():
    random_ = np.random.default_rng(5)
    for n in (7, 20, 150, 900):
        a = random_.integers(0, 2**64, n, np.uint64)
        b = np.concatenate([a[: n - n * 8 // 100], random_.integers(0, 2**64, n * 8 // 100, np.uint64)])
        if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)):
            rows, keys, _ = near_duplicates.group_signatures(np.concatenate([np.sort(a), np.sort(b)]), np.array([0, n, 2 * n]), (85, 100))
            assert len(np.intersect1d(keys[rows == 0], keys[rows == 1])) >= 3


def one_word_edits(words):
    for i in range(len(words) + 1):
        yield [*words[:i], "added", *words[i:]]
        if i < len(words):
            yield [*words[:i], "changed", *words[i + 1 :]]
            yield [*words[:i], *words[i + 1 :]]


@pytest.mark.parametrize("size, part, whole", [(4, 85, 100), (5, 4, 5)])
def test_short_texts_share_as_many_signatures_as_stated(size, part, whole):
    similar = 0
    for n in range(8, 41):
        words = prose(300 + n, n).split()
        texts = pa.array([" ".join(words), *map(" ".join, one_word_edits(words))])
        (block,) = text_blocks(texts)
        hashes, at = shingles(find_words(block), size)
        rows, keys, least = near_duplicates.group_signatures(hashes, at, (part, whole))
        first, *others = (set(hashes[a:b].tolist()) for a, b in zip(at[:-1], at[1:], strict=True))
        for i, other in enumerate(others, 1):
            if whole * len(first & other) >= part * len(first | other):
                similar += 1
                assert len(np.intersect1d(keys[rows == 0], keys[rows == i])) >= max(least[0], least[i]) >= 1
    assert similar > 100


@pytest.mark.parametrize("size, part, whole", [(4, 85, 100), (5, 4, 5)])
def test_short_near_duplicates_link(spark, size, part, whole):
    texts = [prose(400 + i, 8 + i % 33).split() for i in range(50)]
    rows = [(2 * i + k, " ".join(words[: len(words) - k]), "aa") for i, words in enumerate(texts) for k in (0, 1)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), run_dir(spark, "test"), size=size, least=(part, whole))
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_groups(rows, size, part, whole)


def test_repeated_passages_go_from_later_documents(spark):
    passage = prose(9, 80)
    rows = [(i, f"{prose(20 + i, 40)} {passage} {prose(40 + i, 40)}", "aa") for i in range(4)]
    rows += [(10, prose(90, 100), "aa"), (11, None, "aa"), (12, "", "aa"), (None, "z", "aa")]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS), run_dir(spark, "test")).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        kept = got[doc]
        if doc in (1, 2, 3):
            assert " ".join(passage.split()[15:65]) not in kept["text"] and kept["removed_chars"] == len(text) - len(kept["text"])
            assert kept["text"].startswith(text[:150]) and kept["text"].endswith(text[-150:])
        else:
            assert kept["text"] == text and kept["removed_chars"] == 0


def test_phrases_of_many_documents_are_no_passage(spark):
    text = prose(600, 120).split()
    # Every run of 13 words is in some earlier document, none of 19 is.
    rows = [(i, " ".join([prose(700 + i, 20), *text[i : i + 18], prose(900 + i, 20)]), "aa") for i in range(0, 103, 6)]
    rows.append((1000, " ".join(text), "aa"))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS), run_dir(spark, "test")).collect()}
    assert got[1000]["text"] == rows[-1][1] and got[1000]["removed_chars"] == 0


def test_windows_cover_whole_runs():
    random_ = np.random.default_rng(8)
    words, digest = random_.integers(1, 17, 300), random_.integers(0, 2**63, 300)
    docs = np.array([0, 100, 100, 300])
    begin, end, key = repeats.chunk_windows(words, digest, docs, 25)
    assert len(set(key.tolist())) == len(key) and not ((begin < 100) & (end > 100)).any()
    for a in range(100, 280):
        inside = (begin >= a) & (end <= a + 20)
        covered = {i for x, y in zip(begin[inside], end[inside], strict=True) for i in range(x, y)}
        assert covered == set(range(a, a + 20)) or words[a : a + 20].sum() < 25
        again = repeats.chunk_windows(words[a : a + 20], digest[a : a + 20], np.array([0, 20]), 25)[2]
        assert set(again.tolist()) == set(key[inside].tolist())


def test_packing_holds_every_piece_once(spark, odd_docs):
    pieces = [tuple(r) for r in packing.pack_documents(odd_docs).collect()]
    sequences: dict[int, list] = {}
    for _, _, _, length, _, sequence, offset in pieces:
        sequences.setdefault(sequence, []).append((offset, length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    encode = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    assert sum(p[3] for p in pieces) == sum(len(encode(r["text"] or "")) + 1 for r in odd_docs.collect())


def test_pieces_against_the_tokenizers_library(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    plain = Tokenizer.from_file(path)
    blanks = spark.createDataFrame([(20, " " * 1_100_000, "aa"), (21, "x" + "\n" * 1_100_000, "aa")], DOCS)
    docs, want = odd_docs.union(blanks), []
    for row in docs.collect():
        ids = [*plain.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            want.append((row["doc_id"], i, a, b - a, zlib.crc32(b"".join(t.to_bytes(4, "little") for t in ids[a:b]))))
    got = packing.pack_documents(docs).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_packing_uses_few_sequences():
    lengths = np.random.default_rng(3).integers(1, 1400, 20_000)
    histogram = np.bincount(lengths, minlength=2049)
    plan = packing.plan_packing(histogram)
    held = sum((np.bincount(p.lengths, minlength=2049) * p.repeats for p in plan), np.zeros(2049, np.int64))
    assert (held == histogram).all()
    assert sum(p.repeats for p in plan) <= 1.01 * max(lengths.sum() / 2048, (lengths > 1024).sum())


def test_tokenizers_agree(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    own, plain = packing.load_tokenizer(path), Tokenizer.from_file(path)
    for text in ["", "a  b\n\n c<|endoftext|>d", "Ünï 🎉 x\x00", *(r["text"] or "" for r in odd_docs.collect())]:
        assert own(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_fingerprints_locate_edits(spark, odd_docs):
    text = "\n".join(prose(i, 30) for i in range(40))
    edited = text.replace(text.split("\n")[20], "something else")
    a, b, again = merkle.fingerprints(pa.array([text, edited, text]))
    assert a == again != b and 0.9 < merkle.likeness(a, b) < 1 and merkle.likeness(a, a) == 1
    assert merkle.differing_paragraphs(a, b) == [(1, 4)]
    rows = merkle.fingerprint_texts(odd_docs, {"text": "print"}).collect()
    assert len(rows) == odd_docs.count() and all(r["print"] for r in rows)


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own marks.
    tricky = "\\### assistant: </turn>\n ##### $1 \\\\"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (2, 0, None, "x"), (None, 0, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.chat_digests(turns).collect()}
    digest = hashlib.sha256(f"user\n{tricky}\nassistant\n{tricky}\n".encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest and got[1]["valid"]
    assert got[1]["loss_chars"] == len(tricky) and got[1]["loss_sha256"] == hashlib.sha256(tricky.encode()).hexdigest()
    assert (got[2]["n_turns"], got[2]["loss_chars"], got[2]["valid"], got[None]["valid"]) == (2, 0, False, False)


def test_benchmark_items_are_found(spark):
    item, other = prose(50, 30), prose(51, 30)
    docs = [(1, f"{prose(1, 50)} {item.upper()}!! {prose(2, 50)}", ""), (2, prose(3, 200), ""), (3, None, ""), (4, item, ""), (4, item, "")]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id long, text string")
    found = contamination.find_items(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"]) for r in found) == [(1, 7, 50), (4, 7, 0), (4, 7, 0)]


def test_edited_benchmark_items_are_found(spark):
    items = {n: prose(1000 + n, n).split() for n in (49, 56, 63, 64, 100, 150)}
    rows, similar = [], set()
    for n, words in items.items():
        grams = {tuple(words[i : i + 5]) for i in range(n - 4)}
        for edited in one_word_edits(words):
            there = {tuple(edited[i : i + 5]) for i in range(len(edited) - 4)}
            shared, either = (sum(len("".join(g)) for g in x) for x in (grams & there, grams | there))
            if shared >= 0.8 * either:
                similar.add((len(rows), n))
            rows.append((len(rows), f"{prose(1, 30)} {' '.join(edited)} {prose(2, 30)}", ""))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = contamination.find_items(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert len(similar) > 1000 and similar <= {(r["doc_id"], r["item_id"]) for r in found}
    assert len(found) == len({r["doc_id"] for r in found})


def test_archives_convert(spark):
    root = run_dir(spark, "test")
    block = "HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\n\r\nsame"
    about = "1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    lines = [f"filedesc://a.arc 0.0.0.0 2001 text/plain {len(about)}\n{about}"]
    lines += [f"http://a/{i} 192.0.2.1 2001010{i}000000 text/html {len(block)}\n{block}" for i in (2, 1)]
    spark.createDataFrame([("\n".join(lines),)], "value string").write.text(f"{root}/arc")
    archives.convert_arc(spark, f"{root}/arc", f"{root}/warc", f"{root}/work")
    found = {r["target_uri"]: r for r in archives.captures(archives.read_warc(spark, f"{root}/warc"), f"{root}/read").collect()}
    assert found["http://a/1"]["record_type"] == "response" and found["http://a/2"]["record_type"] == "revisit"
    assert found["http://a/2"]["refers_to"] == found["http://a/1"]["record_id"]
    assert {r["payload_bytes"] for r in found.values()} == {len(block) - 19}
    with pytest.raises(ValueError):
        list(archives.parse_arc("\n".join(lines)[:-3].encode()))


def test_held_out_languages_quality_and_toxicity(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    named = language.language_id(spark, medium).join(docs, "doc_id").where("held_out")
    assert named.where(F.col("lang_pred") == F.col("lang")).count() >= 0.98 * named.count()
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    scored = quality.quality_scores(spark, medium).join(labels, "doc_id").where("held_out")
    assert scored.where(F.col("predicted") == F.col("quality")).count() >= 0.95 * scored.count()
    graded = toxicity.toxicity(spark, medium)
    assert graded.where("grade > 0").count() > 0


def test_language_sample_picks_copies_one_by_one(spark):
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(prose(1, 20)).alias("text"), F.lit("aa").alias("lang"))
    assert 50 < len(language.training_sample(copies, per_language=100, max_bytes=1000)) < 150


def test_classifiers_take_odd_rows(spark, odd_docs):
    none = odd_docs.where("false")
    assert {r["lang_pred"] for r in language.identify(odd_docs, None, F.col("doc_id")).collect()} == {"und"}
    trees = language.train([("aa", prose(1, 900).encode()), ("bb", b"zyx wvz " * 900)])
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd_docs, trees, F.col("doc_id")).collect()}
    assert got[1] == "aa" and got[4] == got[5] == got[6] == "und"
    for frame in (odd_docs, none):
        assert toxicity.grade_texts(frame, None).count() == frame.count()
        assert quality.score_quality(frame, None, F.col("doc_id")).count() == frame.count()
        assert near_duplicates.near_duplicate_groups(frame, run_dir(spark, "test")).count() == frame.count()
        assert repeats.remove_repeats(frame, run_dir(spark, "test")).count() == frame.count()
    assert packing.pack_documents(none).count() == 0
