"""Groups of near-duplicate documents, by the Jaccard similarity of their
word n-grams, exactly: every pair at or above the threshold is found.

Each document's n-grams are hashed into groups; the counts of the groups are
a point, and the sum of two points' coordinate minima bounds how many n-grams
the documents share. An R-tree over the points finds the pairs whose bound
reaches the threshold, and these are verified on the n-grams themselves.

Points of unrelated texts lie too close together for boxes alone to part
them across machines, so the hash groups also say what to compare: two
similar documents differ in fewer n-grams than there are groups, so they
agree wholly in one group at least. Documents with an equal group meet in a
task, which compares their points: a passage that many texts hold gives them
equal groups, but leaves their points apart. The trees are built over what
that leaves connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerflow.llm.links import connected_components, key_filter, may_hold, shared_keys
from ledgerflow.llm.words import find_words, mix, shingles, text_blocks
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.workspace import run_dir, scratch_dir

COORDINATES = 256
LEAF = 32
#: Documents and n-grams that one task compares with as many others at most.
TASK_DOCUMENTS, TASK_SHINGLES = 2000, 1_000_000
#: N-grams of candidates that are compared with a set at a time.
STEP_SHINGLES = 1 << 18
#: Points that one task compares within their groups at most.
TASK_POINTS = 20_000

#: Signatures are compared in so many passes, each of which shuffles its share.
SIGNATURE_PASSES = 3

Ratio = tuple[int, int]


def size_limits(least: Ratio, largest: int) -> np.ndarray:
    """The largest size of each class of sets, ascending. Sets with a Jaccard
    similarity of ``least`` are in the same class or in neighbouring ones."""
    part, whole = least
    limits = [1]
    while limits[-1] < largest or len(limits) < 2 or limits[-2] < largest:
        limits.append(max(limits[-1] + 1, -(-limits[-1] * whole**2 // part**2)))
    return np.array(limits)


def spare_groups(differ: np.ndarray) -> np.ndarray:
    """How many groups agree at least where ``differ`` hashes may differ."""
    return 3 + differ // 30


def group_signatures(hashes: np.ndarray, docs: np.ndarray, least: Ratio) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and signature of each hash group of each set, and how many
    signatures each set shares at least with a similar one.

    Set i is ``hashes[docs[i]:docs[i + 1]]``, ascending. Sets of similarity
    ``least`` have a signature in common: those of a size class differ in
    fewer hashes than the class has groups. Each set has the signatures of
    its own class and, if a larger partner may be in the next, of that.
    Groups that are empty in both sets agree too, but give a signature only
    where they may be all that agree; elsewhere a set shares fewer for them.
    All sets of a class would have such signatures in common, so how many
    groups agree at least is reckoned from each set's own size.
    """
    part, whole = least
    n = np.diff(docs)
    limits = size_limits(least, int(n.max(initial=1)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    found = []
    shared = np.full(len(n), np.iinfo(np.int64).max)
    for step in (0, 1):
        own = np.searchsorted(limits, np.maximum(n, 1))
        kind = own + step
        meets = (n > 0) & ((step == 0) | (n * whole >= part * (limits[own] + 1)))
        differ = (whole - part) * 2 * limits[kind] // (whole + part)
        groups = differ + spare_groups(differ)
        # A similar set isn't larger than the class, nor than this set's size allows.
        partner = np.minimum(limits[kind], n * whole // part)
        agree = groups - (whole - part) * (n + partner) // (whole + part)
        doc = np.repeat(np.arange(len(n)), n)
        group = ((hashes >> np.uint64(32)) * groups[doc].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        new = np.ones(len(hashes), bool)
        new[1:] = (group[1:] != group[:-1]) | (doc[1:] != doc[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(hashes))
        begin, end = begin[meets[doc[begin]]], end[meets[doc[begin]]]
        salt = (kind << 32).astype(np.uint64)
        found.append((doc[begin], mix(sums[end] - sums[begin] + mix(salt[doc[begin]] + group[begin].astype(np.uint64)))))
        # Where empty groups may be all that agree, they count too.
        filled = np.bincount(doc[begin], minlength=len(n))
        shared = np.where(meets, np.minimum(shared, np.maximum(agree - (groups - filled), 1)), shared)
        for i in np.flatnonzero(meets & (groups - filled >= agree)):
            empty = np.setdiff1d(np.arange(groups[i]), group[docs[i] : docs[i + 1]])
            found.append((np.full(len(empty), i), mix(mix(salt[i] + empty.astype(np.uint64)))))
    rows, signatures = (np.concatenate(x) for x in zip(*found, strict=True))
    return rows, signatures, shared


def set_ids(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(~hashes))])
    return mix(sums[docs[1:]] - sums[docs[:-1]] + np.diff(docs).astype(np.uint64)).view(np.int64)


def count_points(hashes: np.ndarray, docs: np.ndarray) -> pa.Array:
    """Each set's point: a byte for each of its hash groups, 16 at least.

    There are about eight hashes a group, and up to 16 from 256 groups on:
    with more, unrelated sets have much the same counts and their bound says
    nothing. A full byte stays 255.
    """
    n = np.maximum(np.diff(docs), 1)
    groups = 1 << np.maximum(np.minimum(np.ceil(np.log2(n / 8)), np.maximum(np.ceil(np.log2(n / 16)), 8)), 4).astype(np.int64)
    n = np.diff(docs)
    offsets = np.concatenate([[0], np.cumsum(groups)])
    doc = np.repeat(np.arange(len(n)), n)
    cell = offsets[doc] + (hashes & (groups[doc] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(cell, minlength=offsets[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(counts)])


def describe_sets(docs: DataFrame, size: int, least: Ratio) -> DataFrame:
    """doc_id, n_shingles, set_id (a hash of the set, NULL if empty), the
    set's signatures, how many a similar set shares at least, and its point."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, at = shingles(find_words(block), size)
                n = np.diff(at)
                rows, signatures, shared = group_signatures(hashes, at, least)
                order = np.argsort(rows, kind="stable")
                offsets = np.searchsorted(rows[order], np.arange(len(n) + 1)).astype(np.int32)
                columns = [
                    batch.column(0).slice(block.first, len(block)),
                    pa.array(n),
                    pa.array(set_ids(hashes, at), mask=n == 0),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(signatures[order].view(np.int64))),
                    pa.array(shared),
                    count_points(hashes, at),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = docs.select("doc_id").schema.add("n_shingles", "long").add("set_id", "long")
    schema = schema.add("signatures", ArrayType(LongType())).add("least_shared", "long").add("point", "binary")
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _signature_pairs(sets: DataFrame, bits: np.ndarray) -> DataFrame:
    """The signatures (key) of each set (value) that pass a key filter, and
    how many of them it has in common with a similar set at least."""
    shared = sets.sparkSession.sparkContext.broadcast(bits)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(1).flatten())
            kept = may_hold(shared.value, keys)
            times = np.asarray(batch.column(1).value_lengths())
            columns = [np.repeat(np.asarray(batch.column(i)), times)[kept] for i in (0, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), *map(pa.array, columns)], ["key", "value", "least"])

    return sets.where("set_id is not null").select("set_id", "signatures", "least_shared").mapInArrow(pairs, "key long, value long, least long")


def link_points(sizes: np.ndarray, points: list[bytes], least: Ratio) -> list[tuple[int, int]]:
    """Pairs that connect all sets which may be similar by their points.

    Each set is compared with those that nothing is linked to yet, so many
    near copies cost little more than one pass.
    """
    part, whole = least
    lengths = np.array([len(p) for p in points])
    levels = sorted(set(lengths.tolist()))
    # The sets of each length that nothing is linked to yet, and their counts at each level.
    rest = {n: np.flatnonzero(lengths == n) for n in levels}
    left = {}
    for n in levels:
        counts = np.frombuffer(b"".join(points[i] for i in rest[n]), np.uint8).reshape(-1, n)
        full = (counts == 255).any(1)
        for groups in levels[: levels.index(n) + 1]:
            # Low bits choose the group, so a longer point folds onto a shorter one.
            left[n, groups] = counts.reshape(len(counts), -1, groups).sum(1, dtype=np.uint16)
            # A full byte stands for any number, so it mustn't lower the bound.
            left[n, groups][full] = np.iinfo(np.uint16).max
    links, reached = [], []

    def keep(n: int, kept: slice | np.ndarray) -> None:
        rest[n] = rest[n][kept]
        for groups in levels[: levels.index(n) + 1]:
            left[n, groups] = left[n, groups][kept]

    def reach(n: int, place: int) -> None:
        reached.append((int(rest[n][place]), {groups: left[n, groups][place] for groups in levels if groups <= n}))

    while any(map(len, rest.values())):
        if not reached:
            n = next(n for n in levels if len(rest[n]))
            reach(n, 0)
            keep(n, slice(1, None))
        i, counts = reached.pop()
        for n in levels:
            groups = min(n, int(lengths[i]))
            bound = np.minimum(left[n, groups], counts[groups]).sum(1, dtype=np.int64)
            near = bound * (whole + part) >= part * (sizes[rest[n]] + sizes[i])
            if near.any():
                links += [(i, int(j)) for j in rest[n][near]]
                for place in np.flatnonzero(near):
                    reach(n, place)
                keep(n, ~near)
    return links


def _likely_links(hits: DataFrame, points: DataFrame, least: Ratio, work_path: str) -> DataFrame:
    """Links (a, b) that connect all sets which have a signature in common
    and may be similar by their points. ``hits`` has the signatures (key) of
    each set (value), ``points`` each set's size and point.

    Of signatures that the very same sets have, one is looked at. Sets with
    a very common one are parted, and any two parts meet in a task.
    """
    held = hits.groupBy("key").agg(
        F.count(F.lit(1)).alias("m"), F.min("value").alias("low"), F.max("value").alias("high"), F.bit_xor(F.xxhash64("value")).alias("all")
    )
    keys = held.where("low <> high").groupBy("m", "low", "high", "all").agg(F.min("key").alias("key"))
    keys = write_table(keys.select("key", "m"), f"{work_path}/common")
    tasks = F.lit(keys.agg(F.ceil(F.sum("m") / TASK_POINTS)).first()[0] or 1)
    parts = F.ceil(F.col("m") * 2 / TASK_POINTS).cast("int")
    side = F.pmod(F.xxhash64("value"), parts).cast("int")
    # Parts x and y of a signature meet in task (key, x, y); signatures of one part share tasks.
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    rows = hits.join(keys, "key").select("key", "value", parts.alias("parts"), side.alias("side"), other.alias("other"))
    x, y = F.least("side", "other"), F.greatest("side", "other")
    rows = rows.select(
        "key", "value", F.when(F.col("parts") == 1, F.pmod("key", tasks)).otherwise(F.col("key")).alias("task_a"),
        F.when(F.col("parts") == 1, -1).otherwise(x * 1_000_000 + y).cast("long").alias("task_b"),
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys, values, sizes = (np.asarray(table[name]) for name in ("key", "value", "n"))
        points = table["point"].to_pylist()
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])).tolist()
        pairs = set()
        for begin, end in zip(begins, [*begins[1:], len(keys)], strict=True):
            found = link_points(sizes[begin:end], points[begin:end], least) if end - begin > 1 else []
            pairs.update((values[begin + i], values[begin + j]) for i, j in found)
        a, b = np.array(list(pairs), np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return rows.join(points, "value").groupBy("task_a", "task_b").applyInArrow(compare, "a long, b long")


class SetTree:
    """An R-tree of two levels over the group counts of sets: leaves of
    neighbouring sizes and counts, each with a box."""

    def __init__(self, hashes: np.ndarray, docs: np.ndarray):
        n = np.diff(docs)
        doc = np.repeat(np.arange(len(n)), n)
        doc *= COORDINATES
        doc += (hashes & np.uint64(COORDINATES - 1)).astype(np.int64)
        points = np.bincount(doc, minlength=len(n) * COORDINATES).reshape(len(n), COORDINATES)
        del doc
        self.order = np.lexsort((points[:, 1], points[:, 0], n))
        self.sizes, self.points = n[self.order], points[self.order].astype(np.int32)
        begins = np.arange(0, len(n), LEAF)
        self.box = np.maximum.reduceat(self.points, begins, axis=0)
        self.least = self.sizes[begins]
        self.at = np.concatenate([[0], np.cumsum(self.sizes)])
        # Each distinct hash as a number of 32 bits, in the order of the sets.
        own = np.concatenate([np.arange(docs[i], docs[i + 1], dtype=np.int32) for i in self.order])
        hashes = hashes[own]
        del own
        order = np.argsort(hashes).astype(np.int32)
        hashes = hashes[order]
        numbers = np.cumsum(np.concatenate([[False], hashes[1:] != hashes[:-1]]), dtype=np.int32)
        self.codes = np.empty(len(order), np.int32)
        self.codes[order] = numbers
        self.kinds = int(numbers[-1]) + 1

    def near(self, i: int, least: Ratio) -> np.ndarray:
        """Places after i whose sets may be similar enough, by the bound."""
        part, whole = least

        def enough(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            bound = np.minimum(points, self.points[i]).sum(1)
            return bound * (whole + part) >= part * (sizes + self.sizes[i])

        first = i // LEAF
        leaves = first + np.flatnonzero(enough(self.box[first:], self.least[first:]))
        places = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        places = places[(places > i) & (places < len(self.sizes))]
        return places[enough(self.points[places], self.sizes[places])]

    def similar(self, i: int, places: np.ndarray, least: Ratio) -> np.ndarray:
        """Those of ``places`` whose sets are similar enough to set i."""
        part, whole = least
        held = np.zeros(self.kinds, bool)
        held[self.codes[self.at[i] : self.at[i + 1]]] = True
        sizes = self.sizes[places]
        shared = np.empty(len(places), np.int64)
        steps = np.flatnonzero(np.diff(np.cumsum(sizes) // STEP_SHINGLES, prepend=-1))
        for low, high in zip(steps, [*steps[1:], len(places)], strict=True):
            n = sizes[low:high]
            begin = np.cumsum(n) - n
            members = np.arange(n.sum()) + np.repeat(self.at[places[low:high]] - begin, n)
            shared[low:high] = np.add.reduceat(held[self.codes[members]], begin, dtype=np.int64)
        return places[whole * shared >= part * (sizes + self.sizes[i] - shared)]


def link_sets(hashes: np.ndarray, docs: np.ndarray, side: np.ndarray, least: Ratio) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar ones. Where ``side``
    has two values, only pairs across are compared."""
    tree = SetTree(hashes, docs)
    across, side = len(set(side.tolist())) > 1, side[tree.order]
    group = np.arange(len(side))
    links = []
    for i in range(len(side)):
        places = tree.near(i, least)
        places = places[group[places] != group[i]]
        if across:
            places = places[side[places] != side[i]]
        if len(places):
            for j in tree.similar(i, places, least):
                if group[i] != group[j]:
                    links.append((int(tree.order[i]), int(tree.order[j])))
                    group[group == group[j]] = group[i]
    return links


def _verified_links(texts: DataFrame, size: int, least: Ratio) -> DataFrame:
    """Links (a, b) between the sets of each task's texts: columns set_id,
    text, side and the keys task_a, task_b."""

    def verify(table: pa.Table) -> pa.Table:
        hashes, sizes, ids = [], [], []
        for chunk in table["text"].chunks:
            for block in text_blocks(chunk):
                found, at = shingles(find_words(block), size)
                hashes.append(found)
                sizes.append(np.diff(at))
                ids.append(set_ids(found, at))
        side, set_id = np.asarray(table["side"]), np.asarray(table["set_id"])
        hashes, sizes, ids = (np.concatenate(x) for x in (hashes, sizes, ids))
        # Where rows share a doc_id, some come with the set_id of another's text.
        own = ids == set_id
        hashes, ids = hashes[np.repeat(own, sizes)], ids[own]
        docs = np.concatenate([[0], np.cumsum(sizes[own])])
        links = link_sets(hashes, docs, side[own], least)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return texts.groupBy("task_a", "task_b").applyInArrow(verify, "a long, b long")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and text of the documents that may be in ``wanted``, so that a
    join with it doesn't shuffle every text."""
    key = F.xxhash64("doc_id").alias("key")
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(wanted.select(key)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, np.asarray(batch.column(2))))).select([0, 1])

    rows = docs.select("doc_id", "text", key)
    return rows.mapInArrow(choose, docs.select("doc_id", "text").schema)


def near_duplicate_groups(docs: DataFrame, work_path: str, *, size: int = 5, least: Ratio = (4, 5)) -> DataFrame:
    """doc_id, n_shingles and component_id of each document of ``docs``.

    Two documents link when the Jaccard similarity of their sets of distinct
    runs of ``size`` words is ``least`` (a fraction) or more. component_id is
    the smallest doc_id reachable by links. A text of fewer words is one run;
    a text without words, or NULL, has an empty set and links with nothing.
    Repeated rows and doc_ids each give a row. Equal sets are compared as
    one. Within a group of very many different near copies the comparisons
    are parted into tasks of bounded size.
    """
    sets = write_table(describe_sets(docs, size, least), f"{work_path}/sets")
    pairs = sets.where("set_id is not null").select(F.explode("signatures").alias("key"), F.col("set_id").alias("value"))
    shared = shared_keys(pairs, f"{work_path}/signatures", passes=SIGNATURE_PASSES)
    hits = _signature_pairs(sets, key_filter(shared)).join(shared, "key").select("key", "value", "least").distinct()
    hits = write_table(hits, f"{work_path}/hits")
    # A set with fewer common signatures has no similar one, and would only tie unrelated groups together.
    enough = hits.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.first("least").alias("least")).where("n >= least")
    hits = write_table(hits.join(enough.select("value"), "value", "left_semi").select("key", "value"), f"{work_path}/likely")
    points = sets.where("set_id is not null").select(F.col("set_id").alias("value"), F.col("n_shingles").alias("n"), "point")
    points = points.dropDuplicates(["value"])
    rough = connected_components(_likely_links(hits, points, least, work_path), f"{work_path}/rough")
    # Each candidate set's group, with one document for its text.
    ids = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    heads = rough.select(F.col("component").alias("id"), "component").distinct()
    grouped = write_table(ids.join(rough.unionByName(heads).withColumnRenamed("id", "set_id"), "set_id"), f"{work_path}/candidates")
    loads = grouped.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / TASK_DOCUMENTS), F.ceil(F.sum("n") / TASK_SHINGLES)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    tasks = grouped.join(loads, "component").withColumn("side", part)
    tasks = tasks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tasks = tasks.select("doc_id", "set_id", "component", "side", F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"))
    texts = _texts_of(docs, grouped).join(tasks, "doc_id")
    texts = texts.select("set_id", "text", "side", F.col("component").alias("task_a"), (F.col("x") * 1_000_000 + F.col("y")).alias("task_b"))
    links = _verified_links(texts, size, least)
    exact = connected_components(links, f"{work_path}/exact").withColumnRenamed("id", "set_id")
    named = ids.join(exact, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = write_table(named.join(smallest, "component").select("set_id", "component_id"), f"{work_path}/named")
    return sets.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, work_path: str, **how) -> DataFrame:
    """``docs`` without near duplicates: of each group the smallest doc_id stays."""
    with scratch_dir(docs.sparkSession, "near_duplicates") as scratch:
        groups = near_duplicate_groups(docs, scratch, **how)
        gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
        gone = write_table(gone, f"{work_path}/gone")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: runs of four words, 85 %."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, run_dir(spark, "near_duplicates"), size=4, least=(85, 100))
