"""Exact Jaccard join of documents on word shingles, returning groups of linked documents.

Two documents link when their shingle sets reach a given Jaccard similarity. All shingles have one
global order: rare ones by hash, then the most frequent ones by frequency. If two sets are similar
enough, the first ``size - least overlap + k`` shingles of both (their k-prefixes) share at least k.
The steps:

1. Texts with equal sets form a class; only its first document takes part in what follows.
2. Each class gets a prefix. Where its shingles are frequent, so that many candidates are to be
   expected, the prefix is longer and more shared shingles are asked for. Classes that share too
   few with all others drop out without any pair being made.
3. The rest are packed into blocks of documents that share a shingle, and each block is compared
   with itself. Two blocks are compared if they share as many prefix shingles as asked for, not
   counting those of documents that are in one group already. A comparison returns a spanning forest of the links it finds, so a large
   group of copies never becomes a list of pairs.
4. Connected components of these links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.llm.components import connected_components
from ballotmap.llm.shingles import mix, shingle_sets
from ballotmap.session import materialize, small_batches

#: So many of the most frequent shingles are ordered by frequency. The table only steers the work.
FREQUENT = 65_536
#: A shingle counts as frequent from so many documents on.
FREQUENT_FROM = 10
#: Share of a document's longest useful prefix that is added for the usual and for costly documents.
USUAL, COSTLY = 30, 100
#: A document is costly if its shortest prefix is expected to meet so many others.
COSTLY_FROM = 100
#: Blocks hold about so many documents and shingles at most (a longer document has its own block).
BLOCK_DOCS, BLOCK_SHINGLES = 128, 200_000
#: Bits of the fixed-size filter that tells which texts are read again.
FILTER_BITS = 1 << 24


def _least_overlap(size, percent: int):
    """Least number of shared shingles of a set of ``size`` that links with anything."""
    return (size * percent + 99) // 100


_SURVEY = "doc_id long, size long, mark_a long, mark_b long, shingle long, n long"


def _survey(docs: DataFrame, width: int) -> DataFrame:
    """One pass over all texts: a row for each document and, with a shingle, counts of recurring shingles.

    A document's row has the size of its set and two hashes of the whole set.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            hashes = np.concatenate(held)
            held.clear()
            hashes.sort()
            shingle, n = np.unique(hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True)
            shingle, n = shingle.view(np.int64), n + 1
            none = pa.nulls(len(n), pa.int64())
            return pa.record_batch([none] * 4 + [pa.array(shingle), pa.array(n)], ["doc_id", "size", "mark_a", "mark_b", "shingle", "n"])

        for batch in batches:
            for row, hashes, sizes in shingle_sets(batch.column(1), width):
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)), dtype=np.uint64)]) for k in (0, 1)]
                marks = [pa.array((x[ends] - x[ends - sizes]).view(np.int64)) for x in sums]
                none = pa.nulls(len(sizes), pa.int64())
                yield pa.record_batch([batch.column(0).slice(row, len(sizes)), pa.array(sizes.astype(np.int64)), *marks, none, none], ["doc_id", "size", "mark_a", "mark_b", "shingle", "n"])
                held.append(hashes)
                size += len(hashes)
                if size > 8_000_000:
                    yield counted()
                    size = 0
        if held:
            yield counted()

    return docs.select("doc_id", "text").mapInArrow(rows, _SURVEY)


def frequent_shingles(survey: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles (ascending) and their document counts, from all documents."""
    top = (
        survey.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    )
    shingle, n = top["shingle"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(shingle)
    return shingle[order], n[order]


def _prefixes(docs: DataFrame, frequent: np.ndarray, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """(doc_id, size, add, prefix): the size of each document's set and its prefix in the global order."""
    rank = np.empty(len(counts), np.int64)
    rank[np.lexsort((frequent, counts))] = np.arange(len(counts))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, sizes in shingle_sets(batch.column(1), width):
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    common = frequent[at] == hashes
                else:
                    at, common = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
                ends = np.cumsum(sizes)
                prefixes, adds = [], []
                for size, end in zip(sizes.tolist(), ends.tolist(), strict=True):
                    own, hot = hashes[end - size : end], common[end - size : end]
                    spare = size - _least_overlap(size, percent)
                    ordered = own[~hot]
                    add, cost = USUAL, 0
                    if len(ordered) <= 2 * spare + 1 and hot.any():
                        places = at[end - size : end][hot]
                        places = places[np.argsort(rank[places])]
                        cost = counts[places[: max(0, spare + 1 - len(ordered))]].sum()
                        ordered = np.concatenate([ordered, frequent[places]])
                    if cost >= COSTLY_FROM:
                        add = COSTLY
                    adds.append(add)
                    prefixes.append(ordered[: spare + 1 + spare * add // 100 if size else 0])
                lengths = np.fromiter(map(len, prefixes), np.int64, len(prefixes))
                values = np.concatenate(prefixes).view(np.int64)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, len(sizes)), "size": sizes.astype(np.int64),
                    "add": pa.array(adds, pa.int32()),
                    "prefix": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values),
                })

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, size long, add int, prefix array<long>")


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """(doc_id, size, need, shingle): prefix shingles that recur, of each class with enough of them.

    ``need`` is the number of prefix shingles that the class shares with any partner that asks for
    as many.
    """
    least = lambda size: F.floor((size * percent + 99) / 100)
    need = lambda size, add: 1 + F.floor((size - least(size)) * add / 100)
    shared = classes.select("add", F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("add").alias("add")).where("n > 1")
    met = classes.select("doc_id", F.explode("prefix").alias("shingle")).join(shared.select("shingle", "add"), "shingle")
    met = met.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("add").alias("least_add"), F.collect_list("shingle").alias("shingles"))
    sizes = classes.select("doc_id", "size", need(F.col("size"), F.col("add")).alias("need"), "add")
    # A partner may be shorter and may ask for fewer shared shingles; the lower demand holds.
    kept = met.join(sizes, "doc_id").where(F.col("n") >= need(least(F.col("size")), F.least("add", "least_add")))
    return kept.select("doc_id", "size", "need", F.explode("shingles").alias("shingle"))


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the whole sets, as packed 64-bit values, of the documents in ``wanted``."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = (
        wanted.select(slot.alias("slot")).groupBy(F.expr("slot div 32").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits")).toPandas()
    )
    passed = np.zeros(FILTER_BITS // 32, np.int64)
    passed[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((passed[at // 32] >> (at % 32)) & 1 == 1))
            for row, hashes, sizes in shingle_sets(batch.column(1), width):
                ends = np.cumsum(sizes)
                packed = [hashes[end - size : end].tobytes() for size, end in zip(sizes.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch({"doc_id": batch.column(0).slice(row, len(sizes)), "shingles": pa.array(packed, pa.binary())})

    found = docs.where("doc_id is not null").select("doc_id", "text", slot.alias("slot")).mapInArrow(rows, "doc_id long, shingles binary")
    return found.join(wanted, "doc_id")


def _overlaps(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Number of shared shingles of every set of ``one`` with every set of ``two``."""
    both = np.intersect1d(np.concatenate(one), np.concatenate(two))
    total = np.zeros((len(one), len(two)), np.float32)
    for start in range(0, len(both), 8192):
        part = both[start : start + 8192]
        sides = []
        for sets in (one, two):
            marks = np.zeros((len(sets), len(part)), np.float32)
            for k, own in enumerate(sets):
                own = own[np.searchsorted(own, part[0]) : np.searchsorted(own, part[-1], "right")]
                at = np.searchsorted(part, own)
                marks[k, at[part[at] == own]] = 1
            sides.append(marks)
        total += sides[0] @ sides[1].T
    return total


def _forest(one: list, two: list, percent: int, same: bool) -> list[tuple[int, int]]:
    """A spanning forest of the links between two blocks of (doc_id, packed set)."""
    sets = [[np.frombuffer(x["shingles"], np.uint64) for x in side] for side in (one, two)]
    a, b = ([len(x) for x in side] for side in sets)
    shared = _overlaps(*sets)
    union = np.add.outer(np.array(a, np.float64), np.array(b, np.float64)) - shared
    hits = 100.0 * shared >= percent * union
    if same:
        hits = np.triu(hits, 1)
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for i, k in zip(*map(np.ndarray.tolist, np.nonzero(hits)), strict=True):
        u, v = root(one[i]["doc_id"]), root(two[k]["doc_id"])
        if u != v:
            parent[max(u, v)] = min(u, v)
            links.append((u, v))
    return links


def _links(candidates: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links that connect the same documents as all links do."""
    keys = candidates.groupBy("doc_id", "size").agg(F.min("shingle").alias("key"))
    loads = keys.groupBy("key").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("parts"))
    placed = keys.join(loads, "key").select("doc_id", F.xxhash64("key", F.pmod(F.xxhash64("doc_id"), "parts")).alias("block"))
    placed = materialize(placed, "placed")
    blocks = _sets(docs, placed, width).groupBy("block").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members"))
    blocks = materialize(blocks, "blocks")
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for k in range(len(batch)):
                one, two = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                links += _forest(one, two or one, percent, two is None)
            yield pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    kind = blocks.schema["members"].dataType
    within = blocks.where(F.size("members") > 1).select(F.col("members").alias("one"), F.lit(None).cast(kind).alias("two"))
    links = materialize(within.mapInArrow(compare, "a long, b long"), "links")

    # Most groups are whole now. Blocks are compared where a shared shingle still spans two of them.
    groups = connected_components(links)
    seen = candidates.select("doc_id", "need", "shingle").join(placed, "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
    seen = seen.select("need", "shingle", "block", F.coalesce("component", "doc_id").alias("own"))
    split = seen.groupBy("shingle").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low != high").select("shingle")
    spans = seen.join(split, "shingle").groupBy("shingle", "block").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min("need").alias("need"))
    spans = materialize(spans, "spans")
    differ = F.expr("x.shingle = y.shingle and x.block < y.block and least(x.low, y.low) != greatest(x.high, y.high)")
    pairs = spans.alias("x").join(spans.alias("y"), differ).groupBy(F.col("x.block").alias("block"), F.col("y.block").alias("other"))
    pairs = pairs.agg(F.count("*").alias("n"), F.min(F.least("x.need", "y.need")).alias("need")).where("n >= need").select("block", "other")
    pairs = materialize(pairs, "pairs")
    met = materialize(blocks.join(pairs.select("block").union(pairs.select("other")).distinct(), "block", "left_semi"), "blocks")
    across = pairs.join(met, "block").select("other", F.col("members").alias("one"))
    across = across.join(met.select(F.col("block").alias("other"), F.col("members").alias("two")), "other").select("one", "two")
    return links.union(across.mapInArrow(compare, "a long, b long"))


def linked_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    ``n_shingles`` is the number of distinct ``width``-word shingles. ``component_id`` is the smallest
    doc_id reachable over links of at least ``percent`` per cent Jaccard similarity. A null or blank
    text has no shingles and links with nothing. Rows that repeat a doc_id are one document with
    several texts. A row without doc_id gets no group (null). Other columns are ignored; an empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with small_batches(docs.sparkSession):
        survey = materialize(_survey(docs, width), "survey")
        rows = survey.where("size is not null").select("doc_id", "size", "mark_a", "mark_b")
        mark = ["size", "mark_a", "mark_b"]
        known = rows.where("size > 0 and doc_id is not null")
        firsts = materialize(known.groupBy(*mark).agg(F.min("doc_id").alias("first")), "firsts")
        prefixes = _prefixes(docs, *frequent_shingles(survey), width, percent)
        classes = materialize(prefixes.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi"), "classes")
        candidates = materialize(_candidates(classes, percent), "candidates")
        copies = known.join(firsts, mark).where("doc_id != first").select("doc_id", "first")
        groups = connected_components(_links(candidates, docs, width, percent).union(copies))
    grouped = rows.select("doc_id", F.col("size").alias("n_shingles")).join(groups, F.col("doc_id") == F.col("node"), "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
