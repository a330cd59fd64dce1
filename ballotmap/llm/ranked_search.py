"""Ranked search for the documents that match given texts best, by the Best Position Algorithm.

Every term has a list of the documents that hold it, by falling impact. A search reads the lists of its
terms side by side and looks up each new document in all other lists at once, which also tells its
position there. A document that was never met stands behind the contiguous run of positions met in every
list, so the impacts after these runs bound its score. The search ends when that bound falls below the
last score that is wanted.

Each task searches the lists of its own documents, and the best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.llm.shingles import SLICE_BYTES, text_buffers, word_hashes
from ballotmap.session import materialize

#: Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Texts to search for are handled in blocks of about so many characters; each block reads all documents once.
BLOCK_CHARS = 8_000_000
#: A task searches lists of about so many entries at a time.
SEGMENT_POSTINGS = 4_000_000
#: Impacts are below this power of two.
_IMPACT_BITS = 20
#: Positions read of each list before the bound is looked at for the first time; doubled each time.
FIRST_DEPTH = 64


def _slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, hashes of all terms, number of terms before each text) for slices of the texts."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = min(len(column), max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1))
        yield row, *word_hashes(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], _GAPS)
        row = stop


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): the number of terms of each document, and how often it holds those searched for.

    ``terms`` are places in ``vocabulary``, which holds term hashes in ascending order.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value
        for batch in batches:
            for row, words, before in _slices(batch.column(1)):
                docs, sizes = len(before) - 1, np.diff(before)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[at] == words
                keys = np.repeat(np.arange(docs), sizes)[known] * len(vocabulary) + at[known]
                keys, counts = np.unique(keys, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(docs + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, x.astype(np.int32)) for x in (keys % len(vocabulary), counts)]
                yield pa.record_batch([batch.column(0).slice(row, docs), pa.array(sizes.astype(np.int64)), *lists], ["doc_id", "n", "terms", "counts"])

    return materialize(docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>"), "term-counts")


class ImpactLists:
    """The documents of each term by falling impact, with direct access by document."""

    def __init__(self, docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        """One entry for each document and term; ``doc`` ascends."""
        order = np.argsort(term, kind="stable")
        self.docs, self.doc, self.impact = docs, doc[order], impact[order]
        term = term[order]
        self.starts = np.searchsorted(term, np.arange(terms + 1))
        self.ranked = np.argsort((term.astype(np.int64) << _IMPACT_BITS) - self.impact, kind="stable")
        self.position = np.empty(len(term), np.int64)
        self.position[self.ranked] = np.arange(len(term))

    def search(self, terms: np.ndarray, factors: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the ``k`` best of those that score ``least`` or more."""
        lists = [(self.starts[t], self.starts[t + 1], f) for t, f in zip(terms.tolist(), factors.tolist(), strict=True) if self.starts[t] < self.starts[t + 1]]
        met = np.zeros(self.docs, bool)
        seen = [np.zeros(stop - start, bool) for start, stop, _ in lists]
        best = [0] * len(lists)
        found_docs, found_scores = [], []
        top = np.zeros(0, np.int64)
        depth, step = 0, FIRST_DEPTH
        while lists:
            read = np.concatenate([self.doc[self.ranked[min(start + depth, stop) : min(start + depth + step, stop)]] for start, stop, _ in lists])
            new = np.unique(read[~met[read]])
            met[new] = True
            scores = np.zeros(len(new), np.int64)
            bound = 0
            for i, (start, stop, factor) in enumerate(lists):
                own = self.doc[start:stop]
                at = np.minimum(np.searchsorted(own, new), len(own) - 1)
                hit = own[at] == new
                at = at[hit] + start
                scores[hit] += factor * self.impact[at]
                seen[i][self.position[at] - start] = True
                rest = seen[i][best[i] :]
                gap = int(rest.argmin()) if len(rest) else 0
                best[i] = stop - start if not len(rest) or rest[gap] else best[i] + gap
                if best[i] < stop - start:
                    bound += factor * int(self.impact[self.ranked[start + best[i]]])
            good = scores >= least
            found_docs.append(new[good])
            found_scores.append(scores[good])
            top = np.sort(np.concatenate([top, scores[good]]))[-k:]
            if bound < max(least, int(top[0]) if len(top) == k else 0):
                break
            depth, step = depth + step, step * 2
        if not found_docs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, scores = np.concatenate(found_docs), np.concatenate(found_scores)
        kept = scores >= top[0] if len(top) == k else np.ones(len(docs), bool)
        return docs[kept], scores[kept]


def _search_all(counts: DataFrame, items: list[int], queries: list[tuple[np.ndarray, np.ndarray]], vocabulary: int, total: int, with_terms: int, k: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for each query of (terms, factors)."""
    sent = counts.sparkSession.sparkContext.broadcast((items, queries))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ImpactLists]]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= SEGMENT_POSTINGS:
                yield listed(held)
                held, size = [], 0
        if held:
            yield listed(held)

    def listed(held: list[pa.RecordBatch]) -> tuple[np.ndarray, ImpactLists]:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, n, terms, tf = (table[c].combine_chunks() for c in ("doc_id", "n", "terms", "counts"))
        long = 75 + 25 * n.to_numpy() * with_terms // max(total, 1)
        doc = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
        tf = tf.flatten().to_numpy().astype(np.int64)
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * long[doc])
        return ids.to_numpy(), ImpactLists(len(ids), doc, terms.flatten().to_numpy(), impact, vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, queries = sent.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items)
        for ids, lists in segments(batches):
            for i, (terms, factors) in enumerate(queries):
                have_ids, have = best[i]
                docs, scores = lists.search(terms, factors, k, max(1, int(have[-1])) if len(have) == k else 1)
                new_ids, new = np.concatenate([have_ids, ids[docs]]), np.concatenate([have, scores])
                order = np.lexsort((new_ids, -new))[:k]
                best[i] = new_ids[order], new[order]
        sizes = [len(b[0]) for b in best]
        if sum(sizes):
            yield pa.record_batch({"item": np.repeat(np.array(items, np.int64), sizes), "doc_id": np.concatenate([b[0] for b in best]), "score": np.concatenate([b[1] for b in best])})

    found = counts.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    return materialize(found, "found")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return (item_id, rank, doc_id, score): the ``k`` documents that match each query text best.

    ``docs`` has (doc_id, text, ...), ``queries`` (item_id, text, ...). Terms are runs of letters and
    digits (and of all characters beyond ASCII), with A-Z in lower case. A term that a document holds
    adds more the rarer it is among all documents, the more often it occurs there and the shorter the
    document is; a term repeated in the query counts again. Scores are integers and exact. Only scores
    above 0 count, and equal ones go to the smaller doc_id.

    A null text has no term; such a query has no result. Repeated query rows count once, different texts
    under one item_id are ranked apart, and a null item_id is an id like others. Documents without doc_id count
    in the statistics but are not returned; rows that repeat a doc_id are documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = queries.select("item_id", "text").where("text is not null").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    asked = materialize(asked, "asked")
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARS)
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod("item", F.lit(blocks)) == block).select("item", "text").toArrow().combine_chunks()
        texts = own["text"].combine_chunks() if len(own) else pa.array([], pa.string())
        terms = [words[a:b] for _, words, before in _slices(texts) for a, b in zip(before, before[1:])]
        vocabulary = np.unique(np.concatenate([*terms, np.zeros(1, np.uint64)]))
        counts = _term_counts(docs, vocabulary)
        size = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        # One row for each term searched for.
        holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        weight = np.zeros(len(vocabulary), np.int64)
        weight[holding["term"].to_numpy(np.int64)] = [math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * n + 1))) for n in holding["count"].tolist()]
        searches = []
        for words in terms:
            places, repeats = np.unique(np.searchsorted(vocabulary, words), return_counts=True)
            factors = repeats * weight[places]
            searches.append((places[factors > 0], factors[factors > 0]))
        part = _search_all(counts, own["item"].to_pylist(), searches, len(vocabulary), size["terms"], size["docs"], k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
