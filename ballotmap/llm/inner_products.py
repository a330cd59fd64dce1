"""Exact search for the largest inner products of integer vectors, term at a time.

Components are rounded down to integers, so scores are exact. A component's place is a term, and the
vectors with a value other than 0 there are its posting list. A query adds the weighted postings of each
of its terms to a dense array of scores, one for each vector of a batch; a partition selects the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.session import materialize

#: Queries are sent to the workers in blocks of about so many components; each block reads all vectors once.
BLOCK_COMPONENTS = 4_000_000
_FOUND = "query_id long, query long, vec_id long, score long"


def _integers(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, terms): the usable vectors with components times ``scale``, rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = usable.where("vec_id is not null and embedding is not null").where(finite)
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("terms"))


def _ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and value of each component other than 0, in order of rows."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(column)), lengths)
    places = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = values != 0
    return rows[used], places[used], values[used]


class Postings:
    """The posting lists of a batch of vectors."""

    def __init__(self, ids: np.ndarray, column: pa.Array):
        rows, places, values = _ragged(column)
        order = np.argsort(places, kind="stable")
        self.ids, self.rows, self.values = ids, rows[order], values[order]
        self.starts = np.searchsorted(places[order], np.arange((int(places.max()) if len(places) else -1) + 2))

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner product of a query with every vector of the batch."""
        total = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            if term + 1 < len(self.starts):
                own = slice(self.starts[term], self.starts[term + 1])
                if own.stop - own.start == len(total):
                    total += weight * self.values[own]
                else:
                    total[self.rows[own]] += weight * self.values[own]
        return total


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores in order, ties to smaller ids."""
    if len(scores) > k:
        chosen = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[chosen], scores[chosen]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_inner_products(embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` vectors with the largest inner products for each query.

    Both tables have (vec_id, embedding, ...). Each component x counts as floor(``scale`` * x), and a
    vector that is shorter than another as if filled up with zeros. Ranks start at 1, equal scores go to the
    smaller vec_id. Rows with the query's own vec_id are not among its results. If there are fewer than
    ``k`` others, all are returned. Vectors that are null or hold null or non-finite components, and rows
    without vec_id, take no part. A repeated query counts once; different vectors under one query id
    are searched for apart. Scores are exact as long as they fit into 64 bits.
    """
    vectors = _integers(embeddings, scale)
    asked = _integers(queries, scale).distinct().withColumn("query", F.xxhash64("vec_id", "terms"))
    asked = materialize(asked, "queries")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 1) // BLOCK_COMPONENTS)
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod("query", F.lit(blocks)) == block).toArrow().combine_chunks()
        sent = embeddings.sparkSession.sparkContext.broadcast(own)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked = sent.value
            if not len(asked):
                return
            ids, keys = asked["vec_id"].to_numpy(), asked["query"].to_numpy()
            rows, places, values = _ragged(asked["terms"].combine_chunks())
            cuts = np.searchsorted(rows, np.arange(len(ids) + 1))
            none = np.zeros(0, np.int64)
            best = [(none, none)] * len(ids)
            for batch in batches:
                postings = Postings(batch.column(0).to_numpy(), batch.column(1))
                for q in range(len(ids)):
                    part = slice(cuts[q], cuts[q + 1])
                    scores = postings.scores(places[part], values[part])
                    other = postings.ids != ids[q]
                    if len(best[q][1]) == k:
                        other &= scores >= best[q][1][-1]
                    near = _best(postings.ids[other], scores[other], k)
                    best[q] = _best(np.concatenate([best[q][0], near[0]]), np.concatenate([best[q][1], near[1]]), k)
            counts = [len(b[0]) for b in best]
            yield pa.record_batch({
                "query_id": np.repeat(ids, counts), "query": np.repeat(keys, counts),
                "vec_id": np.concatenate([b[0] for b in best]), "score": np.concatenate([b[1] for b in best]),
            })

        part = materialize(vectors.mapInArrow(search, _FOUND), "found")
        sent.destroy()
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
