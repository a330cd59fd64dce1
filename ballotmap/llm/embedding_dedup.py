"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned under which the signs of a vector's components make a balanced binary code
that keeps close vectors close. Several rotations, each learned from another start, give enough bits for a
number of tables. In a table, two vectors meet if their bits there differ in two places at most: both
then have a common neighbour that is one flip away from each (or nearer). Pairs that meet are
verified with the original vectors.

Tables are wider for more vectors, so that few of those that are not close meet, and there are as many as it
takes to find a pair at the threshold in one of them with a probability of 0.98.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.llm.components import connected_components
from ballotmap.session import materialize

#: Least width of a table in bits, and the probability with which a pair at the threshold is found.
LEAST_BITS, FOUND = 20, 0.98
#: The rotations are learned from about so many vectors, chosen by a hash of their values.
FIT_ROWS = 20_000
#: A length of vectors with fewer rows in that sample gets rotations that are not fitted to them.
FIT_LEAST = 100
#: A mean of unit vectors is taken off only up to this squared length; beyond, it would drive close ones apart.
MOST_MEAN = 0.5


def _by_length(*columns: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield (rows, matrices): the list columns as matrices, for the rows of each length."""
    lengths = columns[0].value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, [c.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1) for c in columns]


def learn_rotation(sample: np.ndarray, rounds: int = 20, seed: int = 0) -> np.ndarray:
    """The rotation of centred vectors that lies nearest to its own signs, from a random start."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds if len(sample) else 0):
        left, _, right = np.linalg.svd(np.where(sample @ rotation > 0, 1.0, -1.0).T @ sample)
        rotation = (left @ right).T
    return rotation


def table_count(bits: int, cosine: float) -> int:
    """Number of tables of ``bits`` bits in which vectors at this cosine meet with probability ``FOUND``."""
    differ = math.acos(min(max(cosine, 0.0), 1.0)) / math.pi
    meet = sum(math.comb(bits, k) * differ**k * (1 - differ) ** (bits - k) for k in range(3))
    return max(1, math.ceil(math.log(1 - FOUND) / math.log1p(-min(meet, 0.999))))


def _codes(vectors: DataFrame, learned: dict[int, tuple[np.ndarray, list[np.ndarray]]], bits: int, tables: int) -> DataFrame:
    """(vec_id, length, print, values): a vector's bits in each table, and its first 64 bits of all."""
    sent = vectors.sparkSession.sparkContext.broadcast(learned)
    fitted: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.int64(1) << np.arange(bits)
        for batch in batches:
            for rows, (unit,) in _by_length(batch.column(1)):
                length = unit.shape[1]
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                if length not in fitted:
                    fitted[length] = sent.value.get(length) or (0.0, [learn_rotation(unit[:0], seed=k) for k in range(-(-bits * tables // length))])
                mean, rotations = fitted[length]
                signs = np.concatenate([(unit - mean) @ r > 0 for r in rotations], axis=1)[:, : bits * tables]
                first = np.zeros((len(rows), 64), np.uint8)
                first[:, : signs.shape[1]] = signs[:, :64]
                values = (signs.reshape(len(rows), tables, bits) @ weights).astype(np.int64)
                yield pa.record_batch({
                    "vec_id": batch.column(0).take(pa.array(rows)), "length": np.full(len(rows), length, np.int32),
                    "print": np.packbits(first, axis=1, bitorder="little").view("<i8").ravel(),
                    "values": pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * tables, values.ravel()),
                })

    return vectors.mapInArrow(code, "vec_id long, length int, print long, values array<long>")


def _near_codes(codes: DataFrame, bits: int, cosine: float) -> DataFrame:
    """(a, b): each pair that meets in a table, once, if all their first bits look as close."""
    differ = math.acos(min(max(cosine, 0.0), 1.0)) / math.pi
    radius = min(64, math.ceil(64 * differ + 5 * math.sqrt(64 * differ * (1 - differ))))
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << k).cast("long") for k in range(bits)))
    rows = codes.select("vec_id", "length", "print", F.posexplode("values").alias("t", "value"))
    rows = rows.select("vec_id", "length", "print", "t", "value", F.explode(flips).alias("flip"))
    rows = rows.select("vec_id", "length", "print", "t", "value", F.col("value").bitwiseXOR(F.col("flip")).alias("meet"))
    x, y = rows.alias("x"), rows.alias("y")
    apart = F.col("x.value").bitwiseXOR(F.col("y.value"))
    # Two values that are two flips apart have two common neighbours; the pair is kept at the smaller.
    low = apart.bitwiseAND(-apart)
    once = F.col("x.meet") == F.least(F.col("x.value").bitwiseXOR(low), F.col("x.value").bitwiseXOR(apart).bitwiseXOR(low))
    same = (F.col("x.t") == F.col("y.t")) & (F.col("x.meet") == F.col("y.meet")) & (F.col("x.length") == F.col("y.length"))
    near = same & (F.col("x.vec_id") < F.col("y.vec_id")) & (F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= radius) & once
    # The codes are a small table, but each makes hundreds of rows here: too many to broadcast.
    return x.join(y.hint("merge"), near).select(F.col("x.vec_id").alias("a"), F.col("y.vec_id").alias("b")).distinct()


def _verified(pairs: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """The pairs whose cosine in double precision is at least ``least``."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, (one, two) in _by_length(batch.column(2), batch.column(3)):
                cosine = np.einsum("ij,ij->i", one, two) / (np.linalg.norm(one, axis=1) * np.linalg.norm(two, axis=1))
                yield batch.select([0, 1]).take(pa.array(rows[cosine >= least]))

    side = lambda name, column: vectors.select(F.col("vec_id").alias(name), F.col("embedding").alias(column))
    return pairs.join(side("a", "one").hint("merge"), "a").join(side("b", "two").hint("merge"), "b").select("a", "b", "one", "two").mapInArrow(close, "a long, b long")


def link_vectors(embeddings: DataFrame, least: float = 0.9, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding, ...).

    Vectors link when their cosine is at least ``least``; ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest vec_id reachable over links and ``kept`` marks it.
    Equal vectors are compared once, and only vectors of the same length with one another. Vectors that are
    null, zero or hold a null or non-finite component link with nothing, as do rows without vec_id. Rows that repeat a
    vec_id with equal vectors count as further links. Other columns are ignored.
    """
    # Tables of ids look small enough to be broadcast long after they have outgrown Spark's driver: joins shuffle.
    shuffled = lambda table: table.hint("merge")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("vec_id is not null").where(F.size("embedding") > 0).where(finite & F.exists("embedding", lambda x: x != 0))
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = materialize(classes.select("vec_id", "embedding", "copies"), "vectors")
    count = classes.count()
    part = int(min(1.0, fit_rows / max(count, 1)) * (1 << 30))
    sample = classes.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) <= part).select("embedding").toArrow()["embedding"].combine_chunks()
    units = {m.shape[1]: m / np.linalg.norm(m, axis=1, keepdims=True) for rows_, (m,) in _by_length(sample) if len(rows_) >= FIT_LEAST}
    means = {n: unit.mean(axis=0) for n, unit in units.items()}
    means = {n: mean if mean @ mean <= MOST_MEAN else np.zeros(n) for n, mean in means.items()}
    # What is taken off all vectors makes close ones less alike.
    common = max((float(mean @ mean) for mean in means.values()), default=0.0)
    cosine = (least - common) / (1 - common)
    bits = max(LEAST_BITS, min(60, math.ceil(1.2 * math.log2(max(count, 2)))))
    tables = table_count(bits, cosine)
    learned = {n: (means[n], [learn_rotation(unit - means[n], seed=k) for k in range(-(-bits * tables // n))]) for n, unit in units.items()}
    codes = materialize(_codes(classes.select("vec_id", "embedding"), learned, bits, tables), "codes")
    links = materialize(_verified(_near_codes(codes, bits, cosine), classes, least), "links")
    copies = usable.join(shuffled(classes.select(F.col("vec_id").alias("first"), "embedding", "copies")), "embedding").select("vec_id", "first", "copies")
    others = links.union(links.select("b", "a")).join(shuffled(classes.select(F.col("vec_id").alias("b"), "copies")), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    groups = connected_components(links.union(copies.where("vec_id != first").select("vec_id", "first")))
    counted = copies.join(shuffled(others), F.col("first") == F.col("a"), "left").groupBy("vec_id").agg(F.max(F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"))
    found = rows.select("vec_id").join(shuffled(counted), "vec_id", "left").join(shuffled(groups), F.col("vec_id") == F.col("node"), "left")
    own = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), own.eqNullSafe(F.col("vec_id")).alias("kept"))
