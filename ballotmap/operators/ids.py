"""Dense, ordered surrogate ids without a single-partition window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id()``
leaves gaps. Here the distinct keys are range-partitioned and sorted, each row
gets its partition index and position, the result is checkpointed (the range
bounds come from a sample, so a recomputation could move rows between
partitions), and each partition's starting offset is the sum of the sizes of
the partitions before it. Ids are 1..N in binary (UTF-8 byte) order of the key,
whatever the partitioning or the order of the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.session import freeze

_POSITION_BITS = 33


def dense_ids(
    df: DataFrame,
    key: str,
    id_col: str = "location_id",
    by: tuple[str, ...] = (),
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number distinct non-null ``key`` values start..start+N-1 in key order, restarting per ``by`` group.

    ``df`` must hold one row per (``by``, ``key``); rows with a null key are dropped.
    """
    spark = df.sparkSession
    keyed = df.where(F.col(key).isNotNull())
    order = [*by, key]
    # Without an explicit count, adaptive execution may merge adjacent ranges, which keeps the order.
    ranged = keyed.repartitionByRange(partitions, *order) if partitions else keyed.repartitionByRange(*order)
    ranked = ranged.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranked = freeze(ranked)
    ranked = ranked.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    # One row per partition: its size bounded by the partition count, so the offsets are broadcast.
    sizes = sorted((r["_part"], r["count"]) for r in ranked.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in sizes:
        offsets.append((int(part), int(running)))
        running += count
    offset_table = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    ranked = ranked.join(F.broadcast(offset_table), on="_part", how="inner")
    global_index = F.col("_offset") + F.col("_pos")
    ranked = ranked.withColumn("_g", global_index.cast("long"))
    if by:
        firsts = ranked.groupBy(*by).agg(F.min("_g").alias("_g0"))
        ranked = ranked.join(firsts, on=list(by), how="inner").withColumn("_g", F.col("_g") - F.col("_g0"))
    result = ranked.withColumn(id_col, (F.col("_g") + F.lit(start)).cast("long"))
    return result.drop("_mid", "_part", "_pos", "_g", "_g0", "_offset")


def extend_ids(
    existing: DataFrame,
    candidates: DataFrame,
    key: str,
    id_col: str = "location_id",
) -> DataFrame:
    """Keep existing ids and give keys not yet numbered the next ids in key order.

    ``existing`` holds (key, id) with ids 1..N; ``candidates`` holds one row per key.
    Returns every key of both inputs with its id.
    """
    top = existing.agg(F.max(id_col).alias("m")).collect()[0]["m"] or 0
    fresh = candidates.select(key).join(existing.select(key), on=key, how="left_anti")
    numbered = dense_ids(fresh, key, id_col=id_col, start=int(top) + 1)
    return existing.select(key, id_col).unionByName(numbered.select(key, id_col))


def number_places_incrementally(batches: list[DataFrame], key: str = "place_key", id_col: str = "location_id") -> DataFrame:
    """Number the places of successive batches: known places keep their ids, new ones get the next ids.

    Each batch holds rows with a ``key`` column; returns one row per non-null key
    with its id and ``first_batch``, the 1-based batch that first held it.
    """
    ids = None
    seen = None
    for number, batch in enumerate(batches, start=1):
        places = batch.select(key).where(F.col(key).isNotNull()).distinct()
        if ids is None:
            ids = dense_ids(places, key, id_col=id_col).select(key, id_col)
            seen = ids.select(key).withColumn("first_batch", F.lit(number))
        else:
            before = ids
            ids = freeze(extend_ids(before, places, key, id_col))
            fresh = ids.join(before.select(key), on=key, how="left_anti").select(key).withColumn("first_batch", F.lit(number))
            seen = seen.unionByName(fresh)
    return ids.join(seen, on=key, how="inner").select(key, id_col, F.col("first_batch").cast("int"))
