"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """(source, source_size, target): words that each source is to give.

    Sources in code-point order (null last) take ``weights`` in turn and share the total size. No
    target exceeds ``most`` times its source's size; what is cut off goes to the others by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1)).withColumn("top", most * F.col("source_size"))
    # In this order, sources at their top come first; the level is what the rest gets for each weight.
    rank = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.sum("top").over(rank.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.sum("weight").over(rank.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0.0))) / ahead
    levels = weighed.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") < F.col("top"))
    final = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("free"), final * F.col("weight")).otherwise(F.col("top")).alias("target"))


def planned_copies(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0, seed: int = 0, keep: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Return (row, size, source_size, target, copies) for every row of ``docs`` (doc_id, text, source, ...).

    ``row`` holds the input columns named in ``keep``; without the text, far less is shuffled. Within a source every document expects target / source_size
    copies. Documents stand in order of size; the running sum of their expected copies plus one
    random offset gives a copy for each whole number that it crosses. So the copies of a source hold
    about its target of words, and no document is taken more than ``most`` times (rounded up). The
    size is the number of words (null text: 0). Equal input and seed give equal copies; rows that
    repeat a doc_id are told apart by their text. An empty table gives an empty result.

    Rows are numbered along one range partitioning, so a large source is spread over many tasks.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.struct(*keep).alias("row"), size.alias("size"), F.col("source"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("tie"))
    order = ["source", "size", "tie"]
    placed = sized.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "size", "source", F.monotonically_increasing_id().alias("place"))
    placed = materialize(placed, "placed").withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("source", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.sum("size").alias("size"))
    runs = materialize(runs, "runs")
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("earlier", F.coalesce(earlier, F.lit(0)))
    targets = source_targets(runs, weights, most).withColumnRenamed("source", "s")
    runs = runs.join(targets, F.col("source").eqNullSafe(F.col("s"))).select("s", F.col("part").alias("p"), "first", "earlier", "source_size", "target")
    offset = F.pmod(F.xxhash64(F.lit(seed), "s"), F.lit(1 << 30)) / (1 << 30)
    rank = F.col("place") - F.col("first") + F.col("earlier")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)
    joined = placed.join(runs, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as :func:`planned_copies` says, columns unchanged."""
    planned = planned_copies(docs, weights, most, seed).where("copies > 0")
    return planned.select("row", F.explode(F.expr("sequence(1L, copies)"))).select("row.*")
