"""Per-candidate summary, its text-ordered ranking and the published fact columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.operators.ids import dense_ids
from ballotmap.operators.tally import CANDIDATE

SUMMARY_COLUMNS = (
    "sq_candidato",
    "candidate",
    "party",
    "total_votes",
    "locations",
    "min_abs_votes",
    "max_abs_votes",
    "min_prop_votes",
    "max_prop_votes",
)

PUBLISHED_FACT_COLUMNS = (
    "sq_candidato",
    "location_id",
    "votes",
    "proportion",
    "total_votes_location",
    "candidate",
    "party",
)


def candidate_summary(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per candidate id (null id included): label, party, totals and extremes.

    Label and party come from the fact with the lowest place id (null ids last),
    ties by the smallest label. ``locations`` counts distinct place ids, a null id
    counting as one value. Minimum and maximum share ignore null shares.

    Two aggregation levels replace a distinct count: first per (candidate, place),
    then per candidate, so no row expansion is planned.
    """
    per_place = facts.groupBy(*by, CANDIDATE, "location_id").agg(
        F.sum("votes").alias("votes"),
        F.min("votes").alias("min_votes"),
        F.max("votes").alias("max_votes"),
        F.min("proportion").alias("min_prop"),
        F.max("proportion").alias("max_prop"),
        F.min(F.struct("candidate", "party")).alias("label"),
    )
    first = F.struct(
        F.col("location_id").isNull().alias("_null_id"),
        F.col("location_id"),
        F.col("label.candidate").alias("candidate"),
        F.col("label.party").alias("party"),
    )
    summary = per_place.groupBy(*by, CANDIDATE).agg(
        F.min(first).alias("_first"),
        F.sum("votes").cast("long").alias("total_votes"),
        F.count(F.lit(1)).cast("long").alias("locations"),
        F.min("min_votes").cast("long").alias("min_abs_votes"),
        F.max("max_votes").cast("long").alias("max_abs_votes"),
        F.min("min_prop").alias("min_prop_votes"),
        F.max("max_prop").alias("max_prop_votes"),
    )
    return summary.select(
        *by,
        CANDIDATE,
        F.col("_first.candidate").alias("candidate"),
        F.col("_first.party").alias("party"),
        "total_votes",
        "locations",
        "min_abs_votes",
        "max_abs_votes",
        "min_prop_votes",
        "max_prop_votes",
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """Rank candidates by id compared as text, a null id first; ``rank`` is the 1-based position.

    The ranking uses the range-partitioned dense numbering, so it needs no
    single-partition window. The sort key puts a null id (as ``''``) before every
    id (prefixed with ``\x01``, which keeps their binary order).
    """
    key = F.when(F.col(CANDIDATE).isNull(), F.lit("")).otherwise(F.concat(F.lit("\u0001"), F.col(CANDIDATE)))
    ranked = dense_ids(summary.withColumn("_sort_key", key), "_sort_key", id_col="rank")
    return ranked.drop("_sort_key")


def project_results(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The published fact columns with their output types."""
    return facts.select(
        *by,
        F.col("sq_candidato").cast("string"),
        F.col("location_id").cast("long"),
        F.col("votes").cast("long"),
        F.col("proportion").cast("double"),
        F.col("total_votes_location").cast("long"),
        F.col("candidate").cast("string"),
        F.col("party").cast("string"),
    )
