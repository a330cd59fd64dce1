"""Data-quality reports on the inputs: checks that explain wrong or inflated totals.

Distinct counts are computed as two aggregation levels (distinct tuples first,
then counts) rather than ``count(DISTINCT ...)``, which keeps the plans free of
row expansion and keeps nulls as values where the reports need that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.text import INVALID_BALLOTS, is_valid_ballot, location_key, normalized_address, party_prefix
from ballotmap.operators.tally import ADDRESS, BALLOT, CANDIDATE, COUNT, MUNICIPALITY, PLACE_KEY, PLACE_NAME, UNIT

# Placeholder candidate ids of blank/spoiled votes and of party-list votes.
PLACEHOLDER_IDS = ("-1", "-3")

REGISTRY_VARIANT = ("nm_urna_candidato", "nr_candidato", "sg_partido", "nm_partido")


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Candidate ids (per unit) with two or more different registry records."""
    tuples = registry.groupBy(UNIT, CANDIDATE, *REGISTRY_VARIANT).agg(F.count(F.lit(1)).alias("n"))
    per_id = tuples.groupBy(UNIT, CANDIDATE).agg(
        F.count(F.lit(1)).cast("long").alias("variants"), F.sum("n").cast("long").alias("records")
    )
    return per_id.where(F.col("variants") >= 2)


def unregistered_ballots(votes: DataFrame, registry: DataFrame) -> DataFrame:
    """Candidate ids with votes but no registry record in their municipality."""
    voted = (
        votes.where(F.col(MUNICIPALITY).isNotNull() & F.col(CANDIDATE).isNotNull() & ~F.col(CANDIDATE).isin(*PLACEHOLDER_IDS))
        .groupBy(MUNICIPALITY, CANDIDATE)
        .agg(F.min(BALLOT).alias(BALLOT), F.sum(COUNT).cast("long").alias("votes"))
    )
    known = registry.select(F.col(UNIT).alias(MUNICIPALITY), CANDIDATE).where(F.col(MUNICIPALITY).isNotNull()).distinct()
    return voted.join(known, on=[MUNICIPALITY, CANDIDATE], how="left_anti").select(MUNICIPALITY, CANDIDATE, BALLOT, "votes")


def unknown_party_prefixes(votes: DataFrame, party_list: DataFrame, invalid: tuple[str, ...] = INVALID_BALLOTS) -> DataFrame:
    """(municipality, prefix) pairs whose two-digit party prefix is not on the national list."""
    per_ballot = (
        votes.where(is_valid_ballot(BALLOT, invalid))
        .groupBy(MUNICIPALITY, BALLOT)
        .agg(F.sum(COUNT).alias("votes"))
        .withColumn("prefix", party_prefix(BALLOT))
    )
    per_prefix = per_ballot.groupBy(MUNICIPALITY, "prefix").agg(
        F.sum("votes").cast("long").alias("votes"), F.count(F.lit(1)).cast("long").alias("ballots")
    )
    # The national party list is a fixed table of a few dozen rows.
    parties = F.broadcast(party_list.select(F.col("nr_partido").alias("prefix")).distinct())
    return per_prefix.join(parties, on="prefix", how="left_anti").select(MUNICIPALITY, "prefix", "votes", "ballots")


def party_registry_mismatch(registry: DataFrame, party_list: DataFrame) -> DataFrame:
    """Registry party tuples that differ from the national list in acronym or name, or are unknown there."""
    tuples = registry.groupBy("nr_partido", "sg_partido", "nm_partido").agg(F.count(F.lit(1)).cast("long").alias("records"))
    # The national party list is a fixed table of a few dozen rows.
    national = F.broadcast(
        party_list.select(
            F.col("nr_partido").alias("_nr"), F.col("sg_partido").alias("_sg"), F.col("nm_partido").alias("_nm")
        )
    )
    joined = tuples.join(national, tuples["nr_partido"] == national["_nr"], "left")
    issue = (
        F.when(F.col("_nr").isNull(), F.lit("unknown_number"))
        .when(~F.col("sg_partido").eqNullSafe(F.col("_sg")), F.lit("acronym"))
        .when(~F.col("nm_partido").eqNullSafe(F.col("_nm")), F.lit("name"))
    )
    return (
        joined.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("nr_partido", "sg_partido", "nm_partido", "issue", "records")
    )


def address_spelling_variants(votes: DataFrame) -> DataFrame:
    """Places whose address is typed in ways that differ only in case, white space or Unicode form.

    The normalisation (a small vectorised helper for the Unicode form) runs on the
    distinct spellings only, after a hash aggregate has reduced the vote rows.
    """
    spellings = (
        votes.where(F.col(MUNICIPALITY).isNotNull() & F.col(PLACE_NAME).isNotNull() & F.col(ADDRESS).isNotNull())
        .groupBy(MUNICIPALITY, PLACE_NAME, ADDRESS)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", normalized_address(ADDRESS))
    )
    grouped = spellings.groupBy(MUNICIPALITY, PLACE_NAME, "norm").agg(
        F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("n").cast("long").alias("rows")
    )
    return grouped.where(F.col("spellings") >= 2)


def location_key_collisions(votes: DataFrame) -> DataFrame:
    """Place keys produced by two or more different (name, address) pairs."""
    pairs = (
        votes.select(PLACE_NAME, ADDRESS)
        .distinct()
        .withColumn(PLACE_KEY, location_key(PLACE_NAME, ADDRESS))
        .where(F.col(PLACE_KEY).isNotNull())
    )
    per_key = pairs.groupBy(PLACE_KEY).agg(F.count(F.lit(1)).cast("long").alias("pairs"))
    return per_key.where(F.col("pairs") >= 2)


RETURN_KEY = ("nr_turno", "nr_zona", "nr_secao", "ds_cargo", BALLOT)


def duplicate_return_rows(votes: DataFrame) -> DataFrame:
    """Per municipality: rows, exact repeats and section/office/ballot keys with corrected counts.

    One chain of aggregations, each on the previous one's output: whole-row
    groups, then (key, count) groups, then keys, then municipalities. The raw
    rows are shuffled once, by section, which serves all steps but the last. A section's rows
    lie together in the input and repeat its place, so they compress well. (Folding
    the second step into the third with a set of counts per key measured slower.)
    """
    votes = votes.repartition(MUNICIPALITY, "nr_turno", "nr_zona", "nr_secao", "ds_cargo")
    whole = votes.groupBy(*votes.columns).agg(F.count(F.lit(1)).alias("n"))
    per_value = whole.groupBy(MUNICIPALITY, *RETURN_KEY, COUNT).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_key = per_value.groupBy(MUNICIPALITY, *RETURN_KEY).agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"), F.count(F.lit(1)).alias("values")
    )
    per_muni = per_key.groupBy(MUNICIPALITY).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("_distinct"),
        F.count_if(F.col("values") >= 2).cast("long").alias("corrected_keys"),
    )
    return per_muni.select(
        MUNICIPALITY, "rows", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"), "corrected_keys"
    )


def null_key_facts(facts: DataFrame) -> DataFrame:
    """Facts that cannot be mapped: a null place key or a null candidate id."""
    reason = F.when(F.col(PLACE_KEY).isNull(), F.lit("null_place")).when(F.col(CANDIDATE).isNull(), F.lit("null_candidate"))
    return (
        facts.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(CANDIDATE, PLACE_KEY, "votes", "reason")
    )


def rejection_reason(invalid_ballot_pattern: str = r"\A([0-9]{2}|[0-9]{5})\z"):
    """The first failed check of a vote row, or null when the row is usable."""
    return (
        F.when(F.col(MUNICIPALITY).isNull(), F.lit("null_municipality"))
        .when(F.col(COUNT).isNull(), F.lit("null_count"))
        .when(F.col(COUNT) < 0, F.lit("negative_count"))
        .when(F.col(BALLOT).isNull(), F.lit("null_ballot"))
        .when(~F.col(BALLOT).rlike(invalid_ballot_pattern), F.lit("bad_ballot"))
        .when(F.col(CANDIDATE).isNull(), F.lit("null_candidate"))
        .when(F.col(PLACE_NAME).isNull() | F.col(ADDRESS).isNull(), F.lit("null_place"))
    )


def split_vote_returns(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split vote rows into (usable rows unchanged, rejected rows with a ``reason``)."""
    checked = votes.withColumn("reason", rejection_reason())
    passed = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull())
    return passed, rejected
