"""Result reports built on the tally and the facts: party totals, winners, rates and rankings.

Per-group top-k reports use ``row_number()`` with a rank filter, which Spark
plans as a window group limit: each task keeps only the top rows of each
group before the shuffle, so a group that holds a third of the rows (such as
the blank-vote id present at every place) is cut down map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.functions.numeric import percent_half_even, sum_or_zero
from ballotmap.functions.text import BLANK_BALLOT, INVALID_BALLOTS, INVALID_PARTY_LABEL, SPOILED_BALLOT, is_valid_ballot
from ballotmap.operators.quality import PLACEHOLDER_IDS
from ballotmap.operators.tally import BALLOT, CANDIDATE, COUNT, MUNICIPALITY, OFFICE, PLACE_KEY, with_place_key


def party_totals_by_place(facts: DataFrame, precision: int = 2) -> DataFrame:
    """Votes per (place, party label) with the share of the place's valid vote; 0.0 for blank/spoiled."""
    grouped = facts.groupBy(PLACE_KEY, "party").agg(
        F.sum("votes").cast("long").alias("votes"), F.max("total_votes_location").alias("total_votes_location")
    )
    share = F.when(F.col("party") == INVALID_PARTY_LABEL, F.lit(0.0)).otherwise(
        percent_half_even("votes", "total_votes_location", precision)
    )
    return grouped.withColumn("share", share)


def party_of_ballot() -> F.Column:
    """'BRANCO' for 95, 'NULO' for 96, null for a missing number, else the two-digit party prefix."""
    ballot = F.col(BALLOT)
    return (
        F.when(ballot == BLANK_BALLOT, F.lit("BRANCO"))
        .when(ballot == SPOILED_BALLOT, F.lit("NULO"))
        .when(ballot.isNotNull(), F.substring(ballot, 1, 2))
    )


def party_totals_by_municipality(votes: DataFrame) -> DataFrame:
    """Votes per municipality, round, office and party; share of the group's party votes, unrounded.

    The share's denominator is a window over the already aggregated rows, whose
    groups hold one row per party.
    """
    grouped = (
        votes.withColumn("party", party_of_ballot())
        .groupBy(MUNICIPALITY, "nr_turno", OFFICE, "party")
        .agg(sum_or_zero(COUNT).alias("votes"))
    )
    is_party = F.col("party").isNotNull() & ~F.col("party").isin("BRANCO", "NULO")
    denominator = F.sum(F.when(is_party, F.col("votes"))).over(Window.partitionBy(MUNICIPALITY, "nr_turno", OFFICE))
    share = F.when(is_party, F.try_divide(F.col("votes").cast("double"), denominator.cast("double")) * F.lit(100.0))
    return grouped.withColumn("share", share)


def place_winners(votes: DataFrame) -> DataFrame:
    """Leading candidate id per (place, office) in round 1 with its margin over the runner-up."""
    rows = with_place_key(
        votes.where(
            (F.col("nr_turno") == 1)
            & is_valid_ballot(BALLOT)
            & F.col(CANDIDATE).isNotNull()
            & (F.col(CANDIDATE) != F.lit("-3"))
        )
    ).where(F.col(PLACE_KEY).isNotNull())
    per_candidate = rows.groupBy(PLACE_KEY, OFFICE, CANDIDATE).agg(sum_or_zero(COUNT).alias("votes"))
    order = Window.partitionBy(PLACE_KEY, OFFICE).orderBy(F.col("votes").desc(), F.col(CANDIDATE).asc())
    top2 = per_candidate.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 2)
    pivot = top2.groupBy(PLACE_KEY, OFFICE).agg(
        F.max(F.when(F.col("_rank") == 1, F.col(CANDIDATE))).alias("winner"),
        F.max(F.when(F.col("_rank") == 1, F.col("votes"))).alias("votes"),
        F.max(F.when(F.col("_rank") == 2, F.col("votes"))).alias("_second"),
    )
    return pivot.select(
        PLACE_KEY,
        OFFICE,
        "winner",
        F.col("votes").cast("long").alias("votes"),
        (F.col("votes") - F.coalesce(F.col("_second"), F.lit(0))).cast("long").alias("margin"),
    )


def candidate_top_places(facts: DataFrame, k: int = 3) -> DataFrame:
    """Each candidate's ``k`` places with the highest share (ties: more votes, then smaller id)."""
    distinct = (
        facts.where(F.col("proportion").isNotNull() & F.col("location_id").isNotNull())
        .select(CANDIDATE, "location_id", "proportion", "votes")
        .distinct()
    )
    order = Window.partitionBy(CANDIDATE).orderBy(
        F.col("proportion").desc(), F.col("votes").desc(), F.col("location_id").asc()
    )
    ranked = distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(CANDIDATE, F.col("rank").cast("int"), "location_id", "proportion", "votes")


def invalid_vote_rate_by_place(votes: DataFrame) -> DataFrame:
    """Blank and spoiled votes as a share of all votes per (place, office)."""
    rows = with_place_key(votes)
    grouped = rows.groupBy(PLACE_KEY, OFFICE).agg(
        sum_or_zero(F.when(F.col(BALLOT) == BLANK_BALLOT, F.col(COUNT))).alias("blank"),
        sum_or_zero(F.when(F.col(BALLOT) == SPOILED_BALLOT, F.col(COUNT))).alias("spoiled"),
        sum_or_zero(COUNT).alias("total"),
    )
    rate = F.try_divide((F.col("blank") + F.col("spoiled")).cast("double"), F.col("total").cast("double"))
    return grouped.withColumn("rate", F.when(F.col("total") != 0, rate))


def candidate_vote_concentration(tally: DataFrame) -> DataFrame:
    """Herfindahl index and top-place share of each candidate's votes across places."""
    rows = tally.where(F.col(PLACE_KEY).isNotNull() & (F.col("votes") > 0))
    grouped = rows.groupBy(CANDIDATE).agg(
        F.count(F.lit(1)).cast("long").alias("places"),
        F.sum("votes").cast("long").alias("total"),
        F.sum(F.col("votes").cast("double") * F.col("votes").cast("double")).alias("_sq"),
        F.max("votes").alias("_max"),
    )
    total = F.col("total").cast("double")
    return grouped.select(
        CANDIDATE,
        "places",
        "total",
        (F.col("_sq") / (total * total)).alias("hhi"),
        (F.col("_max").cast("double") / total).alias("top_share"),
    )


def round_comparison(votes: DataFrame, office: str = "Prefeito") -> DataFrame:
    """Votes per place in round 1 and round 2 for candidates who reached round 2."""
    rows = with_place_key(votes.where((F.col(OFFICE) == office) & F.col(MUNICIPALITY).isNotNull()))
    grouped = rows.groupBy(MUNICIPALITY, CANDIDATE, PLACE_KEY).agg(
        sum_or_zero(F.when(F.col("nr_turno") == 1, F.col(COUNT))).alias("votes_1"),
        sum_or_zero(F.when(F.col("nr_turno") == 2, F.col(COUNT))).alias("votes_2"),
        F.max(F.col("nr_turno") == 2).alias("_second"),
    )
    reached = F.max("_second").over(Window.partitionBy(MUNICIPALITY, CANDIDATE))
    kept = grouped.where(F.col(CANDIDATE).isNotNull()).withColumn("_reached", reached).where("_reached").drop("_second", "_reached")
    return kept.withColumn("change", (F.col("votes_2") - F.col("votes_1")).cast("long"))


def office_totals_by_municipality(votes: DataFrame, invalid: tuple[str, ...] = INVALID_BALLOTS) -> DataFrame:
    """Votes, valid votes, sections, places and candidates per municipality, round and office."""
    race = [MUNICIPALITY, "nr_turno", OFFICE]
    # Without the candidate there are few rows for each section, so little is left to count.
    rows = with_place_key(votes).groupBy(*race, "nr_zona", "nr_secao", PLACE_KEY).agg(
        sum_or_zero(COUNT).alias("votes"),
        sum_or_zero(F.when(is_valid_ballot(BALLOT, invalid), F.col(COUNT))).alias("valid"),
    )
    candidates = votes.where(~F.col(CANDIDATE).isin(*PLACEHOLDER_IDS)).select(*race, CANDIDATE).distinct()
    return rows.unionByName(candidates, allowMissingColumns=True).groupBy(*race).agg(
        sum_or_zero("votes").alias("votes"),
        sum_or_zero("valid").alias("valid"),
        F.count_distinct("nr_zona", "nr_secao").cast("long").alias("sections"),
        F.count_distinct(PLACE_KEY).cast("long").alias("places"),
        F.count(CANDIDATE).cast("long").alias("candidates"),
    )


def top_candidates_by_municipality(votes: DataFrame, registry: DataFrame, k: int = 10, office: str = "Vereador") -> DataFrame:
    """The ``k`` most voted candidates of an office in round 1 of each municipality, with ballot names."""
    rows = votes.where(
        (F.col("nr_turno") == 1)
        & (F.col(OFFICE) == office)
        & F.col(MUNICIPALITY).isNotNull()
        & F.col(CANDIDATE).isNotNull()
        & ~F.col(CANDIDATE).isin(*PLACEHOLDER_IDS)
    )
    totals = rows.groupBy(MUNICIPALITY, CANDIDATE).agg(sum_or_zero(COUNT).alias("votes"))
    order = Window.partitionBy(MUNICIPALITY).orderBy(F.col("votes").desc(), F.col(CANDIDATE).asc())
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = registry.groupBy(F.col("sg_ue").alias(MUNICIPALITY), CANDIDATE).agg(
        F.min("nm_urna_candidato").alias("ballot_name")
    )
    return top.join(names, on=[MUNICIPALITY, CANDIDATE], how="left").select(
        MUNICIPALITY, F.col("rank").cast("int"), CANDIDATE, "votes", "ballot_name"
    )


def candidate_swing_by_zone(votes: DataFrame, office: str = "Prefeito", invalid: tuple[str, ...] = INVALID_BALLOTS) -> DataFrame:
    """Each runoff finalist's share of the zone's valid vote in rounds 1 and 2, and the swing in points.

    Finalists are candidate ids with round-2 votes in their municipality; a zone
    without valid votes in a round has a null share for it.
    """
    rows = votes.where((F.col(OFFICE) == office) & F.col(MUNICIPALITY).isNotNull() & is_valid_ballot(BALLOT, invalid))
    per_candidate = rows.groupBy(MUNICIPALITY, "nr_zona", CANDIDATE).agg(
        sum_or_zero(F.when(F.col("nr_turno") == 1, F.col(COUNT))).alias("_v1"),
        sum_or_zero(F.when(F.col("nr_turno") == 2, F.col(COUNT))).alias("_v2"),
        F.max(F.col("nr_turno") == 2).alias("_second"),
    )
    zone, everywhere = Window.partitionBy(MUNICIPALITY, "nr_zona"), Window.partitionBy(MUNICIPALITY, CANDIDATE)
    joined = per_candidate.withColumn("_t1", F.sum("_v1").over(zone)).withColumn("_t2", F.sum("_v2").over(zone))
    joined = joined.where(F.col(CANDIDATE).isNotNull()).withColumn("_reached", F.max("_second").over(everywhere)).where("_reached")
    share1 = F.try_divide(F.col("_v1").cast("double"), F.col("_t1").cast("double")) * F.lit(100.0)
    share2 = F.try_divide(F.col("_v2").cast("double"), F.col("_t2").cast("double")) * F.lit(100.0)
    return joined.select(
        MUNICIPALITY, "nr_zona", CANDIDATE, share1.alias("share_1"), share2.alias("share_2"), (share2 - share1).alias("swing")
    )
