"""Projection of final vote shares from partial returns, trained on the earlier round.

Early returns are not a fair sample of the electorate, and a raw partial share
carries the noise of which sections happened to report. The projection is a
regression estimate with the earlier round as the auxiliary variable: the
reported share is corrected by beta times the gap between the candidate's
round-1 share (among the finalists) over all sections and over the sections
reported so far. beta is fitted per municipality and candidate on the reported
sections (weighted least squares of the section's round-2 share on its round-1
share). Where the rounds move together, beta is near 1 (a uniform swing);
where they do not, it is near 0 and the projection falls back to the reported share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.functions.text import is_valid_ballot
from ballotmap.operators.returns import CARRIED, RETURN_KEY, latest_returns
from ballotmap.operators.tally import BALLOT, CANDIDATE, COUNT, MUNICIPALITY, OFFICE
from ballotmap.session import materialize

SECTION = (MUNICIPALITY, "nr_zona", "nr_secao")


def _valid(returns: DataFrame) -> DataFrame:
    return returns.where(is_valid_ballot(BALLOT) & F.col(MUNICIPALITY).isNotNull() & F.col(CANDIDATE).isNotNull())


def _shares(per_section: DataFrame, votes: str) -> DataFrame:
    """Each candidate's share of the summed ``votes`` per municipality."""
    per_candidate = per_section.groupBy(MUNICIPALITY, CANDIDATE).agg(F.sum(votes).cast("double").alias("_v"))
    totals = per_candidate.groupBy(MUNICIPALITY).agg(F.sum("_v").alias("_t"))
    return per_candidate.join(totals, on=MUNICIPALITY).select(
        MUNICIPALITY, CANDIDATE, F.try_divide(F.col("_v"), F.col("_t")).alias("share")
    )


def projected_final_share(
    returns: DataFrame,
    cutoff,
    office: str = "Prefeito",
    target_round: int = 2,
    training_round: int = 1,
) -> DataFrame:
    """Per municipality and finalist: reported, projected and (for evaluation) final shares, in percent.

    ``cutoff`` is a timestamp; returns stamped after it are unknown to the
    projection. Corrections and repeats are merged first (latest stamp wins). Municipalities
    without any return by then are left out.
    """
    keys = [MUNICIPALITY, CANDIDATE]
    race = returns.where((F.col(OFFICE) == office) & F.col("nr_turno").isin(target_round, training_round))
    race = materialize(race.select(*RETURN_KEY, *CARRIED), "race")
    target = race.where(F.col("nr_turno") == target_round)
    per_section = lambda rows: _valid(latest_returns(rows)).groupBy(*SECTION, CANDIDATE).agg(F.sum(COUNT).alias("votes"))
    reported = materialize(per_section(target.where(F.col("dt_carga") <= F.lit(cutoff).cast("timestamp"))), "reported")
    first_round = materialize(per_section(race.where(F.col("nr_turno") == training_round)), "first-round")

    # Where fewer than two candidates have been reported, the leaders of the earlier round fill up.
    received = reported.select(*keys).distinct().withColumn("_received", F.lit(True))
    leaders = first_round.groupBy(*keys).agg(F.sum("votes").alias("_v")).join(reported.select(MUNICIPALITY).distinct(), MUNICIPALITY, "left_semi")
    order = Window.partitionBy(MUNICIPALITY).orderBy(F.col("_received").desc_nulls_last(), F.col("_v").desc_nulls_last(), CANDIDATE)
    finalists = received.join(leaders, keys, "full_outer").withColumn("_rank", F.row_number().over(order))
    finalists = materialize(finalists.where("_rank <= 2 or _received").select(*keys), "finalists")

    earlier = first_round.join(finalists, on=keys, how="left_semi")
    reported_sections = reported.select(*SECTION).distinct()
    earlier_on_reported = earlier.join(reported_sections, on=list(SECTION), how="left_semi")

    s2_known = _shares(reported, "votes").withColumnRenamed("share", "reported_share")
    s1_known = _shares(earlier_on_reported, "votes").withColumnRenamed("share", "_s1_known")
    s1_all = _shares(earlier, "votes").withColumnRenamed("share", "_s1_all")
    s_final = _shares(per_section(target), "votes").withColumnRenamed("share", "final_share")

    # Section-level pairs (round-1 share x, round-2 share y), weighted by the section's round-2 valid votes.
    r2_total = reported.groupBy(*SECTION).agg(F.sum("votes").alias("_w"))
    r1_total = earlier.groupBy(*SECTION).agg(F.sum("votes").alias("_t1"))
    pairs = (
        reported.join(r2_total, on=list(SECTION))
        .join(r1_total, on=list(SECTION))
        .join(earlier.withColumnRenamed("votes", "_v1"), on=[*SECTION, CANDIDATE], how="left")
        .where(F.col("_w") > 0)
        .select(
            *keys,
            F.col("_w").cast("double").alias("w"),
            F.try_divide(F.coalesce(F.col("_v1"), F.lit(0)).cast("double"), F.col("_t1").cast("double")).alias("x"),
            (F.col("votes") / F.col("_w")).cast("double").alias("y"),
        )
        .where(F.col("x").isNotNull())
    )
    fit = pairs.groupBy(*keys).agg(
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("x")).alias("swx"),
        F.sum(F.col("w") * F.col("y")).alias("swy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("swxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("swxy"),
    )
    sxx = F.col("swxx") - F.col("swx") * F.col("swx") / F.col("sw")
    sxy = F.col("swxy") - F.col("swx") * F.col("swy") / F.col("sw")
    fit = fit.select(*keys, F.when(sxx > F.lit(1e-12), sxy / sxx).otherwise(F.lit(0.0)).alias("beta"))
    gap = F.coalesce(F.col("_s1_all") - F.col("_s1_known"), F.lit(0.0))
    reported_share = F.coalesce("reported_share", F.lit(0.0))
    projected = reported_share + F.coalesce(F.col("beta"), F.lit(0.0)) * gap

    sections_known = reported_sections.groupBy(MUNICIPALITY).agg(F.count(F.lit(1)).cast("long").alias("reported_sections"))
    sections_all = target.select(*SECTION).distinct().groupBy(MUNICIPALITY).agg(
        F.count(F.lit(1)).cast("long").alias("total_sections")
    )
    out = (
        finalists.join(s2_known, on=keys, how="left")
        .join(s1_known, on=keys, how="left")
        .join(s1_all, on=keys, how="left")
        .join(fit, on=keys, how="left")
        .join(s_final, on=keys, how="left")
        .join(sections_known, on=MUNICIPALITY, how="left")
        .join(sections_all, on=MUNICIPALITY, how="left")
    )
    return out.select(
        MUNICIPALITY,
        CANDIDATE,
        (reported_share * 100).alias("reported_share"),
        (projected * 100).alias("projected_share"),
        (F.col("final_share") * 100).alias("final_share"),
        "reported_sections",
        "total_sections",
    )


def first_return_time(returns: DataFrame, office: str = "Prefeito", target_round: int = 2):
    """Earliest stamp of a round's returns (one scalar)."""
    row = returns.where((F.col(OFFICE) == office) & (F.col("nr_turno") == target_round)).agg(F.min("dt_carga")).collect()[0]
    return row[0]
