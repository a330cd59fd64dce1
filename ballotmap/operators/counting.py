"""How a race developed on election night, and how it will end, from counts in the order they were received."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.functions.text import INVALID_BALLOTS
from ballotmap.session import materialize

RACE = ("election_year", "cd_municipio")
#: Running totals are taken within slices of so many seconds, so that a large race is spread over many tasks.
SLICE_SECONDS = 900


def race_decided_at(counts: DataFrame) -> DataFrame:
    """Return (election_year, cd_municipio, winner, decided_at, lead_changes, counted), one row per race.

    ``counts`` has (received_at, election_year, cd_municipio, section_id, nr_votavel, qt_votos, ...).
    Exact repeats count once, blank and spoiled votes not at all, and a null count is 0. The leader after
    each ``received_at`` has the most votes so far, the smaller number winning a tie. ``decided_at``
    is when the winner took the lead for good, and ``counted`` the part of the race's votes received by then
    (null for a race without votes). The stored order of rows makes no difference.

    Each race is cut into slices of time. What a slice starts from, the totals and the leader before it, comes
    from small tables with a row for each slice.
    """
    rows = counts.distinct().where(~F.col("nr_votavel").isin(*INVALID_BALLOTS))
    rows = rows.select(*RACE, "received_at", "nr_votavel", F.coalesce("qt_votos", F.lit(0)).alias("votes"))
    part = F.floor(F.unix_timestamp("received_at") / SLICE_SECONDS).alias("slice")
    received = rows.groupBy(*RACE, part, "received_at", "nr_votavel").agg(F.sum("votes").alias("votes"))
    received = materialize(received, "received")

    # A race has at most a hundred ballot numbers, so its list of them fits in a row.
    numbers = received.groupBy(*RACE).agg(F.collect_set("nr_votavel").alias("numbers"))
    slices = received.select(*RACE, "slice").distinct().join(numbers, [*RACE]).select(*RACE, "slice", F.explode("numbers").alias("nr_votavel"))
    sums = received.groupBy(*RACE, "slice", "nr_votavel").agg(F.sum("votes").alias("votes"))
    earlier = F.sum("votes").over(Window.partitionBy(*RACE, "nr_votavel").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    start = slices.join(sums, [*RACE, "slice", "nr_votavel"], "left").select(*RACE, "slice", "nr_votavel", F.coalesce(earlier, F.lit(0)).alias("before"))

    times = received.groupBy(*RACE, "slice", "received_at").agg(F.map_from_entries(F.collect_list(F.struct("nr_votavel", "votes"))).alias("new"))
    grid = times.join(start, [*RACE, "slice"]).withColumn("votes", F.coalesce(F.expr("new[nr_votavel]"), F.lit(0)))
    so_far = F.col("before") + F.sum("votes").over(Window.partitionBy(*RACE, "slice", "nr_votavel").orderBy("received_at"))
    totals = grid.select(*RACE, "slice", "received_at", "nr_votavel", so_far.alias("total"))
    leaders = totals.groupBy(*RACE, "slice", "received_at").agg(
        F.min(F.struct((-F.col("total")).alias("_"), "nr_votavel"))["nr_votavel"].alias("leader"), F.sum("total").alias("counted")
    )
    before = F.lag("leader").over(Window.partitionBy(*RACE, "slice").orderBy("received_at"))
    moment = F.struct("received_at", "counted", "leader")
    parts = leaders.withColumn("changed", before != F.col("leader")).groupBy(*RACE, "slice").agg(
        F.min(moment).alias("first"), F.max(moment).alias("last"), F.count_if("changed").alias("changes"), F.max(F.when(F.col("changed"), moment)).alias("change")
    )
    over = F.lag("last.leader").over(Window.partitionBy(*RACE).orderBy("slice"))
    parts = parts.withColumn("over", over).select(
        *RACE, "last", (F.col("changes") + F.when(F.col("over") != F.col("first.leader"), 1).otherwise(0)).alias("changes"),
        F.coalesce("change", F.when(F.col("over").isNull() | (F.col("over") != F.col("first.leader")), F.col("first"))).alias("change"),
    )
    races = parts.groupBy(*RACE).agg(F.max("last").alias("last"), F.sum("changes").cast("long").alias("lead_changes"), F.max("change").alias("change"))
    return races.select(
        *RACE, F.col("last.leader").alias("winner"), F.col("change.received_at").alias("decided_at"), "lead_changes",
        (F.col("change.counted") / F.nullif(F.col("last.counted"), F.lit(0))).alias("counted"),
    )


def _sections(counts: DataFrame) -> DataFrame:
    """One row for each counted ballot number of a section, without repeats, blank and spoiled votes."""
    rows = counts.distinct().where(~F.col("nr_votavel").isin(*INVALID_BALLOTS))
    return rows.select("election_year", "cd_municipio", "section_id", "nr_votavel", "received_at", F.coalesce("qt_votos", F.lit(0)).alias("votes"))


def _stability(both: DataFrame) -> DataFrame:
    """(cd_municipio, slope): how far a section's leaning carried over between two elections.

    ``both`` has the votes ``before`` and ``after`` of each ballot number in sections counted both times. The slope is
    the regression of later on earlier shares within each ballot number, weighted by the later votes.
    """
    place = ["cd_municipio", "section_id"]
    totals = both.groupBy(*place).agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after")).where("all_before > 0 and all_after > 0")
    weight = totals.groupBy("cd_municipio").agg(F.sum("all_after").alias("w"))
    x, y, w = F.col("before") / F.col("all_before"), F.col("after") / F.col("all_after"), F.col("all_after")
    # Sections without votes for a number add nothing to these sums but their weight.
    sums = both.join(totals, place).groupBy("cd_municipio", "nr_votavel").agg(
        F.sum(w * x).alias("x"), F.sum(w * y).alias("y"), F.sum(w * x * x).alias("xx"), F.sum(w * x * y).alias("xy")
    )
    centred = sums.join(weight, "cd_municipio").groupBy("cd_municipio").agg(
        F.sum(F.col("xy") - F.col("x") * F.col("y") / F.col("w")).alias("xy"), F.sum(F.col("xx") - F.col("x") * F.col("x") / F.col("w")).alias("xx")
    )
    return centred.select("cd_municipio", F.when(F.col("xx") > 1e-12, F.least(F.greatest(F.col("xy") / F.col("xx"), F.lit(0.0)), F.lit(1.5))).otherwise(0.0).alias("slope"))


def project_counts(counts: DataFrame, year: int, cutoff, earlier: tuple[int, int]) -> DataFrame:
    """Project the final shares of the races of ``year`` from what had been received by ``cutoff``.

    Returns (cd_municipio, nr_votavel, reported_share, projected_share, final_share, reported_sections,
    expected_sections), shares in percent; ``final_share`` is for comparison only. Sections that count fast lean
    otherwise than slow ones, so the raw partial share is off. A section still to come is expected to have as many
    votes as in the last of the two ``earlier`` elections, changed as in the reported sections, and to depart
    from the reported mean as it did then. How far such departures last is learned from the two earlier elections
    alone. A ballot number that is new gets its reported share everywhere. Races of which nothing was received
    are left out, sections that were not open last time are unknown until they report.
    """
    before, last = earlier
    rows = materialize(_sections(counts.where(F.col("election_year").isin(year, before, last))), "sections")
    place = ["cd_municipio", "section_id"]
    in_year = lambda y: F.when(F.col("election_year") == y, F.col("votes"))
    received = F.when((F.col("election_year") == year) & (F.col("received_at") <= F.lit(cutoff).cast("timestamp")), F.col("votes"))
    wide = rows.groupBy(*place, "nr_votavel").agg(
        F.sum(in_year(before)).alias("before"), F.sum(in_year(last)).alias("last"), F.sum(in_year(year)).alias("final"), F.sum(received).alias("received")
    )
    wide = materialize(wide, "wide")
    past = wide.where("before is not null or last is not null").select(*place, "nr_votavel", *(F.coalesce(a, F.lit(0)).alias(b) for a, b in (("before", "before"), ("last", "after"))))
    slope = _stability(past)

    reports = wide.groupBy(*place).agg(F.sum("received").isNotNull().alias("reported"), F.sum("last").isNotNull().alias("known"))
    here, known = F.col("reported"), F.col("known")
    sums = wide.join(reports, place).groupBy("cd_municipio", "nr_votavel").agg(
        F.coalesce(F.sum("received"), F.lit(0)).alias("votes"), F.coalesce(F.sum("final"), F.lit(0)).alias("final"),
        F.coalesce(F.sum(F.when(here & known, F.col("received"))), F.lit(0)).alias("matched"),
        F.coalesce(F.sum(F.when(here, F.col("last"))), F.lit(0)).alias("last_here"), F.coalesce(F.sum(F.when(~here, F.col("last"))), F.lit(0)).alias("last_there"),
    )
    race = Window.partitionBy("cd_municipio")  # a row for each ballot number
    total = lambda c: F.sum(c).over(race)
    ratio = F.coalesce(F.try_divide(total("matched"), total("last_here")), F.lit(1.0))
    share = F.col("votes") / total("votes")
    last_share = F.coalesce(F.try_divide(F.col("last_here"), total("last_here")), F.lit(0.0))
    to_come = ratio * (total("last_there") * (share - F.col("slope") * last_share) + F.col("slope") * F.col("last_there"))
    stands = F.col("votes") > 0
    expected = F.when(stands, F.greatest(F.col("votes") + to_come, F.lit(0.0))).otherwise(0.0)
    sections = reports.groupBy("cd_municipio").agg(F.count_if("reported").alias("reported_sections"), F.count_if(here | known).alias("expected_sections"))
    begun = sums.join(slope, "cd_municipio", "left").fillna(0.0, ["slope"]).withColumn("_all", total("votes")).where("_all > 0")
    projected = begun.withColumn("reported_share", 100 * share).withColumn("expected", expected).where("votes > 0 or final > 0")
    return projected.join(sections, "cd_municipio").select(
        "cd_municipio", "nr_votavel", "reported_share", (100 * F.col("expected") / total("expected")).alias("projected_share"),
        (100 * F.col("final") / total("final")).alias("final_share"), "reported_sections", "expected_sections",
    )
