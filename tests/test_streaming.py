"""Streams over arrival files: final state equals the batch result, and a restart does not double count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ballotmap.sources import tables
from ballotmap.streaming import returns as S

from .sqlcheck import rows_of


@pytest.fixture(scope="module")
def votes(spark, small_dir):
    return tables.section_votes(spark, small_dir)


def _write_arrivals(df, root: str, parts: int, start: int = 0, stop: int | None = None):
    ordered = df.withColumn("_r", F.monotonically_increasing_id())
    for i in range(start, parts if stop is None else stop):
        ordered.where(F.pmod(F.col("_r"), F.lit(parts)) == i).drop("_r").coalesce(1).write.parquet(f"{root}/{i:04d}")


def test_totals_survive_a_restart(spark, votes, scratch):
    source, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    # The first run sees half of the arrivals; a second run with the same checkpoint picks up the rest.
    _write_arrivals(votes, source, 4, 0, 2)
    S.keep_running(spark, f"{source}/*", votes.schema, S.candidate_total_updates, S.CANDIDATE_TOTAL_KEY, table, ckpt, "t1")
    _write_arrivals(votes, source, 4, 2, 4)
    t = S.keep_running(spark, f"{source}/*", votes.schema, S.candidate_total_updates, S.CANDIDATE_TOTAL_KEY, table, ckpt, "t2")
    S.keep_running(spark, f"{source}/*", votes.schema, S.candidate_total_updates, S.CANDIDATE_TOTAL_KEY, table, ckpt, "t3")
    got = S.candidate_totals_view(t, spark)
    batch = votes.groupBy(*S.CANDIDATE_TOTAL_KEY).agg(
        F.coalesce(F.sum("qt_votos"), F.lit(0)).cast("long").alias("votes"), F.count(F.lit(1)).cast("long").alias("rows")
    )
    assert rows_of(got) == rows_of(batch, got.columns)


@pytest.mark.parametrize("build, keys, view", [
    (lambda rows: S.place_share_updates(rows, "60011"), S.SHARE_KEY, S.place_shares_view),
    (S.arrival_window_updates, S.WINDOW_KEY, S.arrival_windows_view),
], ids=["place_shares", "arrival_windows"])
def test_shares_and_windows_survive_a_restart(spark, votes, scratch, build, keys, view):
    source = f"{scratch}/in"
    run = lambda name: view(S.keep_running(spark, f"{source}/*", votes.schema, build, keys, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", name), spark)
    _write_arrivals(votes, source, 4, 0, 2)
    run("stopped")
    _write_arrivals(votes, source, 4, 2, 4)
    assert rows_of(run("stopped")) == rows_of(run("whole"))


def test_shares_and_windows_equal_batch(spark, votes, scratch, small_dir):
    from ballotmap.plans import jobs

    source = f"{scratch}/in"
    _write_arrivals(votes, source, 3)
    t = S.keep_running(
        spark, f"{source}/*", votes.schema, lambda r: S.place_share_updates(r, "60011"), S.SHARE_KEY, f"{scratch}/t", f"{scratch}/c", "shares", 1
    )
    got = S.place_shares_view(t, spark)
    assert rows_of(got) == rows_of(jobs.vote_share_job(spark, small_dir), got.columns)
    w = S.keep_running(spark, f"{source}/*", votes.schema, S.arrival_window_updates, S.WINDOW_KEY, f"{scratch}/w", f"{scratch}/wc", "windows", 1)
    windows = S.arrival_windows_view(w, spark)
    expected = (
        votes.withColumn("window_start", F.window("dt_carga", "15 minutes").start)
        .groupBy("cd_municipio", "window_start")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct("nr_turno", "nr_zona", "nr_secao").cast("long").alias("sections"),
            F.sum("qt_votos").cast("long").alias("votes"),
        )
    )
    assert rows_of(windows) == rows_of(expected, windows.columns)


def test_late_flags_follow_the_watermark(spark, votes, scratch):
    source = f"{scratch}/in"
    early = votes.where("dt_carga < timestamp'2028-10-01 21:00:00'")
    late = votes.where("dt_carga >= timestamp'2028-10-01 21:00:00'")
    late.coalesce(1).write.parquet(f"{source}/0000")
    early.coalesce(1).write.parquet(f"{source}/0001")
    flagged = S.flag_late_returns(spark, f"{source}/*", votes.schema, f"{scratch}/out", f"{scratch}/ckpt", delay_seconds=0)
    assert flagged.count() == votes.count()
    first = flagged.where("arrival_batch = 0")
    assert first.where("late").count() == 0
    top = late.agg(F.max("dt_carga")).first()[0]
    second = flagged.where("arrival_batch = 1")
    assert second.where("late").count() == early.where(F.col("dt_carga") < F.lit(top)).count()


def test_late_flags_by_delivery_number(spark, scratch):
    # Made-up returns: delivery number, minutes after nine o'clock, votes.
    rows = [(1, 0, 10), (1, 90, 11), (2, 20, 12), (2, 40, 13), (2, None, 14), (3, 200, 15), (4, 139, 16), (4, 140, 17), (None, 0, 18)]
    made = spark.createDataFrame(rows, "delivery long, minute int, qt_votos long")
    stamp = F.expr("timestamp'2028-10-01 09:00:00' + make_interval(0, 0, 0, 0, 0, minute, 0)")
    names = ["cd_municipio", "nr_turno", "nr_zona", "nr_secao", "ds_cargo", "nr_votavel"]
    made = made.select("delivery", "qt_votos", stamp.alias("dt_carga"), *(F.lit("1").alias(c) for c in names))
    made.repartition(3).write.parquet(f"{scratch}/in")
    got = S.flag_late_returns(spark, f"{scratch}/in", made.schema, f"{scratch}/out", f"{scratch}/c", 3600, None, "delivery")
    # Watermarks: none, 9:30, 9:30 and 11:20.
    assert {r["qt_votos"]: r["late"] for r in got.collect()} == {10: False, 11: False, 12: True, 13: False, 14: False, 15: False, 16: True, 17: False, 18: False}


def test_empty_stream_gives_an_empty_table(spark, votes, scratch):
    source = f"{scratch}/in"
    votes.limit(0).write.parquet(f"{source}/0000")
    t = S.keep_running(spark, f"{source}/*", votes.schema, S.candidate_total_updates, S.CANDIDATE_TOTAL_KEY, f"{scratch}/t", f"{scratch}/c", "empty")
    got = S.candidate_totals_view(t, spark)
    assert got.count() == 0 and got.columns == [*S.CANDIDATE_TOTAL_KEY, "votes", "rows"]
