"""Published streaming queries: each reads ``section_votes`` of ``data_dir`` as a stream.

Each job runs its streaming query until it has caught up with the input
(``availableNow``), with its checkpoint and changelog table in a fresh folder
under the session's checkpoint root, and returns the table's current view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotmap.plans.tabulate import DEFAULT_MUNICIPALITY
from ballotmap.session import scratch_path
from ballotmap.sources import tables
from ballotmap.operators.returns import RETURN_KEY
from ballotmap.streaming import returns as S


def _source(spark: SparkSession, data_dir: str):
    path = f"{data_dir.rstrip('/')}/{tables.SECTION_VOTES}.parquet"
    return path, tables.section_votes(spark, data_dir).schema


def _run(spark: SparkSession, data_dir: str, name: str, build, keys) -> S.ChangelogTable:
    source, schema = _source(spark, data_dir)
    root = scratch_path(spark, name)
    return S.keep_running(spark, source, schema, build, keys, f"{root}/table", f"{root}/checkpoint", name)


def stream_candidate_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running votes and rows per municipality, round, office and candidate id."""
    table = _run(spark, data_dir, "candidate_totals", S.candidate_total_updates, S.CANDIDATE_TOTAL_KEY)
    return S.candidate_totals_view(table, spark)


def stream_place_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live share of the valid vote per candidate and place of the capital."""
    table = _run(
        spark,
        data_dir,
        "place_shares",
        lambda rows: S.place_share_updates(rows, DEFAULT_MUNICIPALITY),
        S.SHARE_KEY,
    )
    return S.place_shares_view(table, spark)


def stream_arrival_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, sections and votes per municipality and 15-minute window of generation time."""
    table = _run(spark, data_dir, "arrival_windows", S.arrival_window_updates, S.WINDOW_KEY)
    return S.arrival_windows_view(table, spark)


def stream_latest_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current count per section, office and ballot, corrections replacing earlier counts."""
    source, schema = _source(spark, data_dir)
    root = scratch_path(spark, "latest_returns")
    current = S.keep_latest_returns(spark, source, schema, f"{root}/table", f"{root}/checkpoint")
    return current.select(*RETURN_KEY, "dt_carga", "qt_votos")


def late_returns(spark: SparkSession, deliveries: str, arrival: str) -> DataFrame:
    """Every return with a flag for arriving behind the event-time watermark (one-hour delay).

    ``deliveries`` is a folder of parquet files with returns; their column ``arrival`` numbers the deliveries.
    """
    root = scratch_path(spark, "late_returns")
    schema = spark.read.parquet(deliveries).schema
    return S.flag_late_returns(spark, deliveries, schema, f"{root}/out", f"{root}/checkpoint", max_files_per_trigger=None, arrival=arrival)
