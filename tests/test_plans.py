"""Plan shape: filters and columns reach the scan, no Python UDF or Cartesian product in the tabulation."""

from __future__ import annotations

from ballotmap.plans.tabulate import tabulate
from ballotmap.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tabulation_plan(spark, small_dir):
    tab = tabulate(tables.section_votes(spark, small_dir), tables.candidacies(spark, small_dir))
    plan = _plan(tab.facts)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_municipality_filter_and_columns_reach_the_scan(spark, small_dir):
    from ballotmap.operators.tally import filter_municipality, tally_votes

    tally = tally_votes(filter_municipality(tables.section_votes(spark, small_dir), "60011"))
    plan = _plan(tally)
    assert "PushedFilters: [IsNotNull(cd_municipio), EqualTo(cd_municipio,60011)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "nm_municipio" not in scan and "sg_uf" not in scan and "dt_carga" not in scan


def test_rollup_is_a_hash_aggregate(spark, small_dir):
    from ballotmap.operators.tally import ballot_rollup

    plan = _plan(ballot_rollup(tables.section_votes(spark, small_dir)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _exchanges(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "Exchange" in line and "Single" not in line]


def test_repeats_are_counted_after_one_shuffle_by_section(spark, small_dir):
    from ballotmap.operators.quality import duplicate_return_rows

    last, first = _exchanges(duplicate_return_rows(tables.section_votes(spark, small_dir)))
    assert "nr_secao" in first and "nr_votavel" not in first and "nr_secao" not in last


def test_watermarks_do_not_move_the_returns(spark, small_dir):
    from pyspark.sql import functions as F

    from ballotmap.streaming.returns import with_watermarks

    votes = tables.section_votes(spark, small_dir).withColumn("arrival_batch", F.col("nr_zona") % 3)
    plan = _plan(with_watermarks(votes, 3600))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_tally_shuffles_once_by_place(spark, small_dir):
    from ballotmap.operators.tally import tally_votes

    (moved,) = _exchanges(tally_votes(tables.section_votes(spark, small_dir), ("cd_municipio",)))
    assert "place_key" in moved and "sq_candidato" not in moved


def test_council_seats_leave_place_texts_unread(spark, small_dir):
    from ballotmap.plans.jobs import council_seats_job

    assert "ds_local_votacao_endereco" not in _plan(council_seats_job(spark, small_dir))
