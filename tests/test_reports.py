"""Reports and checks on a few returns made up for the test, with expected rows worked out by hand."""

from __future__ import annotations

import glob

import pytest

from ballotmap.operators.analytics import office_totals_by_municipality, round_comparison
from ballotmap.operators.quality import split_vote_returns
from ballotmap.plans import jobs
from ballotmap.streaming.returns import ChangelogTable

VOTES = (
    "cd_municipio string, nr_turno int, nr_zona int, nr_secao int, ds_cargo string, nr_votavel string, nm_votavel string, qt_votos long, "
    "sq_candidato string, nm_local_votacao string, ds_local_votacao_endereco string"
)


@pytest.fixture()
def votes(spark):
    return spark.createDataFrame(
        [
            ("60011", 1, 1, 1, "Prefeito", "11", "ANA", 5, "100", "SCHOOL", "STREET 1"),
            ("60011", 1, 1, 1, "Prefeito", "11", "ANA", 5, "100", "SCHOOL", "STREET 1"),
            ("60011", 1, 1, 2, "Prefeito", "22", "BIA", 7, "200", "SCHOOL", "STREET 1"),
            ("60011", 1, 1, 2, "Prefeito", "95", "VOTO BRANCO", 2, "-1", "SCHOOL", "STREET 1"),
            ("60011", 1, 1, 3, "Prefeito", None, "LOST", None, None, None, "STREET 2"),
            ("60011", 2, 1, 1, "Prefeito", "11", "ANA", 9, "100", "SCHOOL", "STREET 1"),
        ],
        VOTES,
    )


def test_party_label_repeats_only_per_party_pair(spark, votes, scratch):
    votes.write.parquet(f"{scratch}/section_votes.parquet")
    registry = [("100", "ANA"), ("100", "Ana "), ("200", "BIA")]
    rows = [(i, "60011", "Prefeito", "11" if i == "100" else "22", n, "11" if i == "100" else "22", "PX" if i == "100" else "PY") for i, n in registry]
    rows.append(("300", "60011", "Vereador", "22001", "CAIO", "22", "PZ"))
    columns = "sq_candidato string, sg_ue string, ds_cargo string, nr_candidato string, nm_urna_candidato string, nr_partido string, sg_partido string"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/candidacies.parquet")
    got = sorted((r["nm_votavel"], r["party"]) for r in jobs.party_label_job(spark, scratch).collect())
    assert got == [("ANA", "11 - PX")] * 3 + [("BIA", "22 - PY"), ("BIA", "22 - PZ"), ("LOST", "LOST"), ("VOTO BRANCO", "BRANCO/NULO")]


def test_office_totals(votes):
    got = {r["nr_turno"]: (r["votes"], r["valid"], r["sections"], r["places"], r["candidates"]) for r in office_totals_by_municipality(votes).collect()}
    assert got == {1: (19, 17, 3, 1, 2), 2: (9, 9, 1, 1, 1)}


def test_round_comparison_keeps_finalists(votes):
    got = [(r["sq_candidato"], r["votes_1"], r["votes_2"], r["change"]) for r in round_comparison(votes).collect()]
    assert got == [("100", 10, 9, -1)]


def test_accepted_and_rejected_rows_are_all_rows(spark, votes):
    odd = votes.limit(1).selectExpr(*(f"'11\\n' as {c}" if c == "nr_votavel" else c for c in votes.columns))
    accepted, rejected = split_vote_returns(votes.union(odd))
    assert accepted.columns == votes.columns
    assert accepted.count() == 5
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_ballot", "null_count"]


def test_half_written_batch_is_not_read(spark, scratch):
    table = ChangelogTable(f"{scratch}/table", ("k",))
    rows = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.epoch_path(0)}/attempt=lost")
    table.write_batch(rows, 0)
    table.write_batch(rows, 0)
    assert table.rows(spark).count() == 2
