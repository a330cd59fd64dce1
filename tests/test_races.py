"""Whole races, tables that are updated in place and lookups, on a few rows made up for the test."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ballotmap.operators.analytics import candidate_swing_by_zone
from ballotmap.operators.coords import impute_missing_coordinates
from ballotmap.operators.forecast import projected_final_share
from ballotmap.operators.geocode import geocode_fallback_chain
from ballotmap.operators.races import council_seats, unusual_sections
from ballotmap.plans import jobs

NOON = datetime.datetime(2028, 10, 1, 12)
RETURNS = (
    "nr_turno int, cd_municipio string, nr_zona int, nr_secao int, ds_cargo string, nr_votavel string, qt_votos long, "
    "sq_candidato string, dt_carga timestamp, nm_local_votacao string, ds_local_votacao_endereco string"
)


def returns(spark, rows):
    """Returns from (round, section, office, number, votes); zone 1 of municipality 1, stamped by section."""
    full = [(t, "1", 1, s, o, n, v, n, NOON + datetime.timedelta(hours=s), "SCHOOL", "STREET") for t, s, o, n, v in rows]
    return spark.createDataFrame(full, RETURNS)


def test_council_seats(spark):
    # Party 10 has 100 votes (40 for the list), party 20 has 50; the averages are 100, 50, 50 and 25.
    votes = returns(spark, [(1, 1, "Vereador", n, v) for n, v in
        [("10", 40), ("10001", 20), ("10002", 40), ("10003", 0), ("20001", 25), ("20002", 25), ("95", 90), (None, 5)]])
    names = spark.createDataFrame([("1", "Vereador", "10002", "BIA"), ("1", "Vereador", "10002", "ANA"), ("1", "Prefeito", "20001", "CAIO")],
        "sg_ue string, ds_cargo string, nr_candidato string, nm_urna_candidato string")
    got = [tuple(r)[1:] for r in council_seats(votes, names).orderBy("seat").collect()]
    assert got == [(1, "10", "10002", 40, "ANA"), (2, "10", "10001", 20, None), (3, "20", "20001", 25, None), (4, "20", "20002", 25, None)]
    assert council_seats(votes, names, seats=2).count() == 2


def test_unusual_sections(spark):
    votes = returns(spark, [(1, s, "Prefeito", n, v) for s, n, v in [(1, "11", 10), (2, "11", 5), (2, "22", 5), (3, "22", 10), (4, "11", None)]])
    got = {r["nr_secao"]: (r["votes"], r["distance"]) for r in unusual_sections(votes).collect()}
    assert got[1] == (10, pytest.approx(0.75)) and got[3] == (10, pytest.approx(0.75))
    assert got[2] == (10, pytest.approx(0.0)) and got[4] == (0, None)


def test_swing_counts_finalists_everywhere(spark):
    votes = returns(spark, [(1, 1, "Prefeito", "11", 6), (1, 1, "Prefeito", "22", 2), (1, 1, "Prefeito", "33", 2), (2, 1, "Prefeito", "11", 5), (2, 1, "Prefeito", "22", 5)])
    got = {r["sq_candidato"]: (r["share_1"], r["share_2"], r["swing"]) for r in candidate_swing_by_zone(votes).collect()}
    assert got == {"11": pytest.approx((60, 50, -10)), "22": pytest.approx((20, 50, 30))}


def test_projection_keeps_a_finalist_without_reported_votes(spark):
    first = [(1, s, "Prefeito", n, v) for s in (1, 2) for n, v in (("11", 50), ("22", 30), ("33", 20))]
    votes = returns(spark, [*first, (2, 1, "Prefeito", "11", 10), (2, 2, "Prefeito", "22", 10)])
    got = {r["sq_candidato"]: (r["reported_share"], r["final_share"]) for r in projected_final_share(votes, NOON + datetime.timedelta(hours=1)).collect()}
    assert got == {"11": (100, 50), "22": (0, 50)}


def test_points_that_are_not_trusted_do_not_move_an_estimate(spark):
    places = spark.createDataFrame([(1, "RUA A, 1 - B", -22.9, -43.2, True), (2, "RUA A, 2 - B", -23.1, -43.8, False), (3, "RUA A, 3 - B", None, None, False)],
        "location_id long, address string, lat double, lon double, inside boolean")
    got = {r["location_id"]: (r["lat"], r["method"]) for r in impute_missing_coordinates(places, trusted=F.col("inside")).collect()}
    assert got[1][1] == got[2][1] == "located" and got[3] == (pytest.approx(-22.9), "street_district")


def test_different_points_of_one_loose_address_are_no_match(spark):
    places = spark.createDataFrame([(1, "RUA É"), (2, "RUA Ó")], "location_id long, address string")
    found = [("rua e", 1, "1", "2"), ("RUA E", 1, "1", "2"), ("RUA E", 2, "9", "9"), ("rua o", 1, "1", "2"), ("RUA O", 1, "3", "2")]
    gazetteer = spark.createDataFrame(found, "address string, rank int, lat string, lon string")
    got = {r["location_id"]: (r["lat"], r["lon"], r["stage"]) for r in geocode_fallback_chain(places, gazetteer).collect()}
    assert got == {1: (1.0, 2.0, 3), 2: (None, None, None)}


def test_returns_table_is_updated_in_place(spark, scratch):
    early = returns(spark, [(1, 1, "Prefeito", "11", 5), (1, 2, "Prefeito", "11", 6)])
    late = early.withColumn("qt_votos", F.lit(9).cast("long")).withColumn("dt_carga", F.expr("dt_carga + interval 1 day")).limit(1)
    early.write.parquet(f"{scratch}/a/section_votes.parquet")
    late.write.parquet(f"{scratch}/b/section_votes.parquet")
    early.union(late).write.parquet(f"{scratch}/both/section_votes.parquet")
    run = lambda batch, table: sorted(map(tuple, jobs.upsert_section_returns_job(spark, f"{scratch}/{batch}", f"{scratch}/{table}").collect()))
    run("a", "one")
    merged = run("b", "one")
    assert merged == run("b", "one") == run("a", "one") == run("both", "two")
    assert len(merged) == 2


def test_places_table_is_updated_in_place(spark, small_dir, scratch):
    run = lambda: sorted(map(str, jobs.upsert_place_coordinates_job(spark, small_dir, f"{scratch}/places").collect()))
    assert run() == run()
