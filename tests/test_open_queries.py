"""Queries without a fixed output: projection, imputation and the combined map layers, checked by laws."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ballotmap.functions.geo import CITY_BOX
from ballotmap.operators.coords import impute_missing_coordinates
from ballotmap.operators.forecast import projected_final_share
from ballotmap.plans import jobs
from ballotmap.sources import tables

T0 = datetime.datetime(2028, 10, 29, 20, 0, 0)
SCHEMA = (
    "dt_carga timestamp, nr_turno int, cd_municipio string, nr_zona int, nr_secao int, ds_cargo string, "
    "nr_votavel string, qt_votos long, sq_candidato string"
)


def _election(spark):
    # Made-up two-round mayoral race: 20 sections; in every section candidate A gains 10 points between rounds.
    rows = []
    for s in range(20):
        a1 = 30 + 2 * s
        b1 = 100 - a1
        a2, b2 = a1 + 10, b1 - 10
        stamp1 = T0 - datetime.timedelta(days=28) + datetime.timedelta(minutes=s)
        stamp2 = T0 + datetime.timedelta(minutes=s)
        rows += [
            (stamp1, 1, "1", 1, s, "Prefeito", "10", a1, "A"),
            (stamp1, 1, "1", 1, s, "Prefeito", "20", b1, "B"),
            (stamp1, 1, "1", 1, s, "Prefeito", "30", 50, "C"),
            (stamp2, 2, "1", 1, s, "Prefeito", "10", a2, "A"),
            (stamp2, 2, "1", 1, s, "Prefeito", "20", b2, "B"),
        ]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("nm_local_votacao", F.lit("ESCOLA")).withColumn("ds_local_votacao_endereco", F.lit("RUA 1"))


def test_projection_equals_final_when_everything_is_in(spark):
    votes = _election(spark)
    out = projected_final_share(votes, T0 + datetime.timedelta(hours=5)).collect()
    assert {r.sq_candidato for r in out} == {"A", "B"}
    for r in out:
        assert abs(r.projected_share - r.final_share) < 1e-9
        assert r.reported_sections == r.total_sections == 20


def test_projection_corrects_biased_early_returns(spark):
    votes = _election(spark)
    # Only the first five sections (A's weakest) have reported.
    out = {r.sq_candidato: r for r in projected_final_share(votes, T0 + datetime.timedelta(minutes=4, seconds=30)).collect()}
    a = out["A"]
    assert a.reported_sections == 5
    assert abs(a.reported_share - a.final_share) > 5
    assert abs(a.projected_share - a.final_share) < 1e-6
    assert abs(out["A"].projected_share + out["B"].projected_share - 100) < 1e-6


def test_projection_job_runs_on_the_tables(spark, small_dir):
    rows = jobs.projected_runoff_share_job(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert 0 <= r.reported_share <= 100 and r.reported_sections <= r.total_sections


def test_imputation_uses_the_nearest_level(spark):
    # Made-up places: two located on one street of CENTRO, one on another street of CENTRO, three to impute.
    rows = [
        (1, "RUA A, 1 - CENTRO, Rio de Janeiro - RJ, Brasil", -22.90, -43.20),
        (2, "RUA A, 9 - CENTRO, Rio de Janeiro - RJ, Brasil", -22.92, -43.22),
        (3, "RUA B, 5 - CENTRO, Rio de Janeiro - RJ, Brasil", -22.80, -43.10),
        (4, "RUA A, 5 - CENTRO, Rio de Janeiro - RJ, Brasil", None, None),
        (5, "RUA C, 5 - CENTRO, Rio de Janeiro - RJ, Brasil", None, None),
        (6, "RUA Z, 5 - LONGE, Rio de Janeiro - RJ, Brasil", None, None),
    ]
    df = spark.createDataFrame(rows, "location_id long, address string, lat double, lon double")
    got = {r.location_id: r for r in impute_missing_coordinates(df).collect()}
    assert got[4].method == "street_district" and abs(got[4].lat + 22.91) < 1e-9
    assert got[5].method == "district" and abs(got[5].lat - (-22.90 - 22.92 - 22.80) / 3) < 1e-9
    assert got[6].method is None and got[6].lat is None
    assert got[1].method == "located" and got[1].lat == -22.90


def test_map_layers_obey_their_laws(spark, small_dir):
    places = jobs.tabulate_and_locate_job(spark, small_dir).collect()
    ids = {r.location_id: r.display for r in jobs.dense_location_ids_job(spark, small_dir).collect()}
    assert {r.location_id: r.address for r in places} == ids
    for r in places:
        if r.lat is not None and r.lon is not None:
            assert CITY_BOX.south <= r.lat <= CITY_BOX.north and CITY_BOX.west <= r.lon <= CITY_BOX.east
        if r.raw_lat is None:
            assert r.lat is None
    layer = jobs.candidate_map_layer_job(spark, small_dir)
    facts = jobs.tabulate_municipality_job(spark, small_dir).where(F.col("location_id").isNotNull())
    assert layer.count() == facts.count()
    per_place = layer.groupBy("location_id").agg(F.count_distinct(F.coalesce(F.col("lat"), F.lit(999.0))).alias("n"))
    assert per_place.where("n > 1").count() == 0


def test_fallback_stages_one_and_two_agree_with_retry(spark, small_dir):
    chain = {r.location_id: (r.lat, r.lon, r.stage) for r in jobs.geocode_fallback_chain_job(spark, small_dir).collect()}
    retry = {r.location_id: (r.lat, r.lon, r["pass"]) for r in jobs.geocode_retry_job(spark, small_dir).collect()}
    assert set(chain) == set(retry)
    for k, (lat, lon, p) in retry.items():
        if p is not None:
            assert chain[k] == (lat, lon, p)
        else:
            assert chain[k][2] in (None, 3, 4)
    assert len(tables.known_places(spark, small_dir).collect()) >= len(chain)
