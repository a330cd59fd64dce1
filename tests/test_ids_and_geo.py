"""Dense ids, incremental ids, the coordinate fixture, geocoding passes and the spreading laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ballotmap.functions.geo import CITY_BOX
from ballotmap.operators import coords, geocode
from ballotmap.operators.ids import dense_ids, number_places_incrementally

KEYS = ["b", "a", "Á", "B", "z", "aa", "ESCOLA", "É", "0", "a b"]


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_dense_ids_do_not_depend_on_partitioning(spark, partitions):
    df = spark.createDataFrame([(k,) for k in KEYS + [None]], "place_key string").repartition(5)
    got = {r.place_key: r.location_id for r in dense_ids(df, "place_key", partitions=partitions).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(KEYS, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_dense_ids_restart_per_group(spark):
    rows = [("m1", k) for k in KEYS] + [("m2", k) for k in KEYS[:3]]
    df = spark.createDataFrame(rows, "m string, place_key string")
    got = dense_ids(df, "place_key", by=("m",), partitions=3)
    ids = {(r.m, r.place_key): r.location_id for r in got.collect()}
    assert sorted(v for (m, _), v in ids.items() if m == "m2") == [1, 2, 3]
    assert sorted(v for (m, _), v in ids.items() if m == "m1") == list(range(1, len(KEYS) + 1))


def test_incremental_ids_keep_old_ids(spark):
    b1 = spark.createDataFrame([("c",), ("a",), ("a",), (None,)], "place_key string")
    b2 = spark.createDataFrame([("b",), ("a",), ("d",)], "place_key string")
    got = {r.place_key: (r.location_id, r.first_batch) for r in number_places_incrementally([b1, b2]).collect()}
    assert got == {"a": (1, 1), "c": (2, 1), "b": (3, 2), "d": (4, 2)}
    single = {r.place_key: r.location_id for r in number_places_incrementally([b1]).collect()}
    assert single == {"a": 1, "c": 2}


POINTS = [
    (2, -22.9, -43.2),
    (3, -22.9000001, -43.2000001),
    (4, -23.5, -46.6),
    (5, -25.4, -49.3),
    (6, None, None),
    (7, 0.0, 0.0),
    (8, -22.95, None),
    (10, -22.9, -43.2),
]


@pytest.fixture()
def points(spark):
    return spark.createDataFrame(
        [(i, f"RUA {i}", f"P{i}", a, b) for i, a, b in POINTS],
        "location_id long, address string, name string, lat double, lon double",
    )


def test_pending_and_limits(points):
    pending = geocode.filter_pending(points)
    assert sorted(r.location_id for r in pending.collect()) == [6, 7, 8]
    assert sorted(r.location_id for r in geocode.limit_pending(pending, limit=2).collect()) == [6, 7]
    assert sorted(r.location_id for r in geocode.limit_pending(pending, limit=0).collect()) == [6, 7, 8]
    assert geocode.effective_limit(2, all_records=True) is None
    assert geocode.effective_limit(None, configured=5) == 5


def test_coordinate_fixture(points):
    box = CITY_BOX
    clamped = coords.clamp_to_bounds(points, box)
    keepers = {r.location_id: r.keeper for r in coords.collision_keeper(clamped).collect()}
    assert keepers == {2: True, 3: False, 10: False, 4: True, 5: False}
    spread = {r.location_id: r for r in coords.spread_duplicates(clamped, box).collect()}
    assert (spread[2].lat, spread[2].lon, spread[2].moved) == (-22.9, -43.2, False)
    assert (spread[4].lat, spread[4].lon, spread[4].moved) == (box.south, box.west, False)
    assert spread[3].moved and spread[5].moved and spread[10].moved
    assert (spread[6].lat, spread[6].lon) == (None, None)
    assert (spread[7].lat, spread[7].lon) == (box.north, box.east)
    assert (spread[8].lat, spread[8].lon, spread[8].moved) == (-22.95, None, False)
    before = {r.location_id: r for r in clamped.collect()}
    for i, r in spread.items():
        if r.lat is not None and r.lon is not None:
            assert box.south <= r.lat <= box.north and box.west <= r.lon <= box.east
        if r.moved:
            b = before[i]
            dy = (r.lat - b.lat) * 111000
            dx = (r.lon - b.lon) * 111000 * math.cos(math.radians(b.lat))
            assert math.hypot(dx, dy) <= 30.0 + 1e-6


def test_spread_until_distinct_laws(spark):
    # Twenty made-up places piled on one corner and a pair in the middle of the box.
    rows = [(i, -30.0, -50.0) for i in range(1, 21)] + [(21, -22.9, -43.2), (22, -22.9, -43.2)]
    df = coords.clamp_to_bounds(spark.createDataFrame(rows, "location_id long, lat double, lon double"), CITY_BOX)
    out = coords.spread_until_distinct(df, CITY_BOX).collect()
    rounds = {r.rounds for r in out}
    assert len(rounds) == 1
    points = [(round(r.lat * 1e6), round(r.lon * 1e6)) for r in out]
    if rounds != {10}:
        assert len(set(points)) == len(points)
    by_id = {r.location_id: r for r in out}
    assert (by_id[1].lat, by_id[1].lon) == (CITY_BOX.south, CITY_BOX.west)
    assert (by_id[21].lat, by_id[21].lon) == (-22.9, -43.2)


def test_lookup_retry_and_merge(spark, points):
    # Made-up gazetteer: an exact match, a match only in another case, an unparsable point, a rank tie.
    gaz = spark.createDataFrame(
        [
            ("RUA 6", 1, "-22.91", "-43.21", "exato"),
            ("RUA 6", 2, "-22.99", "-43.29", "aproximado"),
            ("rua 7", 1, "-22.92", "-43.22", "exato"),
            ("RUA 8", 1, "-22,93", "-43.23", "exato"),
        ],
        "address string, rank int, lat string, lon string, match_kind string",
    )
    targets = geocode.filter_pending(points)
    first = {r.location_id: (r.lat, r.lon, r.found) for r in geocode.geocode_lookup(targets, gaz).collect()}
    assert first == {6: (-22.91, -43.21, True), 7: (None, None, False), 8: (None, None, False)}
    retry = geocode.geocode_retry(geocode.geocode_lookup(targets, gaz), gaz)
    passes = {r.location_id: (r.lat, r.lon, r.pass_ if hasattr(r, "pass_") else r["pass"]) for r in retry.collect()}
    assert passes == {6: (-22.91, -43.21, 1), 7: (-22.92, -43.22, 2), 8: (None, None, None)}
    merged = {r.location_id: (r.lat, r.lon) for r in geocode.merge_coordinates(points, retry).collect()}
    assert merged[8] == (None, None) and merged[2] == (-22.9, -43.2) and merged[7] == (-22.92, -43.22)
    upserted = {r.location_id: (r.lat, r.lon) for r in geocode.upsert_place_coordinates(points, geocode.merge_coordinates(points, retry)).collect()}
    assert upserted[8] == (-22.95, None) and upserted[7] == (-22.92, -43.22)
    twice = geocode.upsert_place_coordinates(
        geocode.upsert_place_coordinates(points, geocode.merge_coordinates(points, retry)),
        geocode.merge_coordinates(points, retry),
    )
    assert {r.location_id: (r.lat, r.lon) for r in twice.collect()} == upserted
    coverage = geocode.geocode_coverage(retry, CITY_BOX).first().asDict()
    assert coverage == {"targets": 3, "first_misses": 2, "found_first": 1, "found_second": 1, "never_found": 1, "outside_box": 0}


def test_fallback_chain_loosens_forms(spark):
    places = spark.createDataFrame(
        [(1, "RUA JOÃO, 10 - CENTRO, Rio de Janeiro - RJ, Brasil"), (2, "Rua João  , 20, Rio de Janeiro - RJ, Brasil")],
        "location_id long, address string",
    ).withColumn("name", F.lit("P")).withColumn("lat", F.lit(None).cast("double")).withColumn("lon", F.lit(None).cast("double"))
    gaz = spark.createDataFrame(
        [("RUA JOAO, 10, Rio de Janeiro - RJ, Brasil", 1, "-22.9", "-43.2", "exato"), ("RUA JOAO , 20, RIO DE JANEIRO - RJ, BRASIL", 1, "-22.8", "-43.3", "exato")],
        "address string, rank int, lat string, lon string, match_kind string",
    )
    got = {r.location_id: (r.lat, r.lon, r.stage) for r in geocode.geocode_fallback_chain(places, gaz).collect()}
    assert got == {1: (-22.9, -43.2, 4), 2: (-22.8, -43.3, 3)}


def test_missing_address_matches_nothing(spark):
    # A made-up gazetteer that holds an empty address.
    gaz = spark.createDataFrame([("", 1, "-22.9", "-43.2", "exato")], "address string, rank int, lat string, lon string, match_kind string")
    places = spark.createDataFrame([(1, None, "P", None, None)], "location_id long, address string, name string, lat double, lon double")
    retry = geocode.geocode_retry(geocode.geocode_lookup(places, gaz), gaz).collect()
    assert [(r.location_id, r.lat, r.lon, r["pass"]) for r in retry] == [(1, None, None, None)]
    chain = geocode.geocode_fallback_chain(places, gaz).collect()
    assert [(r.location_id, r.stage) for r in chain] == [(1, None)]


def test_sort_summary_puts_a_null_id_first(spark):
    from ballotmap.operators.summary import sort_summary

    df = spark.createDataFrame([("9", 1), (None, 2), ("10", 3), ("-1", 4), ("", 5)], "sq_candidato string, total_votes long")
    got = {r.sq_candidato: r.rank for r in sort_summary(df).collect()}
    assert got == {None: 1, "": 2, "-1": 3, "10": 4, "9": 5}
