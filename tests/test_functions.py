"""Column functions: the two address cleaners, labels, the half-to-even share and coordinates."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from ballotmap.functions import geo, numeric, text

ADDRESSES = [
    ("RUA DOIS, , 5", "RUA DOIS,  5", "RUA DOIS, 5"),
    ("RUA  A  B", "RUA A  B", "RUA A B"),
    ("A,,B,,C", "A, B,,C", "A, B, C"),
    (" ,RUA X ,", ",RUA X ,", "RUA X "),
    (",,,", ", ,", " "),
    ("\tRUA Z", "RUA Z", "RUA Z"),
    ("RUA  NOVA", "RUA NOVA", "RUA NOVA"),
]


def test_display_and_query_addresses(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "a string")
    got = df.select("a", text.address_display("a", "").alias("d"), text.address_query("a").alias("q")).collect()
    assert [(r.a, r.d, r.q) for r in got] == ADDRESSES


def test_null_addresses(spark):
    df = spark.createDataFrame([(None,)], "a string")
    row = df.select(text.address_display("a").alias("d"), text.address_query("a").alias("q")).first()
    assert row.d is None and row.q == ""


def test_location_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None)], "n string, a string")
    assert [r.k for r in df.select(text.location_key("n", "a").alias("k")).collect()] == ["A, B", None, None]


def test_ballot_and_party_labels(spark):
    rows = [
        ("ANA - 1 (PA)", "95", "11 - PA", "VOTO BRANCO"),
        (None, "95", None, "VOTO BRANCO"),
        (None, "96", None, "VOTO NULO"),
        (None, "11", "11 - PA", "PARTIDO ALFA"),
        (None, "77123", None, "SEM REGISTRO"),
        (None, None, None, "X"),
        (None, "11", "", "PARTIDO"),
    ]
    df = spark.createDataFrame(rows, "label string, nr string, party string, name string")
    got = df.select(
        text.ballot_label("label", "nr", "party").alias("b"), text.party_label("nr", "party", "name").alias("p")
    ).collect()
    assert [(r.b, r.p) for r in got] == [
        ("ANA - 1 (PA)", "BRANCO/NULO"),
        ("BRANCO", "BRANCO/NULO"),
        ("NULO", "BRANCO/NULO"),
        ("Legenda: 11 - PA", "11 - PA"),
        (None, "SEM REGISTRO"),
        (None, "X"),
        ("Legenda: ", "PARTIDO"),
    ]


def test_vote_share_ties_match_duckdb_half_even(spark):
    pairs = [(v, t) for t in (8000, 4000, 400, 333, 7) for v in range(0, 401)]
    df = spark.createDataFrame(pairs, "v long, t long")
    got = {(r.v, r.t): r.p for r in df.select("v", "t", numeric.percent_half_even("v", "t").alias("p")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE p (v BIGINT, t BIGINT)")
    con.executemany("INSERT INTO p VALUES (?, ?)", pairs)
    want = {(v, t): p for v, t, p in con.execute("SELECT v, t, round_even(v::DOUBLE / t * 100 * 100, 0) / 100 FROM p").fetchall()}
    assert got == want
    assert got[(2, 8000)] == 0.02


def test_vote_share_rules(spark):
    df = spark.createDataFrame(
        [(2, 8000, "11001"), (7990, 8000, "22"), (5, None, "95"), (5, 0, "11"), (5, None, "11")],
        "v long, t long, nr string",
    )
    got = [r.p for r in df.select(numeric.vote_share("v", "t", "nr").alias("p")).collect()]
    assert got == [0.02, 99.88, 0.0, None, None]


def test_clamp_keeps_nulls(spark):
    box = geo.CITY_BOX
    df = spark.createDataFrame([(None, None), (0.0, 0.0), (-22.9, -43.2), (-30.0, -50.0)], "lat double, lon double")
    got = [(r.a, r.b) for r in df.select(geo.clamp_lat("lat", box).alias("a"), geo.clamp_lon("lon", box).alias("b")).collect()]
    assert got == [(None, None), (box.north, box.east), (-22.9, -43.2), (box.south, box.west)]


def test_box_validation():
    with pytest.raises(ValueError):
        geo.Box.of({"west": 1.0, "east": 2.0, "south": 0.0})
    with pytest.raises(ValueError):
        geo.Box.of({"west": 3.0, "east": 2.0, "south": 0.0, "north": 1.0})


def test_seeded_uniform_is_stable_and_in_range(spark):
    df = spark.range(0, 2000).repartition(7)
    a = {r.id: r.u for r in df.select("id", geo.seeded_uniform(7, "id", "x").alias("u")).collect()}
    b = {r.id: r.u for r in df.repartition(3).select("id", geo.seeded_uniform(7, "id", "x").alias("u")).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    assert 0.45 < sum(a.values()) / len(a) < 0.55


def test_offsets_stay_within_radius(spark):
    df = spark.range(0, 500).select(F.col("id"), F.lit(-22.9).alias("lat"), F.lit(-43.2).alias("lon"))
    new_lat, new_lon = geo.offset_lat_lon("lat", "lon", "id", 30.0, 7)
    rows = df.select("lat", "lon", new_lat.alias("a"), new_lon.alias("b")).collect()
    for r in rows:
        dy = (r.a - r.lat) * 111000
        dx = (r.b - r.lon) * 111000 * math.cos(math.radians(r.lat))
        assert dy * dy + dx * dx <= 30.0**2 + 1e-6


def test_parse_decimal(spark):
    df = spark.createDataFrame([("-22.9",), ("",), ("-22,9",), (" 1e-3 ",), ("abc",), (None,)], "t string")
    assert [r.v for r in df.select(geo.parse_decimal("t").alias("v")).collect()] == [-22.9, None, None, 0.001, None, None]


def test_normalized_address_ignores_case_space_and_form(spark):
    # Made-up spellings of one address: NFC, NFD with a no-break space, lower case with a trailing space.
    df = spark.createDataFrame([("RUA JO\u00c3O  1",), ("RUA JOA\u0303O\u00a01",), ("rua jo\u00e3o 1 ",)], "a string")
    assert {r.n for r in df.select(text.normalized_address("a").alias("n")).collect()} == {"RUA JOÃO 1"}


def test_flat_distance_matches_the_offset_metric(spark):
    df = spark.createDataFrame([(-22.9, -43.2, -22.9001, -43.2002)], "a double, b double, c double, d double")
    got = df.select(geo.flat_distance_m("a", "b", "c", "d").alias("m")).first().m
    dy = (-22.9001 + 22.9) * 111000
    dx = (-43.2002 + 43.2) * 111000 * math.cos(math.radians(-22.9))
    assert abs(got - math.hypot(dx, dy)) < 1e-9
