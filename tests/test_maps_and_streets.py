"""Tiles, two gazetteers, house numbers, misspelled addresses, nearest places and race nights. All rows are made up."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ballotmap.functions.geo import CITY_BOX, Box
from ballotmap.operators import counting
from ballotmap.operators.counting import race_decided_at
from ballotmap.operators.misspelled import match_misspelled_addresses
from ballotmap.operators.nearest import nearest_places
from ballotmap.operators.streets import locate_by_house_number
from ballotmap.operators.tiles import map_tiles
from ballotmap.plans.locate import locate_two_sources

SUFFIX = ", RIO DE JANEIRO - RJ, BRASIL"
EVERYWHERE = Box(west=-180, east=180, south=-90, north=90)


def test_a_tile_equals_the_sum_of_its_four_parts(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["1", "2", None]), rng.choice([0, 3, None, 9]), rng.uniform(-60, 60), rng.uniform(-170, 170)) for _ in range(300)]
    rows += [("1", 5, None, 1.0), ("far", None, -70.0, 0.0)]
    tiles = map_tiles(spark.createDataFrame(rows, "sq_candidato string, votes long, lat double, lon double"), coarsest=3, finest=8).collect()
    votes = {(t.zoom, t.x, t.y, t.sq_candidato): t.votes for t in tiles}
    for zoom in range(3, 8):
        parts = defaultdict(int)
        for (z, x, y, who), n in votes.items():
            if z == zoom + 1:
                parts[zoom, x // 2, y // 2, who] += n
        assert parts == {k: n for k, n in votes.items() if k[0] == zoom}
    assert sum(n for k, n in votes.items() if k[0] == 3) == sum(r[1] or 0 for r in rows[:300])
    by_tile = defaultdict(int)
    for t in tiles:
        by_tile[t.zoom, t.x, t.y] += t.votes
    for t in tiles:
        total = by_tile[t.zoom, t.x, t.y]
        assert t.share is None if not total else t.share == pytest.approx(100 * t.votes / total)
    assert [t for t in tiles if t.sq_candidato == "far"][0].share is None


def test_tile_of_a_known_point(spark):
    rows = spark.createDataFrame([("1", 2, -22.9519, -43.2105)], "sq_candidato string, votes long, lat double, lon double")
    found = {(t.zoom, t.x, t.y) for t in map_tiles(rows, coarsest=9, finest=15).collect()}
    expected = set()
    for z in range(9, 16):
        p = math.radians(-22.9519)
        expected.add((z, int((-43.2105 + 180) / 360 * 2**z), int((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * 2**z)))
    assert found == expected


def test_fallback_is_asked_only_about_misses(spark):
    places = [(1, "Rua A"), (2, "Rua B"), (3, "rua c"), (4, "Rua D"), (5, None), (6, "Rua A")]
    places = [(i, a, "x", None, 0.0) for i, a in places] + [(7, "Rua A", "x", -22.9, -43.2)]
    places = spark.createDataFrame(places, "location_id long, address string, name string, lat double, lon double")
    entry = "address string, rank int, lat string, lon string, match_kind string"
    first = spark.createDataFrame([("Rua A", 1, "-22.91", "-43.21", "exato"), ("Rua A", 2, "-22.99", "-43.3", "exato"), ("Rua C", 1, "-22.8", "-43.4", "exato"), ("Rua D", 1, "-22,8", "-43", "exato")], entry)
    other = spark.createDataFrame([("RUA A", 1, "-22.80", "-43.50", "x"), ("RUA B", 1, "-22.85", "-43.25", "x"), ("Rua C", 1, "-22.86", "-43.26", "x"), ("rua d", 3, "-22.87", "-43.27", "x")], entry)
    for fallback in (other, other.union(other)):
        got = {r.location_id: r for r in locate_two_sources(places, first, fallback).collect()}
        assert {i: (r.source, r.raw_lat) for i, r in got.items()} == {
            1: ("first", -22.91), 2: ("fallback", -22.85), 3: ("fallback", -22.86), 4: ("fallback", -22.87), 5: (None, None), 6: ("first", -22.91), 7: (None, -22.9),
        }
        assert all(CITY_BOX.south <= r.lat <= CITY_BOX.north for r in got.values() if r.lat)
    without = {r.location_id: r.raw_lat for r in locate_two_sources(places, first, other.where("false")).collect()}
    assert without == {1: -22.91, 2: None, 3: None, 4: None, 5: None, 6: -22.91, 7: -22.9}


def test_points_between_house_numbers(spark):
    buildings = [("Rua  das Flôres, 10 - Centro", 1.0, 10.0), ("RUA DAS FLORES, 30 - Lapa", 2.0, 20.0), ("Rua das Flores,30", 4.0, 40.0), ("Rua das Flores, 50, Rio", None, 1.0), ("Rua das Flores, s/n", 9.0, 9.0), ("Rua Só, 5", 7.0, 70.0), (None, 1.0, 1.0)]
    wanted = {1: "rua das flores, 15", 2: "Rua das Flores, 30 - X", 3: "Rua das Flores, 99", 4: "Rua das Flores, 2", 5: "Rua das Flores", 6: "Rua Nova, 1", 7: None, 8: "Rua das Flores, 1234567890", 9: "RUA SO, 5, Rio"}
    places = spark.createDataFrame(list(wanted.items()), "location_id long, address string")
    got = locate_by_house_number(places, spark.createDataFrame(buildings, "address string, lat double, lon double"), EVERYWHERE)
    nothing = (None, None, None, None)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        1: (10, 30, 1.5, 15.0), 2: (30, 30, 3.0, 30.0), 3: (30, None, 3.0, 30.0), 4: (None, 10, 1.0, 10.0), 5: nothing, 6: nothing, 7: nothing, 8: nothing, 9: (5, 5, 7.0, 70.0),
    }


def test_hidden_buildings_are_placed_better_than_by_the_streets_mean(spark):
    rng = random.Random(9)
    rows = []
    for street in range(12):  # straight streets with numbers in order, a few of them surveyed a little off
        lat, lon, turn = rng.uniform(-1, 1), rng.uniform(-1, 1), rng.uniform(0, 6)
        for number in range(1, 400, rng.choice([3, 7])):
            rows.append((len(rows), f"Rua {chr(65 + street)}, {number}", lat + number * 1e-5 * math.sin(turn) + rng.gauss(0, 5e-5), lon + number * 1e-5 * math.cos(turn)))
    buildings = spark.createDataFrame(rows, "location_id long, address string, lat double, lon double")
    found = locate_by_house_number(buildings.where("location_id % 5 = 0"), buildings.where("location_id % 5 != 0"), EVERYWHERE)
    streets = defaultdict(list)
    for i, address, lat, lon in rows:
        if i % 5:
            streets[address.split(",")[0]].append((lat, lon))
    by_number, by_mean = 0.0, 0.0
    for r in found.collect():
        _, address, lat, lon = rows[r.location_id]
        near = streets[address.split(",")[0]]
        by_number += math.hypot(r.lat - lat, r.lon - lon)
        by_mean += math.hypot(sum(p[0] for p in near) / len(near) - lat, sum(p[1] for p in near) / len(near) - lon)
    assert by_number < 0.2 * by_mean


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelled_addresses_agree_with_comparing_all_pairs(spark):
    rng = random.Random(8)
    known = ["".join(rng.choices("AB Ç1", k=rng.randrange(0, 14))) + rng.choice(["", SUFFIX]) for _ in range(150)]
    known += ["RUA DO SOL, 10 - CENTRO" + SUFFIX, "RUA DO SUL, 10 - CENTRO" + SUFFIX, "A", ""]
    loose = {a: " ".join(a.replace("Ç", "C").split()) for a in known}
    typed = [None]
    for a in loose.values():
        text = list(a)
        for _ in range(rng.randrange(0, 4)):
            k = rng.randrange(len(text) + 1)
            text[k : k + rng.randrange(2)] = rng.choice(["", "A", "X", "2", " "])
        typed.append("".join(text))
    table = spark.createDataFrame(list(enumerate(typed)), "location_id long, typed string")
    rows = [(a, k % 3, str(k), "x" if k % 7 == 0 else "1.5") for k, a in enumerate(known)]
    got = {r.location_id: (r.address, r.distance, r.lat) for r in match_misspelled_addresses(table, spark.createDataFrame(rows, "address string, rank int, lat string, lon string")).collect()}
    digits = lambda t: [c for c in t if c.isdigit()]
    for i, text in enumerate(typed):
        near = [] if text is None else [(edits(text, loose[a]), rank, a.encode(), lat.encode(), lon) for a, rank, lat, lon in rows if digits(text) == digits(a)]
        best = min((n for n in near if n[0] <= 2), default=None)
        assert got[i] == ((None, None, None) if best is None else (best[2].decode(), best[0], None if best[4] == "x" else float(best[3]))), text


@pytest.mark.parametrize("spread", [0.01, 40.0])
def test_nearest_place_agrees_with_comparing_all_pairs(spark, spread):
    rng = random.Random(3)
    point = lambda: (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
    grid = [(spread * a / 4, spread * b / 4) for a in range(-4, 5) for b in range(-4, 5)]
    places = [(k, *p) for k, p in enumerate([point() for _ in range(60)] + [(spread / 2, spread / 2)] * 3 + grid[::7] + [(80.0, 170.0)])]
    buildings = [(k, *p) for k, p in enumerate([point() for _ in range(150)] + grid + grid + [(-80.0, -170.0), (79.0, 169.0)])]
    schema = "{} long, lat double, lon double"
    known = spark.createDataFrame([*places, (999, None, 1.0)], schema.format("location_id"))
    asked = spark.createDataFrame([*buildings, (9_999, 1.0, None)], schema.format("building_id"))
    got = {r.building_id: (r.location_id, r.distance_m) for r in nearest_places(asked, known).collect()}
    assert len(got) == len(buildings)
    for i, lat, lon in buildings:
        metres = {j: 111000 * math.hypot(a - lat, (b - lon) * math.cos(math.radians(lat))) for j, a, b in places}
        least = min(metres.values())
        assert got[i][1] == pytest.approx(least, rel=1e-9, abs=1e-6)
        assert metres[got[i][0]] == pytest.approx(least, rel=1e-9, abs=1e-6)
    same = {r.location_id for r in nearest_places(asked.where("building_id = 0").select("building_id", F.lit(spread / 2).alias("lat"), F.lit(spread / 2).alias("lon")), known.where("location_id between 60 and 62")).collect()}
    assert same == {60}
    assert {tuple(r)[1:] for r in nearest_places(asked, known.where("false")).collect()} == {(None, None)}


@pytest.mark.parametrize("seconds", [900, 60, 1_000_000])
def test_race_nights_agree_with_a_replay_row_by_row(spark, monkeypatch, seconds):
    monkeypatch.setattr(counting, "SLICE_SECONDS", seconds)
    rng = random.Random(6)
    start = datetime.datetime(2024, 10, 6, 20)
    rows = []
    for city in ("a", "b", "c"):
        for section in range(60):
            at = start + datetime.timedelta(minutes=rng.randrange(90) * 3)
            rows += [(at, 2024, city, section, n, rng.choice([None, *range(12)])) for n in ("11", "22", "33", "95") if rng.random() < 0.9]
    rows += rows[:50] + [(start, 2020, "none", 1, "22", 0), (start, 2020, "none", 1, "11", None), (start, 2020, "blank", 1, "95", 9)]
    rng.shuffle(rows)
    feed = spark.createDataFrame(rows, "received_at timestamp, election_year int, cd_municipio string, section_id long, nr_votavel string, qt_votos long")
    got = {(r.election_year, r.cd_municipio): tuple(r)[2:] for r in race_decided_at(feed).collect()}
    races = defaultdict(list)
    for at, year, city, _, number, votes in set(rows):
        if number not in ("95", "96"):
            races[year, city].append((at, number, votes or 0))
    assert got.keys() == races.keys()
    for race, counts in races.items():
        totals = {number: 0 for _, number, _ in counts}
        leader, decided, changes, everything = None, None, 0, sum(v for *_, v in counts)
        for at in sorted({c[0] for c in counts}):
            for t, number, votes in counts:
                totals[number] += votes if t == at else 0
            now = min(totals, key=lambda n: (-totals[n], n))
            if now != leader:
                changes += leader is not None
                leader, decided, counted = now, at, sum(totals.values())
        assert got[race][:3] == (leader, decided, changes)
        assert got[race][3] == (pytest.approx(counted / everything) if everything else None)
