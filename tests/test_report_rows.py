"""Each report on a few rows made up for the test, with ties, nulls and repeats; expected rows are worked out by hand."""

from __future__ import annotations

import pytest

from ballotmap.functions.geo import Box
from ballotmap.operators import analytics, quality
from ballotmap.operators.coords import outside_box_places
from ballotmap.operators.summary import project_results
from ballotmap.operators.tally import filter_offices

VOTES = (
    "cd_municipio string, nr_turno int, nr_zona int, nr_secao int, ds_cargo string, nr_votavel string, nm_votavel string, qt_votos long, "
    "sq_candidato string, nm_local_votacao string, ds_local_votacao_endereco string"
)
ROWS = [
    ("M", 1, 1, 1, "P", "11", "ANA", 6, "100", "A", "S1"),
    ("M", 1, 1, 1, "P", "11", "ANA", 6, "100", "A", "S1"),
    ("M", 1, 1, 1, "P", "22", "BIA", 12, "200", "A", "S1"),
    ("M", 1, 1, 2, "P", "11", "ANA", 4, "100", "B", "S2"),
    ("M", 1, 1, 2, "P", "95", "BLANK", 3, "-1", "B", "S2"),
    ("M", 1, 1, 2, "P", "96", "SPOILED", None, "-1", "B", "S2"),
    ("M", 1, 1, 2, "P", "33", "CAI", None, "300", "B", "S2"),
    ("M", 1, 1, 3, "V", "22001", "DIA", 5, "400", "A", "S1"),
    ("M", 1, 1, 3, "V", "22", "LIST", 9, "-3", "A", "S1"),
    ("M", 1, 1, 3, "V", None, "LOST", 2, None, "A", None),
    ("M", 2, 1, 1, "P", "11", "ANA", 8, "100", "A", "S1"),
]


@pytest.fixture(scope="module")
def votes(spark):
    return spark.createDataFrame(ROWS, VOTES)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*(columns or df.columns)).collect()}


def test_party_totals_by_municipality(votes):
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in analytics.party_totals_by_municipality(votes).collect()}
    assert got == {
        (1, "P", "11"): (16, pytest.approx(400 / 7)), (1, "P", "22"): (12, pytest.approx(300 / 7)), (1, "P", "33"): (0, 0.0), (1, "P", "BRANCO"): (3, None),
        (1, "P", "NULO"): (0, None), (1, "V", "22"): (14, 100.0), (1, "V", None): (2, None), (2, "P", "11"): (8, 100.0),
    }


def test_place_winners(votes):
    assert rows(analytics.place_winners(votes)) == {("A, S1", "P", "100", 12, 0), ("A, S1", "V", "400", 5, 5), ("B, S2", "P", "100", 4, 4)}


def test_invalid_vote_rate(votes):
    assert rows(analytics.invalid_vote_rate_by_place(votes)) == {
        ("A, S1", "P", 0, 0, 32, 0.0), ("A, S1", "V", 0, 0, 14, 0.0), (None, "V", 0, 0, 2, 0.0), ("B, S2", "P", 3, 0, 7, 3 / 7),
    }


def test_reports_on_facts(spark):
    facts = spark.createDataFrame(
        [("x", "a", 1, 50.0, 5, 10, "11 - PA"), ("x", "b", 2, 50.0, 6, 12, "11 - PA"), ("x", "c", 3, 50.0, 6, 12, "11 - PA"), ("x", "d", 4, 10.0, 1, 10, "11 - PA"),
         ("x", "b", 2, 50.0, 6, 12, "11 - PA"), ("y", "a", 1, 50.0, 5, 10, "11 - PA"), ("-1", "a", 1, 0.0, 4, 10, "BRANCO/NULO"), ("x", None, None, None, 2, None, None), (None, "a", 1, None, 3, None, "Z")],
        "sq_candidato string, place_key string, location_id long, proportion double, votes long, total_votes_location long, party string",
    )
    top = analytics.candidate_top_places(facts).where("sq_candidato = 'x'")
    assert rows(top, "rank", "location_id") == {(1, 2), (2, 3), (3, 1)}
    by_party = rows(analytics.party_totals_by_place(facts).where("place_key = 'a'"), "party", "votes", "share")
    assert by_party == {("11 - PA", 10, 100.0), ("BRANCO/NULO", 4, 0.0), ("Z", 3, None)}
    assert rows(quality.null_key_facts(facts)) == {("x", None, 2, "null_place"), (None, "a", 3, "null_candidate")}
    spread = spark.createDataFrame([("x", "a", 3), ("x", "b", 1), ("x", "c", 0), ("x", None, 9), ("y", "a", 0)], "sq_candidato string, place_key string, votes long")
    assert rows(analytics.candidate_vote_concentration(spread)) == {("x", 2, 4, 0.625, 0.75)}


def test_registry_checks(spark, votes):
    columns = "sg_ue string, sq_candidato string, nr_partido string, sg_partido string, nm_partido string"
    registry = [("M", "100", "11", "PA", "ALFA"), ("M", "100", "11", "PA", "ALFA"), ("M", "200", "11", "PX", "ALFA"), ("N", "300", "11", "PA", "ALFA "), ("N", "400", "99", "PZ", "OMEGA"), ("N", "5", "11", None, "ALFA")]
    registry = spark.createDataFrame(registry, columns)
    parties = spark.createDataFrame([("11", "PA", "ALFA")], "nr_partido string, sg_partido string, nm_partido string")
    assert rows(quality.unregistered_ballots(votes, registry)) == {("M", "300", "33", None), ("M", "400", "22001", 5)}
    assert rows(quality.unknown_party_prefixes(votes, parties)) == {("M", "22", 26, 2), ("M", "33", None, 1)}
    assert rows(quality.party_registry_mismatch(registry, parties)) == {
        ("11", "PX", "ALFA", "acronym", 1), ("11", None, "ALFA", "acronym", 1), ("11", "PA", "ALFA ", "name", 1), ("99", "PZ", "OMEGA", "unknown_number", 1),
    }


def test_repeats_corrections_and_spellings(spark, votes):
    corrected = votes.union(spark.createDataFrame([("M", 1, 1, 1, "P", "22", "BIA", 13, "200", "A", "S1"), (None, *ROWS[0][1:])], VOTES))
    assert rows(quality.duplicate_return_rows(corrected), "cd_municipio", "rows", "exact_repeats", "corrected_keys") >= {("M", 12, 1, 1)}
    typed = [("M", "A", a) for a in ("Rua É  1", "RUA É 1 ", "RUA É 1", "RUA É 1 ", "RUA E 1", None)] + [("M", "B", "x"), ("M", "B", "x"), (None, "A", "y"), (None, "A", "Y")]
    typed = spark.createDataFrame(typed, "cd_municipio string, nm_local_votacao string, ds_local_votacao_endereco string")
    assert rows(quality.address_spelling_variants(typed), "nm_local_votacao", "spellings", "rows") == {("A", 3, 4)}


def test_filters_and_box(spark, votes):
    assert [filter_offices(votes, o).count() for o in (["P"], ["p"], [], None, ["V", "P"])] == [8, 0, 11, 11, 11]
    points = [(1, 5.0, 5.0), (2, -1.0, 5.0), (3, 11.0, 12.0), (4, 10.0, 0.0), (5, None, 99.0), (6, 0.0, 10.5)]
    points = spark.createDataFrame(points, "location_id long, raw_lat double, raw_lon double")
    assert rows(outside_box_places(points, Box(west=0, east=10, south=0, north=10)), "location_id", "clamped_lat", "clamped_lon", "side") == {
        (2, 0.0, 5.0, "edge"), (3, 10.0, 10.0, "corner"), (6, 0.0, 10.0, "edge"),
    }


def test_top_candidates_and_published_columns(spark, votes):
    more = votes.union(spark.createDataFrame([("M", 1, 1, 4, "V", "33001", "EVA", 5, "350", "A", "S1"), ("M", 1, 1, 4, "V", "33002", "FIA", 4, "360", "A", "S1")], VOTES))
    names = spark.createDataFrame([("M", "400", "DIA"), ("M", "400", "Dia "), ("N", "350", "EVA")], "sg_ue string, sq_candidato string, nm_urna_candidato string")
    assert rows(analytics.top_candidates_by_municipality(more, names, k=2, office="V")) == {("M", 1, "350", 5, None), ("M", 2, "400", 5, "DIA")}
    fact = spark.createDataFrame([("x", 7, 2, None, "k", None, "C", None)], "sq_candidato string, location_id int, votes int, proportion float, place_key string, total_votes_location int, candidate string, party string")
    published = project_results(fact)
    assert published.dtypes == [
        ("sq_candidato", "string"), ("location_id", "bigint"), ("votes", "bigint"), ("proportion", "double"), ("total_votes_location", "bigint"), ("candidate", "string"), ("party", "string"),
    ]
    assert rows(published) == {("x", 7, 2, None, None, "C", None)}
