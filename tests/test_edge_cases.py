"""Edge cases of the tabulation: key collisions, null counts and ballots, registry variants,
a zero denominator and empty input."""

from __future__ import annotations

from ballotmap.operators.quality import location_key_collisions, registry_conflicts
from ballotmap.plans.tabulate import tabulate

VOTE_SCHEMA = (
    "cd_municipio string, ds_cargo string, sq_candidato string, nr_votavel string, nm_votavel string, "
    "qt_votos long, nm_local_votacao string, ds_local_votacao_endereco string"
)
REGISTRY_SCHEMA = (
    "sg_ue string, sq_candidato string, nm_urna_candidato string, nr_candidato string, sg_partido string, "
    "nr_partido string, nm_partido string"
)
REGISTRY = [("1", "7", "SETE", "11007", "PA", "11", "PARTIDO A")]


def _tab(spark, votes, registry=REGISTRY):
    return tabulate(spark.createDataFrame(votes, VOTE_SCHEMA), spark.createDataFrame(registry, REGISTRY_SCHEMA), "1")


def test_colliding_keys_share_one_place(spark):
    # ("A, B"; "C") and ("A"; "B, C") both give the key "A, B, C".
    votes = [("1", "V", "7", "11007", "X", 3, "A, B", "C"), ("1", "V", "7", "11007", "X", 4, "A", "B, C")]
    tab = _tab(spark, votes)
    assert [(r.place_key, r.location_id) for r in tab.places.collect()] == [("A, B, C", 1)]
    facts = tab.facts.collect()
    assert [(r.place_key, r.votes, r.location_id) for r in facts] == [("A, B, C", 7, 1)]
    collisions = location_key_collisions(spark.createDataFrame(votes, VOTE_SCHEMA)).collect()
    assert [(r.place_key, r.pairs) for r in collisions] == [("A, B, C", 2)]


def test_null_address_keeps_the_fact_without_an_id(spark):
    votes = [("1", "V", "7", "11007", "X", 3, "ESCOLA", None), ("1", "V", "7", "11007", "X", 2, "ESCOLA", "RUA")]
    facts = {r.place_key: r for r in _tab(spark, votes).facts.collect()}
    assert facts[None].location_id is None and facts[None].total_votes_location is None and facts[None].votes == 3
    assert facts["ESCOLA, RUA"].location_id == 1


def test_null_counts_and_ballots(spark):
    votes = [
        ("1", "V", "7", "11007", "X", None, "E", "R"),
        ("1", "V", "8", None, "Y", 5, "E", "R"),
        ("1", "V", "8", "11008", "Y", 2, "E", "R"),
    ]
    facts = {r.sq_candidato: r for r in _tab(spark, votes).facts.collect()}
    assert facts["7"].votes == 0
    # A null ballot is not a valid vote, and the carried number is the smallest with nulls first.
    assert facts["8"].votes == 7 and facts["8"].nr_votavel is None
    assert facts["8"].total_votes_location == 2


def test_registry_variants_repeat_facts(spark):
    registry = REGISTRY + [("1", "7", "Sete", "11007", "PA", "11", "PARTIDO A")]
    votes = [("1", "V", "7", "11007", "X", 3, "E", "R")]
    facts = _tab(spark, votes, registry).facts.collect()
    assert sorted(r.candidate for r in facts) == ["SETE - 11007 (PA)", "Sete - 11007 (PA)"]
    conflicts = registry_conflicts(spark.createDataFrame(registry, REGISTRY_SCHEMA)).collect()
    assert [(r.sq_candidato, r.variants, r.records) for r in conflicts] == [("7", 2, 2)]


def test_zero_denominator_gives_null_share(spark):
    votes = [("1", "V", "7", "11007", "X", 0, "E", "R"), ("1", "V", "-1", "95", "BRANCO", 4, "E", "R")]
    facts = {r.sq_candidato: r for r in _tab(spark, votes).facts.collect()}
    assert facts["7"].total_votes_location == 0 and facts["7"].proportion is None
    assert facts["-1"].proportion == 0.0


def test_empty_input(spark):
    tab = _tab(spark, [])
    assert tab.facts.count() == 0 and tab.places.count() == 0 and tab.summary.count() == 0
