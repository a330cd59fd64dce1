"""Hand-built tabulation input with exact expected facts and summary.

The place ids follow the binary order of the keys: 'ESCOLA A' (1), 'POSTO C' (2),
'ÁGUA CLUBE' (3). The rows cover merged blank/spoiled ballots, a place without
valid votes, a party-list vote, a half-to-even tie, a duplicate registry row and
a council number of an unknown party.
"""

from __future__ import annotations

import pytest

from ballotmap.plans.tabulate import tabulate

VOTE_COLUMNS = "cd_municipio ds_cargo sq_candidato nr_votavel nm_votavel qt_votos nm_local_votacao ds_local_votacao_endereco"
VOTES = [
    ("60011", "Vereador", "101", "11001", "ANA LIMA", 1, "ESCOLA A", "RUA UM, 10"),
    ("60011", "Vereador", "101", "11001", "ANA LIMA", 1, "ESCOLA A", "RUA UM, 10"),
    ("60011", "Prefeito", "102", "22", "JOÃO REIS", 7990, "ESCOLA A", "RUA UM, 10"),
    ("60011", "Vereador", "-3", "11", "PARTIDO ALFA", 8, "ESCOLA A", "RUA UM, 10"),
    ("60011", "Vereador", "-1", "95", "VOTO BRANCO", 5, "ESCOLA A", "RUA UM, 10"),
    ("60011", "Vereador", "-1", "96", "VOTO NULO", 7, "ESCOLA A", "RUA UM, 10"),
    ("60011", "Vereador", "101", "11001", "ANA LIMA", 30, "ÁGUA CLUBE", "RUA DOIS, , 5"),
    ("60011", "Vereador", "999", "77123", "SEM REGISTRO", 10, "ÁGUA CLUBE", "RUA DOIS, , 5"),
    ("60011", "Vereador", "-1", "96", "VOTO NULO", 4, "POSTO C", "RUA TRÊS"),
    ("58653", "Vereador", "201", "11001", "OUTRA CIDADE", 50, "ESCOLA Z", "RUA NOVE"),
]
REGISTRY_COLUMNS = "sg_ue sq_candidato nm_urna_candidato nr_candidato sg_partido nr_partido nm_partido"
REGISTRY = [
    ("60011", "101", "ANA", "11001", "PA", "11", "PARTIDO ALFA"),
    ("60011", "101", "ANA", "11001", "PA", "11", "PARTIDO ALFA"),
    ("60011", "102", "JOÃO", "22", "PB", "22", "PARTIDO BETA"),
    ("58653", "201", "OUTRA", "11001", "PA", "11", "PARTIDO ALFA"),
]

EXPECTED_FACTS = {
    ("-1", 1, 12, 8000, 0.0, "BRANCO", "BRANCO/NULO"),
    ("-1", 2, 4, None, 0.0, "NULO", "BRANCO/NULO"),
    ("-3", 1, 8, 8000, 0.1, "Legenda: 11 - PA", "11 - PA"),
    ("101", 1, 2, 8000, 0.02, "ANA - 11001 (PA)", "11 - PA"),
    ("101", 3, 30, 40, 75.0, "ANA - 11001 (PA)", "11 - PA"),
    ("102", 1, 7990, 8000, 99.88, "JOÃO - 22 (PB)", "22 - PB"),
    ("999", 3, 10, 40, 25.0, None, "SEM REGISTRO"),
}

EXPECTED_SUMMARY = {
    ("-1", "BRANCO", "BRANCO/NULO", 16, 2, 4, 12, 0.0, 0.0),
    ("-3", "Legenda: 11 - PA", "11 - PA", 8, 1, 8, 8, 0.1, 0.1),
    ("101", "ANA - 11001 (PA)", "11 - PA", 32, 2, 2, 30, 0.02, 75.0),
    ("102", "JOÃO - 22 (PB)", "22 - PB", 7990, 1, 7990, 7990, 99.88, 99.88),
    ("999", None, "SEM REGISTRO", 10, 1, 10, 10, 25.0, 25.0),
}


@pytest.fixture(scope="module")
def tabulation(spark):
    votes = spark.createDataFrame(VOTES, ", ".join(f"{c} {'long' if c == 'qt_votos' else 'string'}" for c in VOTE_COLUMNS.split()))
    registry = spark.createDataFrame(REGISTRY, ", ".join(f"{c} string" for c in REGISTRY_COLUMNS.split()))
    return tabulate(votes, registry, "60011")


def test_facts(tabulation):
    rows = {
        (r.sq_candidato, r.location_id, r.votes, r.total_votes_location, r.proportion, r.candidate, r.party)
        for r in tabulation.facts.collect()
    }
    assert rows == EXPECTED_FACTS


def test_place_ids_in_binary_key_order(tabulation):
    ids = {r.name: r.location_id for r in tabulation.places.collect()}
    assert ids == {"ESCOLA A": 1, "POSTO C": 2, "ÁGUA CLUBE": 3}


def test_display_address_repairs_first_double_comma(tabulation):
    display = {r.name: r.display for r in tabulation.places.collect()}
    assert display["ÁGUA CLUBE"] == "RUA DOIS,  5, Rio de Janeiro - RJ, Brasil"


def test_summary(tabulation):
    rows = {tuple(r) for r in tabulation.summary.collect()}
    assert rows == EXPECTED_SUMMARY


def test_other_municipality_is_left_out(tabulation):
    assert tabulation.facts.where("sq_candidato = '201'").count() == 0


def test_all_municipalities_keeps_ids_per_municipality(spark):
    from ballotmap.plans.tabulate import tabulate_all_municipalities

    votes = spark.createDataFrame(VOTES, ", ".join(f"{c} {'long' if c == 'qt_votos' else 'string'}" for c in VOTE_COLUMNS.split()))
    registry = spark.createDataFrame(REGISTRY, ", ".join(f"{c} string" for c in REGISTRY_COLUMNS.split()))
    tab = tabulate_all_municipalities(votes, registry)
    other = tab.facts.where("cd_municipio = '58653'").collect()
    assert [(r.sq_candidato, r.location_id, r.votes, r.total_votes_location, r.proportion, r.candidate) for r in other] == [
        ("201", 1, 50, 50, 100.0, "OUTRA - 11001 (PA)")
    ]
    hot = {
        (r.sq_candidato, r.location_id, r.votes, r.total_votes_location, r.proportion, r.candidate, r.party)
        for r in tab.facts.where("cd_municipio = '60011'").collect()
    }
    assert hot == EXPECTED_FACTS


def test_tabulate_raw_latin1_files(spark, scratch):
    import os

    from ballotmap.plans.tabulate import tabulate_files

    os.makedirs(f"{scratch}/v")
    os.makedirs(f"{scratch}/r")
    header_v = ";".join(c.upper() for c in VOTE_COLUMNS.split())
    header_r = ";".join(c.upper() for c in REGISTRY_COLUMNS.split())
    with open(f"{scratch}/v/votes.csv", "wb") as fh:
        fh.write(("\n".join([header_v] + [";".join(str(x) for x in row) for row in VOTES]) + "\n").encode("latin-1"))
    with open(f"{scratch}/r/registry.csv", "wb") as fh:
        fh.write(("\n".join([header_r] + [";".join(row) for row in REGISTRY]) + "\n").encode("latin-1"))
    tab = tabulate_files(spark, f"{scratch}/v", f"{scratch}/r", encoding="latin1")
    rows = {
        (r.sq_candidato, r.location_id, r.votes, r.total_votes_location, r.proportion, r.candidate, r.party)
        for r in tab.facts.collect()
    }
    assert rows == EXPECTED_FACTS
    with pytest.raises(ValueError):
        tabulate_files(spark, f"{scratch}/v", f"{scratch}/r", encoding="klingon-8")


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    from ballotmap.sources import tables

    from .sqlcheck import rows_of

    seen = []
    for n in ("1", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            tab = tabulate(tables.section_votes(spark, small_dir).repartition(int(n)), tables.candidacies(spark, small_dir))
            seen.append((rows_of(tab.facts), rows_of(tab.summary), rows_of(tab.places)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert seen[0] == seen[1]
