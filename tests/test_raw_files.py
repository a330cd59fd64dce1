"""Tabulation straight from text files: first lines in file order, and broken text refused. All files are made up."""

from __future__ import annotations

import os

import pytest

from ballotmap.plans.export import tabulate_raw_files
from ballotmap.plans.tabulate import tabulate_files

HEADER = "qt_votos;cd_municipio;ds_cargo;sq_candidato;nr_votavel;nm_votavel;nm_local_votacao;ds_local_votacao_endereco\n"
REGISTRY = "sg_ue;sq_candidato;nm_urna_candidato;nr_candidato;sg_partido;nr_partido;nm_partido\n60011;101;ANA;11001;PA;11;ALFA\n"


def line(votes, candidate, number, name, place="ESCOLA"):
    return f"{votes};60011;Vereador;{candidate};{number};{name};{place};RUA UM\n"


def write(folder: str, files: dict[str, bytes | str]) -> str:
    os.makedirs(folder)
    for name, content in files.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content if isinstance(content, bytes) else content.encode())
    return folder


@pytest.fixture()
def small_splits(spark):
    """Files are cut into splits of 64 bytes, which tasks take in any order."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_first_line_in_file_order_gives_number_and_name(spark, scratch, small_splits):
    early = HEADER + line(5, -1, 96, "VOTO NULO") + line(1, 101, "", "") + "\n" + line(2, 101, 11001, "ANA")
    late = HEADER + line(9, -1, 95, "VOTO BRANCO") + line(3, -1, 95, "VOTO BRANCO", "POSTO") + line(4, -1, 96, "VOTO NULO", "POSTO")
    late += "".join(line(1, 101, 11001, "ANA", f"SALA {k}") for k in range(40)) + line(8, -1, 95, "VOTO BRANCO", "SALA 7")
    votes = write(f"{scratch}/votes", {"part-1.csv": late, "part-0.csv": early})
    registry = write(f"{scratch}/registry", {"all.csv": REGISTRY})
    facts = tabulate_raw_files(spark, votes, registry, f"{scratch}/map", encoding="utf-8").collect()
    got = {(r.sq_candidato, r.place_key): (r.nr_votavel, r.votes, r.candidate, r.proportion) for r in facts}
    assert got["-1", "ESCOLA, RUA UM"] == ("96", 14, "NULO", 0.0)  # blank votes lie in the later file
    assert got["-1", "POSTO, RUA UM"] == ("95", 7, "BRANCO", 0.0)
    assert got["-1", "SALA 7, RUA UM"] == ("95", 8, "BRANCO", 0.0)
    assert got["101", "ESCOLA, RUA UM"] == (None, 3, "ANA - 11001 (PA)", 150.0)  # of 2 valid votes: one line has no number
    assert len(got) == 44 == len(facts)
    assert sorted(os.listdir(f"{scratch}/map")) == ["detail", "locations", "summary"]


@pytest.mark.parametrize(("encoding", "bad"), [("utf-8", b"JO\xc3O"), ("ascii", "JOÃO".encode()), ("utf-16le", b"\x00\xd8a\x00")])
@pytest.mark.parametrize("where", ["votes", "registry"])
def test_one_bad_byte_fails_the_job_and_leaves_no_file(spark, scratch, encoding, bad, where):
    text = {"votes": HEADER + line(1, 101, 11001, "ANA") * 3, "registry": REGISTRY * 1}
    python_name = encoding.replace("utf-16le", "utf-16-le")
    content = {name: t.encode(python_name) for name, t in text.items()}
    # The broken line belongs to another municipality, whose rows the tabulation does not use.
    other = {"votes": "1;58653;Vereador;1;11;@;P;A\n", "registry": "58653;1;@;1;P;1;N\n"}[where].encode(python_name)
    content[where] += other.replace("@".encode(python_name), bad)
    paths = [write(f"{scratch}/{name}", {"a.csv": data}) for name, data in content.items()]
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        tabulate_raw_files(spark, *paths, f"{scratch}/map", encoding=encoding)
    assert not os.path.exists(f"{scratch}/map")


def test_files_with_headers_only(spark, scratch):
    paths = [write(f"{scratch}/{k}", {"a.csv": t.splitlines(keepends=True)[0]}) for k, t in enumerate((HEADER, REGISTRY))]
    assert tabulate_files(spark, *paths, encoding="utf-8").facts.count() == 0
