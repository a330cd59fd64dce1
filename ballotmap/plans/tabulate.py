"""Tabulation: raw vote rows and the registry become labelled facts, places and a summary.

Steps (each one a DataFrame operator):

1. filter the municipality (and offices) - pushed down to the parquet scan;
2. tally votes per candidate id and place (after a hash roll-up of the raw rows);
3. write the tally as a parquet table in the shared checkpoint folder: it is far
   smaller than the raw rows and feeds three branches (place totals, the place
   table and the facts), so the raw rows are read once;
4. number the places densely in key order;
5. attach registry records, party labels, place totals, shares and place ids,
   and write the facts once, since the detail files, the summary and the
   caller all read them.

``by=("cd_municipio",)`` runs every municipality at once, with denominators,
labels and place ids kept within each municipality.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.numeric import vote_share
from ballotmap.functions.text import CITY_SUFFIX, ballot_label, candidate_label, party_label
from ballotmap.operators.ids import dense_ids
from ballotmap.operators.joins import join_candidates, join_location_ids, join_party_prefix, join_valid_totals
from ballotmap.operators.summary import candidate_summary
from ballotmap.operators.tally import (
    BALLOT,
    BALLOT_NAME,
    CANDIDATE,
    MUNICIPALITY,
    PLACE_KEY,
    distinct_candidates,
    distinct_locations,
    distinct_parties,
    filter_municipality,
    filter_offices,
    public_tally,
    registry_of,
    tally_votes,
    totals_from_tally,
)
from ballotmap.session import materialize

# Municipality tabulated by default: the state capital.
DEFAULT_MUNICIPALITY = "60011"

FACT_COLUMNS = (
    "sq_candidato",
    "place_key",
    "location_id",
    "nr_votavel",
    "votes",
    "total_votes_location",
    "proportion",
    "candidate",
    "party",
)


@dataclass
class Tabulation:
    """Results of one tabulation run."""

    facts: DataFrame
    places: DataFrame
    summary: DataFrame
    tally: DataFrame
    by: tuple[str, ...]


def label_facts(
    tally: DataFrame,
    candidates: DataFrame,
    parties: DataFrame,
    totals: DataFrame,
    ids: DataFrame | None,
    by: tuple[str, ...] = (),
    precision: int = 2,
) -> DataFrame:
    """Join the dimensions onto a tally and compute labels and shares."""
    facts = join_candidates(tally, candidates, by)
    facts = join_party_prefix(facts, parties, by)
    facts = (
        facts.withColumn("registry_label", candidate_label("nm_urna_candidato", "nr_candidato", "sg_partido"))
        .withColumn("candidate", ballot_label("registry_label", BALLOT, "party_pair"))
        .withColumn("party", party_label(BALLOT, "party_pair", BALLOT_NAME))
    )
    facts = join_valid_totals(facts, totals, by)
    facts = facts.withColumn("proportion", vote_share("votes", "total_votes_location", BALLOT, precision))
    if ids is not None:
        facts = join_location_ids(facts, ids, by)
    return facts


def tabulate(
    votes: DataFrame,
    registry: DataFrame,
    municipality: str | None = DEFAULT_MUNICIPALITY,
    offices: Iterable[str] | None = None,
    precision: int = 2,
    suffix: str = CITY_SUFFIX,
    by: tuple[str, ...] = (),
    order_by: str | None = None,
) -> Tabulation:
    """Tabulate one municipality, or every municipality with ``municipality=None, by=("cd_municipio",)``.

    ``order_by`` names a numeric column of ``votes`` by which a group's first row gives its ballot number and name.
    """
    if municipality is not None:
        votes = filter_municipality(votes, municipality)
    elif by:
        votes = votes.where(F.col(by[0]).isNotNull())
    votes = filter_offices(votes, offices)
    registry = registry_of(registry, municipality, by)

    tally = materialize(tally_votes(votes, by, order_by=order_by), "tally")
    totals = totals_from_tally(tally, by)
    places = dense_ids(distinct_locations(tally, by, suffix), PLACE_KEY, by=by)
    facts = label_facts(
        public_tally(tally, by),
        distinct_candidates(registry, by),
        distinct_parties(registry, by),
        totals,
        places,
        by,
        precision,
    )
    facts = materialize(facts.select(*by, *FACT_COLUMNS), "facts")
    return Tabulation(facts=facts, places=places, summary=candidate_summary(facts, by), tally=tally, by=by)


def tabulate_all_municipalities(
    votes: DataFrame,
    registry: DataFrame,
    offices: Iterable[str] | None = None,
    precision: int = 2,
    suffix: str = CITY_SUFFIX,
) -> Tabulation:
    """Tabulate every non-null municipality at once; ids restart at 1 in each one."""
    return tabulate(votes, registry, None, offices, precision, suffix, by=(MUNICIPALITY,))


def initial_locations(places: DataFrame) -> DataFrame:
    """The place table with null coordinates, as written before any locating run."""
    return places.select(
        "location_id",
        F.col("display").alias("address"),
        "name",
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
    )


__all__ = [
    "CANDIDATE",
    "DEFAULT_MUNICIPALITY",
    "FACT_COLUMNS",
    "Tabulation",
    "initial_locations",
    "label_facts",
    "tabulate",
    "tabulate_all_municipalities",
    "tabulate_files",
]


def tabulate_files(
    spark,
    votes_path: str,
    registry_path: str,
    encoding: str = "latin1",
    sep: str = ";",
    municipality: str | None = DEFAULT_MUNICIPALITY,
    offices: Iterable[str] | None = None,
    precision: int = 2,
    suffix: str = CITY_SUFFIX,
) -> Tabulation:
    """Tabulate raw vote and registry text files (headed, separated, in a named encoding).

    The encoding name is resolved before anything is read, so an unsupported
    name fails at once, and so does a byte that is invalid in it, wherever it stands in the
    files. Columns are chosen by header name. Each group takes the ballot number and name of its first
    line in file order, even if they are null; so blank and spoiled votes, which share an id, are
    shown under whichever comes first.
    """
    from ballotmap.sources.csv import resolve_encoding, scan_registry_file, scan_vote_file

    resolve_encoding(encoding)
    # Written first, so that every line of the registry is decoded even if no vote needs it.
    registry = materialize(scan_registry_file(spark, registry_path, encoding=encoding, sep=sep), "registry")
    votes = scan_vote_file(spark, votes_path, encoding=encoding, sep=sep, position="_position")
    return tabulate(votes, registry, municipality, offices, precision, suffix, order_by="_position")
