"""Filters, vote tallies, valid-vote totals and the distinct dimension tables.

Every operator takes an optional ``by`` tuple of extra grouping columns (for
example ``("cd_municipio",)``) so that the same code tabulates one municipality
or all of them at once.

The large input is first reduced by :func:`ballot_rollup`, a plain hash
aggregate over the descriptive columns that turns section-level rows into
place-level rows. The tally (which must carry text columns and so needs a
sort-based aggregate) then runs on that much smaller table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.numeric import sum_or_zero
from ballotmap.functions.text import (
    CITY_SUFFIX,
    INVALID_BALLOTS,
    address_display,
    is_valid_ballot,
    location_key,
    party_pair_label,
)

# Column names of the vote returns.
MUNICIPALITY = "cd_municipio"
OFFICE = "ds_cargo"
CANDIDATE = "sq_candidato"
BALLOT = "nr_votavel"
BALLOT_NAME = "nm_votavel"
COUNT = "qt_votos"
PLACE_NAME = "nm_local_votacao"
ADDRESS = "ds_local_votacao_endereco"
PLACE_KEY = "place_key"

# Column names of the candidate registry.
UNIT = "sg_ue"
REGISTRY_RECORD = ("sq_candidato", "nm_urna_candidato", "nr_candidato", "sg_partido", "nm_partido")
PARTY_PAIR = ("nr_partido", "sg_partido")

# Columns carried from one row of each tally group, in comparison order.
CARRIED = (BALLOT, BALLOT_NAME, ADDRESS, PLACE_NAME, OFFICE)


def filter_municipality(df: DataFrame, code: str, column: str = MUNICIPALITY) -> DataFrame:
    """Rows whose municipality code equals ``code`` exactly (pushed down to the scan)."""
    return df.where(F.col(column) == F.lit(code))


def filter_offices(df: DataFrame, offices: Iterable[str] | None = None, column: str = OFFICE) -> DataFrame:
    """Rows whose office is listed, case-sensitive; an empty or absent list keeps every row."""
    offices = list(offices or [])
    if not offices:
        return df
    return df.where(F.col(column).isin(*offices))


def filter_valid_ballots(df: DataFrame, invalid: tuple[str, ...] = INVALID_BALLOTS, column: str = BALLOT) -> DataFrame:
    """Drop blank, spoiled and null ballot numbers; party-list votes stay."""
    return df.where(is_valid_ballot(column, invalid))


def with_place_key(votes: DataFrame) -> DataFrame:
    """Add ``place_key`` built from the place name and the raw address."""
    return votes.withColumn(PLACE_KEY, location_key(PLACE_NAME, ADDRESS))


def ballot_rollup(votes: DataFrame, by: tuple[str, ...] = (), order_by: str | None = None) -> DataFrame:
    """Sum counts by candidate id, ballot, place and office (the row-reducing first step).

    Output keeps the input column names, with ``qt_votos`` summed (null when every
    count is null) and ``_rows`` counting the input rows; a numeric ``order_by`` column
    keeps its smallest value. It stays a hash aggregate with map-side combine, so the
    large scan shuffles only partial sums.
    """
    keys = (*by, CANDIDATE, *CARRIED)
    first = [F.min(order_by).alias(order_by)] if order_by else []
    return votes.groupBy(*keys).agg(F.sum(COUNT).alias(COUNT), F.count(F.lit(1)).alias("_rows"), *first)


def valid_totals(votes: DataFrame, by: tuple[str, ...] = (), invalid: tuple[str, ...] = INVALID_BALLOTS) -> DataFrame:
    """Sum of valid votes per place key (null key included) across all offices.

    Places with only blank or spoiled votes get no row; all-null counts sum to 0.
    """
    keyed = votes if PLACE_KEY in votes.columns else with_place_key(votes)
    return (
        filter_valid_ballots(keyed, invalid)
        .groupBy(*by, PLACE_KEY)
        .agg(sum_or_zero(COUNT).alias("total"))
    )


def tally_votes(
    votes: DataFrame, by: tuple[str, ...] = (), invalid: tuple[str, ...] = INVALID_BALLOTS, order_by: str | None = None
) -> DataFrame:
    """Votes per candidate id and place, carrying one row's ballot, name, address, place name and office.

    Ballot numbers that share an id merge. The carried columns come from the group's first row by the
    numeric column ``order_by``, such as a line's position in a file; without one, from the
    smallest row by (ballot, ballot name, address, place name, office), nulls first.
    Two helper columns, ``_valid_votes`` and ``_valid_rows``, keep the group's valid
    votes so that place totals can be derived without another scan.
    """
    # One shuffle serves both aggregations. A place's rows repeat its name and address, and compress well together.
    placed = with_place_key(votes).repartition(*by, PLACE_KEY)
    rolled = ballot_rollup(placed, (*by, PLACE_KEY), order_by)
    valid = is_valid_ballot(BALLOT, invalid)
    agg = rolled.groupBy(*by, CANDIDATE, PLACE_KEY).agg(
        sum_or_zero(COUNT).alias("votes"),
        F.min(F.struct(*([order_by] if order_by else []), *CARRIED)).alias("_first"),
        F.sum(F.when(valid, F.col(COUNT))).alias("_valid_votes"),
        F.sum(F.when(valid, F.col("_rows")).otherwise(F.lit(0))).alias("_valid_rows"),
    )
    return agg.select(
        *by,
        CANDIDATE,
        PLACE_KEY,
        "votes",
        *[F.col(f"_first.{c}").alias(c) for c in CARRIED],
        "_valid_votes",
        "_valid_rows",
    )


def totals_from_tally(tally: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Valid-vote total per place derived from a tally's helper columns (same as :func:`valid_totals`)."""
    return (
        tally.groupBy(*by, PLACE_KEY)
        .agg(F.sum("_valid_votes").alias("_v"), F.sum("_valid_rows").alias("_n"))
        .where(F.col("_n") > 0)
        .select(*by, PLACE_KEY, F.coalesce(F.col("_v"), F.lit(0)).cast("long").alias("total"))
    )


def public_tally(tally: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The tally without its helper columns."""
    return tally.select(*by, CANDIDATE, PLACE_KEY, "votes", *CARRIED)


def registry_of(registry: DataFrame, code: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Registry rows of one unit (``code``), or of every unit with ``sg_ue`` renamed to the ``by`` column."""
    if code is not None:
        registry = filter_municipality(registry, code, UNIT)
    if by:
        registry = registry.withColumnRenamed(UNIT, by[0])
    return registry


def distinct_candidates(registry: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct registry records; two variants of one id stay two rows."""
    return registry.select(*by, *REGISTRY_RECORD).distinct()


def distinct_parties(registry: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (party number, acronym) pairs with their ``NUMBER - ACRONYM`` label."""
    return registry.select(*by, *PARTY_PAIR).distinct().withColumn("label", party_pair_label(*PARTY_PAIR))


def distinct_locations(tally: DataFrame, by: tuple[str, ...] = (), suffix: str = CITY_SUFFIX) -> DataFrame:
    """One row per non-null place key with the display address and name.

    The display address comes from each tally row's carried raw address; when a
    key has several (display, name) pairs the smallest is taken.
    """
    pairs = tally.where(F.col(PLACE_KEY).isNotNull()).select(
        *by, PLACE_KEY, F.struct(address_display(ADDRESS, suffix).alias("display"), F.col(PLACE_NAME).alias("name")).alias("p")
    )
    return pairs.groupBy(*by, PLACE_KEY).agg(F.min("p").alias("p")).select(*by, PLACE_KEY, "p.display", "p.name")
