"""Left joins that attach registry attributes, party labels, place totals and place ids.

None of them drops a left row. The registry joins keep whole-row duplicates of
the dimension tables, so two variants of one candidate (or party) repeat the
tally row, as published results do; :mod:`ballotmap.operators.quality` reports
such variants. Join strategies are left to the planner and adaptive execution,
which broadcast a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.text import INVALID_BALLOTS, party_prefix
from ballotmap.operators.tally import BALLOT, CANDIDATE, PLACE_KEY


def join_candidates(tally: DataFrame, candidates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach registry attributes by candidate id; unmatched (or null-id) rows stay once with nulls."""
    return tally.join(candidates, on=[*by, CANDIDATE], how="left")


def join_party_prefix(
    tally: DataFrame,
    parties: DataFrame,
    by: tuple[str, ...] = (),
    invalid: tuple[str, ...] = INVALID_BALLOTS,
) -> DataFrame:
    """Attach the party whose number equals the ballot number's first two characters.

    ``parties`` has ``nr_partido``, ``sg_partido`` and ``label``; they arrive as
    ``party_number``, ``party_acronym`` and ``party_pair``. Blank and spoiled ballots
    have no party.
    """
    right = parties.select(
        *[F.col(c).alias(f"_p_{c}") for c in by],
        F.col("nr_partido").alias("party_number"),
        F.col("sg_partido").alias("party_acronym"),
        F.col("label").alias("party_pair"),
    )
    cond = (party_prefix(tally[BALLOT]) == right["party_number"]) & ~tally[BALLOT].isin(*invalid)
    for c in by:
        cond = cond & (tally[c] == right[f"_p_{c}"])
    joined = tally.join(right, on=cond, how="left")
    return joined.drop(*[f"_p_{c}" for c in by])


def join_valid_totals(tally: DataFrame, totals: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach each place's valid-vote total as ``total_votes_location``; null for no valid row or a null key."""
    right = totals.select(*by, PLACE_KEY, F.col("total").alias("total_votes_location"))
    return tally.join(right, on=[*by, PLACE_KEY], how="left")


def join_location_ids(facts: DataFrame, ids: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach the dense place id; a null key gets a null id. ``ids`` holds one row per key."""
    right = ids.select(*by, PLACE_KEY, "location_id")
    return facts.join(right, on=[*by, PLACE_KEY], how="left")
