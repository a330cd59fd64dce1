"""Numeric columns: half-to-even rounding and the share of the valid vote."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotmap.functions.text import INVALID_BALLOTS, _col


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, an exact tie of the scaled double going to the even digit."""
    scale = float(10**digits)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)


def percent_half_even(part: Column | str, whole: Column | str, precision: int = 2) -> Column:
    """``part / whole * 100`` rounded half to even; null for a null or zero denominator."""
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return round_half_even(ratio * F.lit(100.0), precision)


def vote_share(
    votes: Column | str,
    total: Column | str,
    ballot: Column | str,
    precision: int = 2,
    invalid: tuple[str, ...] = INVALID_BALLOTS,
) -> Column:
    """Share of the place's valid vote: 0.0 for blank and spoiled ballots, null without a total."""
    return F.when(_col(ballot).isin(*invalid), F.lit(0.0)).otherwise(percent_half_even(votes, total, precision))


def sum_or_zero(c: Column | str) -> Column:
    """Sum ignoring nulls, 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("long")
