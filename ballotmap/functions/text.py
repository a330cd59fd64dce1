"""Text columns: place keys, display and query addresses, candidate and party labels.

Everything is a built-in Spark expression, so it runs inside whole-stage codegen.
Two address cleaners exist on purpose: the display address repairs only the
*first* double comma and the *first* whitespace run, while the gazetteer query
repairs *every* one of them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# City suffix appended to every display address.
CITY_SUFFIX = ", Rio de Janeiro - RJ, Brasil"

# Ballot numbers of blank and spoiled votes.
BLANK_BALLOT = "95"
SPOILED_BALLOT = "96"
INVALID_BALLOTS = (BLANK_BALLOT, SPOILED_BALLOT)

# Labels given to blank, spoiled and party-list votes.
BLANK_LABEL = "BRANCO"
SPOILED_LABEL = "NULO"
INVALID_PARTY_LABEL = "BRANCO/NULO"
PARTY_LIST_PREFIX = "Legenda: "

# Width of the party prefix of a ballot number.
PARTY_PREFIX_WIDTH = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_key(name: Column | str, address: Column | str) -> Column:
    """Polling place key ``name + ', ' + raw address``; null if either part is null."""
    return F.concat(_col(name), F.lit(", "), _col(address))


def address_display(address: Column | str, suffix: str = CITY_SUFFIX) -> Column:
    """Display address: append the suffix, repair the first ``, ,``, the first whitespace run, trim.

    Whitespace is Unicode whitespace (``(?U)``), so a no-break space counts.
    """
    text = F.concat(_col(address), F.lit(suffix))
    text = F.regexp_replace(text, r"(?sU)\A(.*?),\s*,", "$1, ")
    text = F.regexp_replace(text, r"(?sU)\A(\S*)\s+", "$1 ")
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def address_query(address: Column | str) -> Column:
    """Gazetteer query text: null as '', every ``, ,`` and whitespace run repaired, spaces then commas trimmed."""
    text = F.coalesce(_col(address), F.lit(""))
    text = F.regexp_replace(text, r"(?U),\s*,", ", ")
    text = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.btrim(F.btrim(text, F.lit(" ")), F.lit(","))


def candidate_label(name: Column | str, number: Column | str, party: Column | str) -> Column:
    """``NAME - NUMBER (PARTY)``; null if any part is null."""
    return F.concat(_col(name), F.lit(" - "), _col(number), F.lit(" ("), _col(party), F.lit(")"))


def party_pair_label(number: Column | str, acronym: Column | str) -> Column:
    """``NUMBER - ACRONYM``; null if either part is null."""
    return F.concat(_col(number), F.lit(" - "), _col(acronym))


def party_prefix(ballot: Column | str, width: int = PARTY_PREFIX_WIDTH) -> Column:
    """The party number that starts a ballot number."""
    return F.substring(_col(ballot), 1, width)


def ballot_label(label: Column | str, ballot: Column | str, party: Column | str) -> Column:
    """What a vote was cast for; the first rule that applies wins.

    The registry label; ``BRANCO`` for 95; ``NULO`` for 96; else ``Legenda: `` plus
    the party label (null when the party is unknown).
    """
    ballot = _col(ballot)
    fallback = (
        F.when(ballot == BLANK_BALLOT, F.lit(BLANK_LABEL))
        .when(ballot == SPOILED_BALLOT, F.lit(SPOILED_LABEL))
        .otherwise(F.concat(F.lit(PARTY_LIST_PREFIX), _col(party)))
    )
    return F.coalesce(_col(label), fallback)


def party_label(ballot: Column | str, party: Column | str, ballot_name: Column | str) -> Column:
    """The party a vote counts for: ``BRANCO/NULO`` for 95 and 96, else the party label, else the ballot name."""
    return F.when(_col(ballot).isin(*INVALID_BALLOTS), F.lit(INVALID_PARTY_LABEL)).otherwise(
        F.coalesce(F.nullif(_col(party), F.lit("")), _col(ballot_name))
    )


def is_valid_ballot(ballot: Column | str, invalid: tuple[str, ...] = INVALID_BALLOTS) -> Column:
    """True for a non-null ballot number that is not blank or spoiled; party-list votes are valid."""
    ballot = _col(ballot)
    return ballot.isNotNull() & ~ballot.isin(*invalid)


def null_tokens_to_null(c: Column | str, tokens: tuple[str, ...] = ("", "null", "NULL")) -> Column:
    """Read the given tokens as null, leaving every other value untouched."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (Spark has no built-in normaliser)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


@F.pandas_udf(StringType())
def strip_accents(text: pd.Series) -> pd.Series:
    """Unicode decomposition with combining marks dropped."""

    def strip(s):
        if not isinstance(s, str):
            return s
        return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))

    return text.map(strip)


def collapse_whitespace(c: Column | str) -> Column:
    """Every Unicode whitespace run made one space, then trimmed."""
    return F.btrim(F.regexp_replace(_col(c), r"(?U)\s+", " "), F.lit(" "))


def normalized_address(c: Column | str) -> Column:
    """Address compared without regard to Unicode form, case or white space."""
    return collapse_whitespace(F.upper(nfc(_col(c))))
