"""Address lookup that tolerates typing errors.

Two texts at most two edits apart share one of three pieces of either of them unchanged, shifted by two
characters at most. So each gazetteer address is indexed under its three pieces, and the edit
distance is computed only where a typed address holds one of them near its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.geo import parse_decimal
from ballotmap.functions.text import CITY_SUFFIX
from ballotmap.operators.geocode import loose_address

EDITS = 2


def _cuts(length: Column, suffix: int) -> list[Column]:
    """Where the pieces of a text of this length begin, and its end.

    Nearly all addresses end in the city's name. It goes whole into the last piece, which would
    otherwise be the same everywhere.
    """
    own = F.when(length > suffix + EDITS, length - suffix).otherwise(length)
    return [*(F.floor(own * k / (EDITS + 1)).cast("int") for k in range(EDITS + 1)), length]


def _pieces(text: str, suffix: int) -> Column:
    """Pieces of an indexed text: (length of the text, number of the piece, piece)."""
    length = F.length(text)
    cuts = _cuts(length, suffix)
    return F.array(*(
        F.struct(length.alias("length"), F.lit(k).alias("piece"), F.substring(F.col(text), cuts[k] + 1, cuts[k + 1] - cuts[k]).alias("part")) for k in range(EDITS + 1)
    ))


def _probes(text: str, suffix: int) -> Column:
    """All pieces by which a text within the allowed edits may be indexed."""
    out = []
    for change in range(-EDITS, EDITS + 1):
        length = F.length(text) + change
        cuts = _cuts(length, suffix)
        for k in range(EDITS + 1):
            size = cuts[k + 1] - cuts[k]
            for shift in range(-EDITS, EDITS + 1):
                start = cuts[k] + shift
                fits = (length >= 0) & (start >= 0) & (start + size <= F.length(text))
                out.append(F.when(fits, F.struct(length.alias("length"), F.lit(k).alias("piece"), F.substring(F.col(text), start + 1, size).alias("part"))))
    return F.array_distinct(F.array_compact(F.array(*out)))


def match_misspelled_addresses(typed: DataFrame, gazetteer: DataFrame, suffix: str = CITY_SUFFIX) -> DataFrame:
    """Return (location_id, typed, address, distance, lat, lon) for every row of ``typed`` (location_id, typed).

    ``typed`` is text in the form of :func:`~ballotmap.operators.geocode.loose_address`, to which the
    gazetteer is brought too. An address matches if at most two characters must be inserted, deleted or
    replaced, and if both hold the same digits in the same order, since another house number is another place. The nearest address wins, then the
    lowest rank, then the smallest address and coordinates. Coordinates that are no numbers are null.
    """
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    asked = typed.select(F.col("typed").alias("text")).where("text is not null").distinct()
    known = gazetteer.select("address", "rank", "lat", "lon", loose_address("address").alias("known")).where("known is not null")
    index = known.select("known").distinct().select("known", digits("known").alias("digits"), F.inline(_pieces("known", len(suffix))))
    probes = asked.select("text", digits("text").alias("digits"), F.inline(_probes("text", len(suffix))))
    near = probes.join(index, ["digits", "length", "piece", "part"]).select("text", "known").distinct()
    near = near.select("*", F.levenshtein("text", "known", EDITS).alias("distance")).where("distance >= 0")
    best = near.join(known, "known").groupBy("text").agg(F.min(F.struct("distance", "rank", "address", "lat", "lon")).alias("m"))
    lat, lon = parse_decimal("m.lat"), parse_decimal("m.lon")
    both = lat.isNotNull() & lon.isNotNull()
    return typed.join(best, F.col("typed") == F.col("text"), "left").select(
        "location_id", "typed", "m.address", "m.distance", F.when(both, lat).alias("lat"), F.when(both, lon).alias("lon")
    )
