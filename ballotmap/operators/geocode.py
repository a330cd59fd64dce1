"""Address lookup against a gazetteer table, as joins.

A web geocoder answers one address per request; here every pending place is
resolved at once by joining its cleaned query text to a gazetteer reduced to
one best match per address. A second pass retries the misses ignoring letter
case, and an optional chain of looser forms goes further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.geo import Box, parse_decimal
from ballotmap.functions.text import CITY_SUFFIX, address_query, collapse_whitespace, strip_accents
from ballotmap.session import materialize


def filter_pending(places: DataFrame) -> DataFrame:
    """Places whose latitude or longitude is null or 0 (either suffices)."""
    return places.where((F.coalesce(F.col("lat"), F.lit(0.0)) == 0) | (F.coalesce(F.col("lon"), F.lit(0.0)) == 0))


def effective_limit(limit: int | None = None, all_records: bool = False, configured: int | None = 5) -> int | None:
    """``all_records`` beats an explicit limit, which beats the configured one; None or <= 0 means all."""
    if all_records:
        return None
    chosen = limit if limit is not None else configured
    if chosen is None or chosen <= 0:
        return None
    return int(chosen)


def limit_pending(pending: DataFrame, limit: int | None = None, all_records: bool = False, configured: int | None = 5) -> DataFrame:
    """The pending places with the smallest numeric ids, as many as the effective limit allows (a top-k)."""
    n = effective_limit(limit, all_records, configured)
    if n is None:
        return pending
    return pending.orderBy(F.col("location_id").asc()).limit(n)


def best_matches(gazetteer: DataFrame, key: Column | None = None, key_name: str = "_match_key") -> DataFrame:
    """One row per match key: the lowest rank, then the smallest lat text, then lon text.

    Coordinates are parsed after the choice; an unparsable value in the chosen
    row makes both coordinates null.
    """
    key = F.col("address") if key is None else key
    best = gazetteer.select(key.alias(key_name), F.struct("rank", "lat", "lon").alias("m")).groupBy(key_name).agg(
        F.min("m").alias("m")
    )
    lat, lon = parse_decimal("m.lat"), parse_decimal("m.lon")
    both = lat.isNotNull() & lon.isNotNull()
    return best.select(
        key_name,
        F.when(both, lat).alias("_lat"),
        F.when(both, lon).alias("_lon"),
    )


def geocode_lookup(targets: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Exact lookup of each target's cleaned address: ``location_id, query, lat, lon, found``."""
    queries = targets.select("location_id", address_query("address").alias("query"))
    matches = best_matches(gazetteer)
    # An empty query (a missing address) matches nothing.
    joined = queries.join(matches, (queries["query"] == matches["_match_key"]) & (queries["query"] != ""), "left")
    return joined.select(
        "location_id",
        "query",
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        (F.col("_lat").isNotNull() & F.col("_lon").isNotNull()).alias("found"),
    )


def geocode_retry(lookup: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Retry first-pass misses ignoring letter case: ``location_id, lat, lon, pass`` (1, 2 or null)."""
    hits = lookup.where(F.col("found")).select("location_id", "lat", "lon", F.lit(1).alias("pass"))
    misses = lookup.where(~F.col("found")).select("location_id", F.upper("query").alias("_q"))
    matches = best_matches(gazetteer, F.upper("address"))
    again = misses.join(matches, (misses["_q"] == matches["_match_key"]) & (misses["_q"] != ""), "left")
    found = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    second = again.select(
        "location_id",
        F.when(found, F.col("_lat")).alias("lat"),
        F.when(found, F.col("_lon")).alias("lon"),
        F.when(found, F.lit(2)).alias("pass"),
    )
    return hits.unionByName(second)


def merge_coordinates(places: DataFrame, results: DataFrame) -> DataFrame:
    """Overwrite targeted places' coordinates with lookup results (nulls too); others pass through."""
    r = results.select("location_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.lit(True).alias("_hit"))
    joined = places.join(r, on="location_id", how="left")
    targeted = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "location_id",
        "address",
        "name",
        F.when(targeted, F.col("_lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(targeted, F.col("_lon")).otherwise(F.col("lon")).alias("lon"),
    )


def geocode_coverage(retry: DataFrame, box: Box) -> DataFrame:
    """One row of counts: targets, first-pass misses, hits per pass, never found, found outside the box."""
    found = F.col("pass").isNotNull()
    return retry.agg(
        F.count(F.lit(1)).cast("long").alias("targets"),
        F.count_if(F.coalesce(F.col("pass"), F.lit(0)) != 1).cast("long").alias("first_misses"),
        F.count_if(F.col("pass") == 1).cast("long").alias("found_first"),
        F.count_if(F.col("pass") == 2).cast("long").alias("found_second"),
        F.count_if(~found).cast("long").alias("never_found"),
        F.count_if(found & ~box.contains("lat", "lon")).cast("long").alias("outside_box"),
    )


def loose_address(c: Column | str) -> Column:
    """Upper case, accents removed, white space collapsed."""
    c = F.col(c) if isinstance(c, str) else c
    return collapse_whitespace(strip_accents(F.upper(c)))


def loosest_address(c: Column | str, suffix: str = CITY_SUFFIX) -> Column:
    """:func:`loose_address` after dropping everything from the first ' - ' up to the city suffix."""
    pattern = r"^(.*?) - .*(\Q" + suffix.upper() + r"\E)$"
    return F.regexp_replace(loose_address(c), pattern, "$1$2")


def _unambiguous_matches(gazetteer: DataFrame, key: Column) -> DataFrame:
    """Best rank per loose key; several different points at that rank count as no match."""
    parsed = gazetteer.select(
        key.alias("_match_key"),
        F.col("rank"),
        parse_decimal("lat").alias("_plat"),
        parse_decimal("lon").alias("_plon"),
    )
    point = F.struct("_plat", "_plon")
    per_rank = parsed.groupBy("_match_key", "rank").agg(F.min(point).alias("low"), F.max(point).alias("high"))
    top = per_rank.groupBy("_match_key").agg(F.min(F.struct("rank", "low", "high")).alias("m"))
    lat, lon = F.col("m.low._plat"), F.col("m.low._plon")
    ok = lat.isNotNull() & lon.isNotNull() & (lat == F.col("m.high._plat")) & (lon == F.col("m.high._plon"))
    return top.select("_match_key", F.when(ok, lat).alias("_lat"), F.when(ok, lon).alias("_lon"))


def geocode_fallback_chain(targets: DataFrame, gazetteer: DataFrame, suffix: str = CITY_SUFFIX) -> DataFrame:
    """Look up targets with ever looser address forms: ``location_id, lat, lon, stage``.

    Stage 1 is the exact query, stage 2 ignores case (together they equal
    :func:`geocode_retry`), stage 3 also ignores accents and white space, stage 4
    also drops the neighbourhood part before the city suffix. Each stage runs on
    the earlier misses only, which are written once, so that no lookup is repeated.
    """
    lookups = materialize(geocode_lookup(targets, gazetteer), "lookups")
    first = materialize(geocode_retry(lookups, gazetteer), "retried")
    found = first.where(F.col("pass").isNotNull()).select("location_id", "lat", "lon", F.col("pass").alias("stage"))
    pending = first.where(F.col("pass").isNull()).select("location_id").join(lookups.select("location_id", "query"), "location_id")
    results = [found]
    for stage, form in ((3, loose_address), (4, lambda c: loosest_address(c, suffix))):
        matches = _unambiguous_matches(gazetteer, form(F.col("address")))
        probe = pending.withColumn("_q", form(F.col("query")))
        joined = probe.join(matches, (probe["_q"] == matches["_match_key"]) & (probe["_q"] != ""), "left")
        joined = materialize(joined.select("location_id", "query", "_lat", "_lon"), f"stage-{stage}")
        hit = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
        results.append(joined.where(hit).select("location_id", F.col("_lat").alias("lat"), F.col("_lon").alias("lon"), F.lit(stage).alias("stage")))
        pending = joined.where(~hit).select("location_id", "query")
    results.append(
        pending.select(
            "location_id",
            F.lit(None).cast("double").alias("lat"),
            F.lit(None).cast("double").alias("lon"),
            F.lit(None).cast("int").alias("stage"),
        )
    )
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select("location_id", "lat", "lon", F.col("stage").cast("int"))


def upsert_place_coordinates(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge located coordinates into a persistent place table without erasing known ones.

    A target row takes the source point only when both source values are non-null;
    source rows absent from the target are inserted. Applying a source twice gives
    the same table.
    """
    s = source.select(
        "location_id",
        F.col("address").alias("_s_address"),
        F.col("name").alias("_s_name"),
        F.col("lat").alias("_s_lat"),
        F.col("lon").alias("_s_lon"),
    )
    t = target.select("location_id", "address", "name", "lat", "lon", F.lit(True).alias("_in_target"))
    joined = t.join(s, on="location_id", how="full_outer")
    take = F.col("_s_lat").isNotNull() & F.col("_s_lon").isNotNull()
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    return joined.select(
        "location_id",
        F.when(in_target, F.col("address")).otherwise(F.col("_s_address")).alias("address"),
        F.when(in_target, F.col("name")).otherwise(F.col("_s_name")).alias("name"),
        F.when(take, F.col("_s_lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(take, F.col("_s_lon")).otherwise(F.col("lon")).alias("lon"),
    )
