"""Locating: give polling places coordinates from a gazetteer, then clean them for a map.

Steps: choose pending places (optionally a top-k sample), look up their cleaned
addresses, retry the misses ignoring case, overwrite the targeted coordinates
(raw output), clamp every point into the city box and spread coinciding points
(clean output). The bounding box is validated before any lookup. The lookup
results and the clean points are written once to the shared checkpoint folder,
so the gazetteer is reduced and joined once however many outputs are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.geo import CITY_BOX, OFFSET_SEED, SPREAD_METERS, Box
from ballotmap.operators.coords import clamp_to_bounds, spread_duplicates
from ballotmap.session import materialize
from ballotmap.operators.geocode import (
    filter_pending,
    geocode_coverage,
    geocode_lookup,
    geocode_retry,
    limit_pending,
    merge_coordinates,
)


@dataclass
class Location:
    """Results of one locating run."""

    raw: DataFrame
    clean: DataFrame
    lookups: DataFrame
    coverage: DataFrame

    def combined(self) -> DataFrame:
        """One row per place: address, name, raw and clean coordinates."""
        raw = self.raw.select("location_id", "address", "name", F.col("lat").alias("raw_lat"), F.col("lon").alias("raw_lon"))
        clean = self.clean.select("location_id", "lat", "lon")
        return raw.join(clean, on="location_id", how="inner")


def locate(
    places: DataFrame,
    gazetteer: DataFrame,
    box: Box | dict | None = CITY_BOX,
    meters: float = SPREAD_METERS,
    seed: int = OFFSET_SEED,
    limit: int | None = None,
    all_records: bool = True,
    configured_limit: int | None = 5,
    fallback: DataFrame | None = None,
) -> Location:
    """Locate places (``location_id, address, name, lat, lon``) against a gazetteer.

    By default every pending place is looked up; ``all_records=False`` with a
    ``limit`` (or the configured one) takes the pending places with the smallest
    ids, for a sample run. Misses are looked up again, ignoring letter case, in ``fallback`` if it is
    given and else in the same gazetteer.
    """
    box = Box.of(box)
    targets = limit_pending(filter_pending(places), limit, all_records, configured_limit)
    # Written once: the raw and clean outputs, the coverage and the caller all read them.
    lookups = materialize(geocode_retry(geocode_lookup(targets, gazetteer), gazetteer if fallback is None else fallback), "lookups")
    raw = merge_coordinates(places, lookups)
    clean = materialize(spread_duplicates(clamp_to_bounds(raw, box), box, meters, seed), "clean")
    return Location(raw=raw, clean=clean, lookups=lookups, coverage=geocode_coverage(lookups, box))


def locate_two_sources(places: DataFrame, first: DataFrame, fallback: DataFrame, box: Box | dict | None = CITY_BOX) -> DataFrame:
    """Locate places in a trusted gazetteer and only its misses in another one.

    Returns (location_id, raw_lat, raw_lon, source, lat, lon) for every place. ``source`` is 'first' or
    'fallback' where a pending place was found, else null. The fallback is never asked about a place
    that the first gazetteer knows.
    """
    found = locate(places, first, box, fallback=fallback)
    source = F.when(F.col("pass") == 1, "first").when(F.col("pass") == 2, "fallback").alias("source")
    rows = found.combined().join(found.lookups.select("location_id", source), "location_id", "left")
    return rows.select("location_id", "raw_lat", "raw_lon", "source", "lat", "lon")


def resume_locate(
    spark,
    earlier_raw_path: str,
    gazetteer: DataFrame,
    out_root: str,
    box: Box | dict | None = CITY_BOX,
    meters: float = SPREAD_METERS,
    seed: int = OFFSET_SEED,
) -> Location:
    """Restart locating from an earlier run's raw keyed JSON: only places still pending are looked up.

    New raw and clean outputs go to ``out_root/raw`` and ``out_root/clean``; the
    input is never overwritten. Running it again on its own raw output changes
    no raw coordinate.
    """
    from ballotmap.sources.documents import scan_keyed_json, sink_keyed_json

    box = Box.of(box)
    if out_root.rstrip("/") == earlier_raw_path.rstrip("/"):
        raise ValueError("the restart must not overwrite its input")
    earlier = scan_keyed_json(spark, earlier_raw_path)
    loc = locate(earlier, gazetteer, box, meters, seed)
    sink_keyed_json(loc.raw, f"{out_root}/raw")
    sink_keyed_json(loc.clean.select("location_id", "address", "name", "lat", "lon"), f"{out_root}/clean")
    return loc
