"""Coordinate clean-up: clamp into the city box, find coinciding points and spread them.

Collision groups are found with an aggregate on the rounded point and joined
back, not with a window over the point: clamping piles many far-away matches on
the box corners, and a window would put such a corner in one task, while an
aggregate combines map-side and the join can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.geo import (
    OFFSET_SEED,
    SPREAD_METERS,
    Box,
    clamp_lat,
    clamp_lon,
    offset_lat_lon,
    round6,
)
from ballotmap.session import freeze


def clamp_to_bounds(places: DataFrame, box: Box, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Clamp every row's coordinates into the box; nulls stay null."""
    box = Box.of(box)
    return places.withColumn(lat, clamp_lat(lat, box)).withColumn(lon, clamp_lon(lon, box))


def coordinate_collisions(points: DataFrame, id_col: str = "location_id") -> DataFrame:
    """Groups of two or more points with equal six-decimal coordinates: ``lat6, lon6, size, keeper_id``."""
    keyed = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        id_col, round6("lat").alias("lat6"), round6("lon").alias("lon6")
    )
    groups = keyed.groupBy("lat6", "lon6").agg(
        F.count(F.lit(1)).cast("long").alias("size"), F.min(id_col).cast("long").alias("keeper_id")
    )
    return groups.where(F.col("size") >= 2)


def collision_keeper(points: DataFrame, id_col: str = "location_id") -> DataFrame:
    """Each point in a collision group, with ``keeper`` true for the group's smallest numeric id."""
    groups = coordinate_collisions(points, id_col)
    keyed = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        id_col, round6("lat").alias("lat6"), round6("lon").alias("lon6")
    )
    members = keyed.join(groups, on=["lat6", "lon6"], how="inner")
    return members.select(id_col, (F.col(id_col) == F.col("keeper_id")).alias("keeper"))


def offset_coordinates(
    points: DataFrame, meters: float = SPREAD_METERS, seed: int = OFFSET_SEED, id_col: str = "location_id"
) -> DataFrame:
    """Each point with both coordinates, moved by a seeded offset: ``location_id, lat, lon, new_lat, new_lon``."""
    rows = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    new_lat, new_lon = offset_lat_lon("lat", "lon", id_col, meters, seed)
    return rows.select(id_col, "lat", "lon", new_lat.alias("new_lat"), new_lon.alias("new_lon"))


def spread_duplicates(
    clamped: DataFrame,
    box: Box,
    meters: float = SPREAD_METERS,
    seed: int = OFFSET_SEED,
    id_col: str = "location_id",
) -> DataFrame:
    """Move every non-keeper of each collision group by a seeded offset and clamp again, in one pass.

    Returns the input rows with updated ``lat``/``lon`` and a ``moved`` flag; no row is dropped.
    """
    box = Box.of(box)
    marks = collision_keeper(clamped, id_col).select(id_col, (~F.col("keeper")).alias("_movable"))
    joined = clamped.join(marks, on=id_col, how="left")
    movable = F.coalesce(F.col("_movable"), F.lit(False))
    new_lat, new_lon = offset_lat_lon("lat", "lon", id_col, meters, seed)
    return (
        joined.withColumn("_new_lat", clamp_lat(new_lat, box))
        .withColumn("_new_lon", clamp_lon(new_lon, box))
        .withColumn("lat", F.when(movable, F.col("_new_lat")).otherwise(F.col("lat")))
        .withColumn("lon", F.when(movable, F.col("_new_lon")).otherwise(F.col("lon")))
        .withColumn("moved", movable)
        .drop("_movable", "_new_lat", "_new_lon")
    )


def spread_until_distinct(
    clamped: DataFrame,
    box: Box,
    meters: float = SPREAD_METERS,
    seed: int = OFFSET_SEED,
    max_rounds: int = 10,
    id_col: str = "location_id",
) -> DataFrame:
    """Repeat collision spreading until no two points share a six-decimal key, at most ``max_rounds`` times.

    In each round the keeper of a group is the point that has never moved, if any,
    else the smallest id; so the keepers of the first round never move. Draws use
    (seed, id, round). Each round is checkpointed to cut the lineage; the Spark driver
    only checks whether a collision remains. Output adds ``rounds``, the number of
    rounds that moved something.
    """
    box = Box.of(box)
    points = clamped.withColumn("_ever_moved", F.lit(False))
    rounds = 0
    for r in range(1, max_rounds + 1):
        keyed = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
            id_col, "_ever_moved", round6("lat").alias("lat6"), round6("lon").alias("lon6")
        )
        groups = keyed.groupBy("lat6", "lon6").agg(
            F.count(F.lit(1)).alias("_size"), F.min(F.struct("_ever_moved", id_col)).alias("_keeper")
        ).where(F.col("_size") >= 2)
        movers = keyed.join(groups, on=["lat6", "lon6"], how="inner").where(
            F.col(id_col) != F.col(f"_keeper.{id_col}")
        ).select(id_col, F.lit(True).alias("_move"))
        movers = freeze(movers)
        if movers.limit(1).count() == 0:
            break
        rounds = r
        new_lat, new_lon = offset_lat_lon("lat", "lon", id_col, meters, seed, tags=(str(r),))
        joined = points.join(movers, on=id_col, how="left")
        move = F.coalesce(F.col("_move"), F.lit(False))
        points = freeze(
            joined.withColumn("_nl", clamp_lat(new_lat, box))
            .withColumn("_no", clamp_lon(new_lon, box))
            .withColumn("lat", F.when(move, F.col("_nl")).otherwise(F.col("lat")))
            .withColumn("lon", F.when(move, F.col("_no")).otherwise(F.col("lon")))
            .withColumn("_ever_moved", F.col("_ever_moved") | move)
            .drop("_move", "_nl", "_no")
        )
    return points.drop("_ever_moved").withColumn("rounds", F.lit(rounds).cast("int"))


def outside_box_places(raw: DataFrame, box: Box, id_col: str = "location_id") -> DataFrame:
    """Places whose looked-up point lies outside the box, with the clamped point and 'corner' or 'edge'."""
    box = Box.of(box)
    lat_out = ~F.col("raw_lat").between(box.south, box.north)
    lon_out = ~F.col("raw_lon").between(box.west, box.east)
    rows = raw.where(F.col("raw_lat").isNotNull() & F.col("raw_lon").isNotNull() & (lat_out | lon_out))
    return rows.select(
        id_col,
        "raw_lat",
        "raw_lon",
        clamp_lat("raw_lat", box).alias("clamped_lat"),
        clamp_lon("raw_lon", box).alias("clamped_lon"),
        F.when(lat_out & lon_out, F.lit("corner")).otherwise(F.lit("edge")).alias("side"),
    )


def street_and_district(address: str = "address"):
    """Street (text before the first comma) and neighbourhood (between the first ' - ' and the next comma)."""
    street = F.nullif(F.trim(F.regexp_extract(F.upper(F.col(address)), r"^([^,]*)", 1)), F.lit(""))
    district = F.nullif(F.trim(F.regexp_extract(F.upper(F.col(address)), r"^[^,]*,[^,]*? - ([^,]*)", 1)), F.lit(""))
    return street, district


def impute_missing_coordinates(located: DataFrame, id_col: str = "location_id", trusted: Column | None = None) -> DataFrame:
    """Estimate coordinates of places without a point from located places nearby in the address.

    A place without coordinates takes the mean point of located places on the
    same street and neighbourhood; failing that, on the same street; failing
    that, in the same neighbourhood. ``method`` names the level used, null when
    none applies. Located places keep their own point with method 'located'. Only points for which
    ``trusted`` holds enter the means; by default all do.
    """
    street, district = street_and_district()
    rows = located.withColumn("_street", street).withColumn("_district", district)
    has_point = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    known = rows.where(has_point if trusted is None else has_point & trusted)
    levels = (
        ("street_district", ["_street", "_district"]),
        ("street", ["_street"]),
        ("district", ["_district"]),
    )
    out = rows.where(~has_point).select(id_col, "_street", "_district")
    out = out.withColumn("lat", F.lit(None).cast("double")).withColumn("lon", F.lit(None).cast("double")).withColumn(
        "method", F.lit(None).cast("string")
    )
    for name, keys in levels:
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        means = (
            known.where(complete)
            .groupBy(*keys)
            .agg(F.avg("lat").alias(f"_lat_{name}"), F.avg("lon").alias(f"_lon_{name}"))
        )
        out = out.join(means, on=keys, how="left")
        fill = F.col("method").isNull() & F.col(f"_lat_{name}").isNotNull()
        out = (
            out.withColumn("lat", F.when(fill, F.col(f"_lat_{name}")).otherwise(F.col("lat")))
            .withColumn("lon", F.when(fill, F.col(f"_lon_{name}")).otherwise(F.col("lon")))
            .withColumn("method", F.when(fill, F.lit(name)).otherwise(F.col("method")))
            .drop(f"_lat_{name}", f"_lon_{name}")
        )
    estimated = out.select(id_col, "lat", "lon", "method")
    kept = rows.where(has_point).select(id_col, "lat", "lon", F.lit("located").alias("method"))
    return kept.unionByName(estimated)
