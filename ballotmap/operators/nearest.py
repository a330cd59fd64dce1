"""Nearest place of each point, by a grid whose cells are searched in growing squares.

Distances between cells are bounded first, on tables that hold one row for each cell in use. Points are then
compared only with the places of cells that may hold the nearest one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.functions.geo import METERS_PER_DEGREE, flat_distance_m
from ballotmap.session import materialize

#: Cells are cut so that one holds about so many places, were they spread evenly.
PLACES_PER_CELL = 4
#: Smallest side of a cell in degrees, about 10 metres.
LEAST_SIDE = 1e-4


def _cell_side(points: DataFrame) -> float:
    """Side of a cell in degrees, from the extent and number of the points."""
    e = points.agg(*(f(c) for f in (F.min, F.max) for c in ("lat", "lon")), F.count("*")).first()
    if not e[4]:
        return 1.0
    area = max(e[2] - e[0], LEAST_SIDE) * max(e[3] - e[1], LEAST_SIDE)
    return max(LEAST_SIDE, math.sqrt(area * PLACES_PER_CELL / e[4]))


def _cell_pairs(cells: DataFrame, place_cells: DataFrame, side: float) -> DataFrame:
    """(i, j, p, q): for each cell (i, j) the cells (p, q) that may hold the place nearest to one of its points.

    A cell looks at the block of 3 x 3 squares around its own. If the farthest that some place can be
    is nearer than anything outside the block, it is settled; else the squares grow fourfold in side.
    """
    low_cos = F.least(F.cos(F.radians(F.col("i") * side)), F.cos(F.radians((F.col("i") + 1) * side)))
    # Across the equator, the largest cosine is 1.
    high_cos = F.when(F.col("i").isin(-1, 0), 1.0).otherwise(F.greatest(F.cos(F.radians(F.col("i") * side)), F.cos(F.radians((F.col("i") + 1) * side))))
    apart = lambda a, b, extra: F.greatest(F.abs(F.col(a) - F.col(b)) + extra, F.lit(0)) * side * METERS_PER_DEGREE
    distance = lambda extra, cos: F.hypot(apart("i", "p", extra), apart("j", "q", extra) * cos)
    waiting, pairs, level = cells, None, 0
    steps = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
    while True:
        everything = side * (1 << level) > 360
        square = lambda c: F.shiftright(c, level)
        around = waiting.select("i", "j", F.inline(steps)).select("i", "j", (square("i") + F.col("a")).alias("a"), (square("j") + F.col("b")).alias("b"))
        met = around.join(place_cells.select("p", "q", square("p").alias("a"), square("q").alias("b")), ["a", "b"])
        # A little is added and taken off, so that rounding never hides a cell.
        met = met.select("i", "j", "p", "q", (distance(-1, low_cos) * 0.999999).alias("least"), (distance(1, high_cos) * 1.000001).alias("most"))
        met = materialize(met, "cells")
        bound = met.groupBy("i", "j").agg(F.min("most").alias("bound"))
        settled = bound.where(F.lit(everything) | (F.col("bound") < low_cos * (side * (1 << level) * METERS_PER_DEGREE)))
        found = met.join(settled, ["i", "j"]).where("least <= bound").select("i", "j", "p", "q")
        pairs = found if pairs is None else pairs.union(found)
        waiting = materialize(waiting.join(settled, ["i", "j"], "left_anti"), "waiting")
        if everything or waiting.isEmpty():
            return pairs
        level += 2


def nearest_places(buildings: DataFrame, places: DataFrame) -> DataFrame:
    """Return (building_id, location_id, distance_m): the nearest place of each building.

    ``buildings`` has (building_id, lat, lon), ``places`` (location_id, lat, lon); rows without both
    coordinates take no part. Distances are flat ones in metres, measured at the building's latitude;
    equal ones go to the smallest id. Every place is considered, however far away. Both columns
    are null only if there are no places. Points do not wrap around at 180 degrees.
    """
    complete = "lat is not null and lon is not null"
    buildings = buildings.where(complete).select("building_id", "lat", "lon")
    points = materialize(places.where(complete).groupBy("lat", "lon").agg(F.min("location_id").alias("location_id")), "points")
    side = _cell_side(points)
    cell = lambda c, name: F.floor(F.col(c) / side).cast("int").alias(name)
    spots = buildings.select("lat", "lon").distinct().select("*", cell("lat", "i"), cell("lon", "j"))
    points = points.select(F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "location_id", cell("lat", "p"), cell("lon", "q"))
    pairs = _cell_pairs(materialize(spots.select("i", "j").distinct(), "cells"), materialize(points.select("p", "q").distinct(), "cells"), side)
    distance = flat_distance_m("lat", "lon", "to_lat", "to_lon")
    near = spots.join(pairs, ["i", "j"]).join(points, ["p", "q"]).groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("distance_m"), "location_id")).alias("m"))
    return buildings.join(near, ["lat", "lon"], "left").select("building_id", "m.location_id", "m.distance_m")
