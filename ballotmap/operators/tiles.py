"""Vote totals on the square tiles of a web map, for a range of zoom levels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.functions.numeric import sum_or_zero
from ballotmap.functions.text import _col

COARSEST, FINEST = 9, 15


def tile_of(lat: Column | str, lon: Column | str, zoom: int) -> tuple[Column, Column]:
    """Column and row of the tile that holds a point, in the Mercator grid of 2^zoom by 2^zoom tiles."""
    p, side = F.radians(_col(lat)), F.lit(float(1 << zoom))
    x = F.floor((_col(lon) + 180) / 360 * side)
    y = F.floor((1 - F.ln(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2 * side)
    return x.cast("int"), y.cast("int")


def map_tiles(votes: DataFrame, key: str = "sq_candidato", coarsest: int = COARSEST, finest: int = FINEST) -> DataFrame:
    """Return (zoom, x, y, ``key``, votes, share): each candidate's votes per tile from ``coarsest`` to ``finest`` zoom.

    ``votes`` has (``key``, votes, lat, lon); rows without a point are left out. The rows are summed
    once, by tile of the finest level; a coarser tile is the sum of the four tiles that it covers, so
    all levels agree. ``share`` is the percentage of the tile's votes, null if it has none.
    """
    x, y = tile_of("lat", "lon", finest)
    located = votes.where("lat is not null and lon is not null").select(key, "votes", x.alias("x"), y.alias("y"))
    finest_tiles = located.groupBy("x", "y", key).agg(F.sum("votes").alias("votes"))
    level = F.explode(F.array(*map(F.lit, range(coarsest, finest + 1)))).alias("zoom")
    placed = finest_tiles.select("*", level).select("zoom", F.expr(f"shiftright(x, {finest} - zoom)").alias("x"), F.expr(f"shiftright(y, {finest} - zoom)").alias("y"), key, "votes")
    tiles = placed.groupBy("zoom", "x", "y", key).agg(sum_or_zero("votes").alias("votes"))
    # A tile holds one row for each candidate, so these windows stay small.
    total = F.sum("votes").over(Window.partitionBy("zoom", "x", "y"))
    return tiles.withColumn("share", F.when(total != 0, F.col("votes") * 100.0 / total))
