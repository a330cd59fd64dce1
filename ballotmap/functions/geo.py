"""Coordinate columns: bounding-box clamps, seeded uniforms and flat-earth offsets."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotmap.functions.text import _col

# Metres per degree of latitude in the flat-earth conversion.
METERS_PER_DEGREE = 111000.0


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees."""

    west: float
    east: float
    south: float
    north: float

    @classmethod
    def of(cls, bounds: "Box | dict | None") -> "Box":
        """Validate bounds given as a Box or a dict; fail on a missing or inverted bound."""
        if isinstance(bounds, Box):
            box = bounds
        else:
            bounds = dict(bounds or {})
            missing = [k for k in ("west", "east", "south", "north") if bounds.get(k) is None]
            if missing:
                raise ValueError(f"bounding box is missing {', '.join(missing)}")
            box = cls(*(float(bounds[k]) for k in ("west", "east", "south", "north")))
        for value in (box.west, box.east, box.south, box.north):
            if value is None or math.isnan(value):
                raise ValueError("bounding box has a missing bound")
        if box.west > box.east or box.south > box.north:
            raise ValueError(f"bounding box is inverted: {box}")
        return box

    def contains(self, lat: Column | str, lon: Column | str) -> Column:
        lat, lon = _col(lat), _col(lon)
        return lat.between(self.south, self.north) & lon.between(self.west, self.east)


# The city's bounding box (west, east, south, north).
CITY_BOX = Box(
    west=-43.795145091171115,
    east=-43.101764905056264,
    south=-23.075674167822243,
    north=-22.746165171947133,
)

# Default spread radius in metres and seed for random offsets.
SPREAD_METERS = 30.0
OFFSET_SEED = 7


def clamp(c: Column | str, low: float, high: float) -> Column:
    """Clamp into [low, high]; a null stays null instead of moving onto a bound."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def clamp_lat(lat: Column | str, box: Box) -> Column:
    return clamp(lat, box.south, box.north)


def clamp_lon(lon: Column | str, box: Box) -> Column:
    return clamp(lon, box.west, box.east)


def seeded_uniform(seed: int, key: Column | str, *tags: str | Column) -> Column:
    """A uniform draw in [0, 1) from the seed, a key and tags alone.

    It is the first eight hex digits of ``md5("seed:key:tag...")`` over 2^32, so it
    does not depend on partitioning or row order.
    """
    parts = [F.lit(str(seed)), _col(key).cast("string")]
    parts += [t if isinstance(t, Column) else F.lit(t) for t in tags]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def offset_lat_lon(
    lat: Column | str,
    lon: Column | str,
    key: Column | str,
    meters: float = SPREAD_METERS,
    seed: int = OFFSET_SEED,
    tags: tuple = (),
) -> tuple[Column, Column]:
    """Move a point by a seeded distance up to ``meters`` in a seeded direction (flat-earth degrees)."""
    lat, lon = _col(lat), _col(lon)
    angle = F.lit(2.0 * math.pi) * seeded_uniform(seed, key, *tags, "angle")
    distance = F.lit(float(meters)) * seeded_uniform(seed, key, *tags, "distance")
    new_lat = lat + distance * F.cos(angle) / F.lit(METERS_PER_DEGREE)
    new_lon = lon + distance * F.sin(angle) / (F.lit(METERS_PER_DEGREE) * F.cos(F.radians(lat)))
    return new_lat, new_lon


def round6(c: Column | str) -> Column:
    """Coordinate rounded to six decimals, ties to even on the scaled double."""
    return F.rint(_col(c) * F.lit(1e6)) / F.lit(1e6)


def parse_decimal(text: Column | str) -> Column:
    """Read text as a decimal number; empty or unparsable text (such as a decimal comma) gives null."""
    text = _col(text)
    pattern = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    return F.when(text.rlike(pattern), text.try_cast("double"))


def flat_distance_m(lat0: Column | str, lon0: Column | str, lat1: Column | str, lon1: Column | str) -> Column:
    """Distance in metres in the flat-earth metric of the offsets, measured at ``lat0``."""
    lat0, lon0, lat1, lon1 = map(_col, (lat0, lon0, lat1, lon1))
    dy = (lat1 - lat0) * F.lit(METERS_PER_DEGREE)
    dx = (lon1 - lon0) * F.lit(METERS_PER_DEGREE) * F.cos(F.radians(lat0))
    return F.sqrt(dy * dy + dx * dx)
