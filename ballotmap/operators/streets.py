"""Places on a street by house number: between the surveyed buildings next to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.functions.geo import Box
from ballotmap.operators.geocode import loose_address


def _street_and_number(rows: DataFrame) -> DataFrame:
    """Add ``_street`` and ``_number`` read from ``address``, null where it names none.

    The street stands before the first comma, the number (1 to 9 digits) between it and the next comma
    or dash. Case, accents and extra spaces make no difference.
    """
    text = loose_address("address")
    number = F.trim(F.regexp_extract(text, r"^[^,]*,(.*?)(?:,| - |$)", 1))
    return rows.select(
        "*",
        F.nullif(F.trim(F.regexp_extract(text, r"^([^,]*)", 1)), F.lit("")).alias("_street"),
        F.when(number.rlike(r"^[0-9]{1,9}$"), number.cast("long")).alias("_number"),
    )


def locate_by_house_number(places: DataFrame, buildings: DataFrame, box: Box | dict) -> DataFrame:
    """Return (location_id, below, above, lat, lon) for every row of ``places`` (location_id, address, ...).

    ``below`` and ``above`` are the nearest surveyed house numbers on the same street, on either side or
    equal to the place's own. The point divides the line between these two buildings as the
    place's number divides theirs; with a building on one side only, or with the same number, it is that
    building's point. Buildings (address, lat, lon) outside ``box`` do not count, and several under one
    number count as their mean. Everything is null where a street or number is missing or unknown.

    Both tables are first reduced to one row for each street and number, so a street's window holds as
    many rows as it has house numbers, however many places share them.
    """
    box = Box.of(box)
    wanted = _street_and_number(places.select("location_id", "address"))
    surveyed = _street_and_number(buildings.where(box.contains("lat", "lon")).select("address", "lat", "lon"))
    numbers = surveyed.select("_street", "_number", "lat", "lon").unionByName(wanted.select("_street", "_number"), allowMissingColumns=True)
    numbers = numbers.where("_street is not null and _number is not null")
    numbers = numbers.groupBy("_street", "_number").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    building = F.when(F.col("lat").isNotNull(), F.struct(F.col("_number").alias("number"), "lat", "lon"))
    street = Window.partitionBy("_street")
    placed = numbers.select(
        "_street", "_number",
        F.last(building, ignorenulls=True).over(street.orderBy("_number")).alias("low"),
        F.last(building, ignorenulls=True).over(street.orderBy(F.desc("_number"))).alias("high"),
    )
    part = (F.col("_number") - F.col("low.number")) / F.nullif(F.col("high.number") - F.col("low.number"), F.lit(0))
    between = lambda c: F.coalesce(F.col(f"low.{c}") + (F.col(f"high.{c}") - F.col(f"low.{c}")) * part, f"low.{c}", f"high.{c}")
    return wanted.join(placed, ["_street", "_number"], "left").select(
        "location_id", F.col("low.number").alias("below"), F.col("high.number").alias("above"), between("lat").alias("lat"), between("lon").alias("lon")
    )
