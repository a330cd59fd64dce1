"""Write a tabulation's three map files and read them back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.plans.tabulate import DEFAULT_MUNICIPALITY, FACT_COLUMNS, Tabulation, initial_locations, tabulate_files
from ballotmap.sources import documents as docs


@dataclass
class MapFiles:
    """What the written map files hold when parsed."""

    locations: DataFrame
    detail: DataFrame
    summary: DataFrame
    root: str


def export_map_files(spark: SparkSession, tab: Tabulation, root: str, location_shards: int = 1) -> MapFiles:
    """Write ``locations`` (keyed JSON, null coordinates), ``detail`` (one array per candidate) and ``summary`` (CSV).

    Facts with a null place id have no map position and are left out of the detail files.
    """
    docs.sink_keyed_json(initial_locations(tab.places), f"{root}/locations", shards=location_shards)
    docs.sink_partitioned_json(tab.facts.where(F.col("location_id").isNotNull()), f"{root}/detail")
    docs.sink_summary_csv(tab.summary, f"{root}/summary")
    return MapFiles(
        locations=docs.scan_keyed_json(spark, f"{root}/locations"),
        detail=docs.scan_partitioned_json(spark, f"{root}/detail"),
        summary=docs.scan_summary_csv(spark, f"{root}/summary"),
        root=root,
    )


def tabulate_raw_files(
    spark: SparkSession,
    votes_path: str,
    registry_path: str,
    root: str,
    encoding: str = "latin1",
    municipality: str = DEFAULT_MUNICIPALITY,
) -> DataFrame:
    """Tabulate one municipality from the published text files, write its map files to ``root`` and return the facts.

    Both inputs are read to their end before anything is written to ``root``: a file with text that is
    broken in its encoding leaves no output behind.
    """
    tab = tabulate_files(spark, votes_path, registry_path, encoding, municipality=municipality)
    export_map_files(spark, tab, root)
    return tab.facts.select(*FACT_COLUMNS)
