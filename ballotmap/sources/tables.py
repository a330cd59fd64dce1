"""Parquet tables of an election data set, read by name from a folder given by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of one election data set.
SECTION_VOTES = "section_votes"
CANDIDACIES = "candidacies"
PARTY_LIST = "party_list"
KNOWN_PLACES = "known_places"
GAZETTEER = "gazetteer"
CITY_BUILDINGS = "city_buildings"
COUNT_FEED = "count_feed"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def section_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SECTION_VOTES)


def candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CANDIDACIES)


def party_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PARTY_LIST)


def known_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KNOWN_PLACES)


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GAZETTEER)


def city_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CITY_BUILDINGS)


def count_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNT_FEED)
