"""Structured Streaming over section returns: running totals, live shares, arrival windows, upserts.

Most jobs are stateful streaming aggregations in update mode. The changed rows go, through
``foreachBatch``, into a *changelog table*: one parquet folder per
micro-batch (``epoch=<n>``). The current value of a key is its row from the
latest epoch. A replayed epoch whose folder is already committed is skipped,
so a restart from the checkpoint never counts a batch twice, and nothing is
ever deleted. No watermark is set on the totals, so late and repeated rows
always count; state is bounded by the number of keys (candidates, places,
sections), not by the number of rows. Current returns need no state: each micro-batch is merged
into a stored table, of which it rewrites the municipalities it touches.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ballotmap.functions.numeric import vote_share
from ballotmap.functions.text import is_valid_ballot
from ballotmap.operators.returns import CARRIED as RETURN_CARRIED
from ballotmap.operators.returns import RETURN_KEY, upsert_returns
from ballotmap.operators.tally import (
    BALLOT,
    BALLOT_NAME,
    CANDIDATE,
    COUNT,
    MUNICIPALITY,
    OFFICE,
    PLACE_KEY,
    PLACE_NAME,
    ADDRESS,
    with_place_key,
)
from ballotmap.sources.versions import PartedTable, folders


#: Bytes of input in one micro-batch, so that a first run over a large table can restart midway.
BATCH_BYTES = 32 << 30


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream parquet files from a folder, or from one parquet file (read through a glob of its name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if path.endswith(".parquet"):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(posixpath.join(parent, f"{name[:-1]}[{name[-1]}]"))
    return reader.parquet(path)


class ChangelogTable:
    """A keyed table kept as one committed parquet folder per micro-batch."""

    def __init__(self, path: str, keys: tuple[str, ...], schema: StructType | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def epoch_path(self, epoch: int | str) -> str:
        return f"{self.path}/epoch={epoch}"

    def write_batch(self, batch: DataFrame, epoch: int) -> None:
        """Write one micro-batch's changed rows; a committed batch is skipped, a half-written one is never read."""
        if not self.has(batch.sparkSession, epoch):
            batch.write.parquet(f"{self.epoch_path(epoch)}/attempt={uuid.uuid4().hex}")

    def has(self, spark: SparkSession, epoch: int | str = "*") -> bool:
        """Whether this micro-batch, or any, has been committed."""
        return bool(folders(spark, f"{self.epoch_path(epoch)}/attempt=*"))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The rows of all micro-batches (an empty table when none has been written)."""
        if parts := folders(spark, f"{self.epoch_path('*')}/attempt=*"):
            return spark.read.option("basePath", self.path).parquet(*parts).drop("attempt")
        if self.schema is None:
            raise ValueError(f"no micro-batch has been written to {self.path}")
        return spark.createDataFrame([], self.schema).withColumn("epoch", F.lit(0))

    def current(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """The latest row of every key."""
        rows = self.rows(spark)
        values = [c for c in columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_batches(
    rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, name: str, output_mode: str = "append"
) -> StreamingQuery:
    """Run a streaming query over everything available now, handing each micro-batch and its number to ``write``."""
    query = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- running totals

CANDIDATE_TOTAL_KEY = (MUNICIPALITY, "nr_turno", OFFICE, CANDIDATE)


def candidate_total_updates(returns: DataFrame) -> DataFrame:
    """Running votes and row counts per municipality, round, office and candidate id."""
    return returns.groupBy(*CANDIDATE_TOTAL_KEY).agg(F.sum(COUNT).alias("votes"), F.count(F.lit(1)).alias("rows"))


def candidate_totals_view(table: ChangelogTable, spark: SparkSession) -> DataFrame:
    current = table.current(spark, [*CANDIDATE_TOTAL_KEY, "votes", "rows"])
    return current.select(
        *CANDIDATE_TOTAL_KEY,
        F.coalesce(F.col("votes"), F.lit(0)).cast("long").alias("votes"),
        F.col("rows").cast("long").alias("rows"),
    )


# ---------------------------------------------------------------- live shares

SHARE_KEY = (CANDIDATE, PLACE_KEY)


def place_share_updates(returns: DataFrame, municipality: str) -> DataFrame:
    """Running tally per (candidate id, place) of one municipality, with its valid-vote part."""
    rows = with_place_key(returns.where(F.col(MUNICIPALITY) == F.lit(municipality)))
    valid = is_valid_ballot(BALLOT)
    return rows.groupBy(*SHARE_KEY).agg(
        F.sum(COUNT).alias("votes"),
        F.min(F.struct(BALLOT, BALLOT_NAME, ADDRESS, PLACE_NAME, OFFICE)).alias("_first"),
        F.sum(F.when(valid, F.col(COUNT))).alias("valid_votes"),
        F.sum(F.when(valid, F.lit(1)).otherwise(F.lit(0))).alias("valid_rows"),
    ).select(*SHARE_KEY, "votes", F.col(f"_first.{BALLOT}").alias(BALLOT), "valid_votes", "valid_rows")


def place_shares_view(table: ChangelogTable, spark: SparkSession, precision: int = 2) -> DataFrame:
    """Current shares: place totals are summed from the current tally rows at read time."""
    tally = table.current(spark, [*SHARE_KEY, "votes", BALLOT, "valid_votes", "valid_rows"])
    totals = (
        tally.groupBy(PLACE_KEY)
        .agg(F.sum("valid_votes").alias("_v"), F.sum("valid_rows").alias("_n"))
        .where(F.col("_n") > 0)
        .select(PLACE_KEY, F.coalesce(F.col("_v"), F.lit(0)).cast("long").alias("total_votes_location"))
    )
    joined = tally.join(totals, on=PLACE_KEY, how="left").withColumn(
        "votes", F.coalesce(F.col("votes"), F.lit(0)).cast("long")
    )
    return joined.select(
        CANDIDATE,
        PLACE_KEY,
        "votes",
        "total_votes_location",
        vote_share("votes", "total_votes_location", BALLOT, precision).alias("proportion"),
    )


# ---------------------------------------------------------------- arrival windows

WINDOW_KEY = (MUNICIPALITY, "window_start", "nr_turno", "nr_zona", "nr_secao")


def arrival_window_updates(returns: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Running rows and votes per municipality, generation-time window and section."""
    windowed = returns.withColumn("window_start", F.window("dt_carga", width).start)
    return windowed.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("rows"), F.sum(COUNT).alias("votes"))


def arrival_windows_view(table: ChangelogTable, spark: SparkSession) -> DataFrame:
    """Rows, distinct sections and votes per municipality and window."""
    current = table.current(spark, [*WINDOW_KEY, "rows", "votes"])
    return current.groupBy(MUNICIPALITY, "window_start").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("sections"),
        F.sum("votes").cast("long").alias("votes"),
    )


# ---------------------------------------------------------------- latest returns


def keep_latest_returns(
    spark: SparkSession, source: str, schema: StructType, path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert each micro-batch of returns into the keyed table at ``path``; returns its current rows.

    A micro-batch rewrites only the municipalities it brings returns of. The latest stamp wins, then the largest
    count, whatever the order of arrival, so a micro-batch that is repeated after a stop changes nothing.
    """
    returns = read_stream(spark, source, schema, max_files_per_trigger).select(*RETURN_KEY, *RETURN_CARRIED)
    run_batches(returns, lambda batch, _: PartedTable(batch.sparkSession, path, MUNICIPALITY).update(batch, upsert_returns, ranged=True), checkpoint, "latest_returns")
    current = PartedTable(spark, path, MUNICIPALITY).read()
    return spark.createDataFrame([], returns.schema) if current is None else current


# ---------------------------------------------------------------- late returns


def with_watermarks(returns: DataFrame, delay_seconds: int) -> DataFrame:
    """Add the event-time ``watermark`` at each row's arrival, and whether the row came ``late``.

    The watermark of an ``arrival_batch`` is the largest ``dt_carga`` of all earlier ones minus the delay; the first
    has none. Rows without a stamp, or without an arrival number, are never late.
    """
    earlier = Window.orderBy("arrival_batch").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each arrival, so few that they go to all tasks; joined by number, an arrival's rows would meet in one.
    tops = returns.where("arrival_batch is not null").groupBy("arrival_batch").agg(F.max("dt_carga").alias("top"))
    marks = tops.select("arrival_batch", (F.max("top").over(earlier) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("watermark"))
    late = F.coalesce(F.col("dt_carga") < F.col("watermark"), F.lit(False))
    return returns.join(F.broadcast(marks), "arrival_batch", "left").withColumn("late", late)


def flag_late_returns(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out: str,
    checkpoint: str,
    delay_seconds: int = 3600,
    max_files_per_trigger: int | None = 1,
    arrival: str | None = None,
) -> DataFrame:
    """Stream returns into the table at ``out`` and flag those that arrived behind the watermark; returns all rows.

    Rows arrive together if they come in one micro-batch or, where the source numbers its deliveries in the column
    ``arrival``, under one number. With such a column, micro-batches may hold any number of files.
    """
    cols = ["dt_carga", MUNICIPALITY, "nr_turno", "nr_zona", "nr_secao", OFFICE, BALLOT, COUNT]
    numbers = [F.col(arrival).alias("arrival_batch")] if arrival else []
    returns = read_stream(spark, source, schema, max_files_per_trigger).select(*cols, *numbers)
    table = ChangelogTable(out, (), returns.schema)
    run_batches(returns, table.write_batch, checkpoint, "late_returns")
    rows = table.rows(spark)
    rows = rows.drop("epoch") if arrival else rows.withColumnRenamed("epoch", "arrival_batch")
    return with_watermarks(rows, delay_seconds).select(*cols, "watermark", "late", "arrival_batch")


StreamBuilder = Callable[[DataFrame], DataFrame]


def keep_running(
    spark: SparkSession,
    source: str,
    schema: StructType,
    build: StreamBuilder,
    keys: tuple[str, ...],
    table_path: str,
    checkpoint: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> ChangelogTable:
    """Run ``build`` over the stream of ``source`` until caught up, keeping its changes in a changelog table."""
    updates = build(read_stream(spark, source, schema, max_files_per_trigger))
    table = ChangelogTable(table_path, keys, updates.schema)
    run_batches(updates, table.write_batch, checkpoint, name, "update")
    return table


__all__ = [
    "CANDIDATE_TOTAL_KEY",
    "SHARE_KEY",
    "WINDOW_KEY",
    "ChangelogTable",
    "arrival_window_updates",
    "arrival_windows_view",
    "candidate_total_updates",
    "candidate_totals_view",
    "flag_late_returns",
    "keep_latest_returns",
    "keep_running",
    "place_share_updates",
    "place_shares_view",
    "read_stream",
    "with_watermarks",
]
