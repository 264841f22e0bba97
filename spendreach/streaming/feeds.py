"""Streaming file sources and exactly-once table sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from spendreach.schema import Table
from spendreach.sources import files
from spendreach.sources.delimited import named_lines
from spendreach.sources.tables import require_columns, table_path, write_parquet
from spendreach.sources.versioned import VersionedTable

# Maximum micro-batch size for a backlog, which also bounds the work lost to an interruption.
BATCH_BYTES = 256 * 2**30

_TABLE_FILE_GLOB = "{*,*/*}.parquet"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Without an ``interval``, the query processes the available files and terminates, which suits a
    scheduled job. With one, such as ``5 minutes``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the configured per-trigger limit."""
        # By default, Spark ignores files more than a week older than the newest one it has seen,
        # which could drop late-arriving files.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)

    def run(self, writer: DataStreamWriter, checkpoint: str) -> None:
        """Run the query from its checkpoint, if any, until it terminates or is interrupted."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_table_stream(
    spark: SparkSession, data_dir: str, table: Table, trigger: TriggerConfig
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema.

    Raises before the stream starts if existing files are missing a column.
    """
    path = table_path(data_dir, table.name)
    if files.is_file(spark, path) or files.matches(spark, f"{path}/{_TABLE_FILE_GLOB}"):
        require_columns(spark.read.parquet(path).columns, table.schema.names)
    if files.is_file(spark, path):
        # Spark can only stream a single file through a glob, so wrap the file name in braces.
        path = f"{dirname(path)}/{{{basename(path)}}}"
    # Disable partition discovery, since directories like fiscal_year=2016 may appear at any time.
    return (
        trigger.reader(spark)
        .schema(table.schema)
        .parquet(path, recursiveFileLookup=True)
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Read text files as a stream of lines, each with its source file name."""
    return named_lines(trigger.reader(spark).text(input_dir))


class AppendOnlyTable:
    """A plain Parquet sink that appends each micro-batch exactly once.

    Spark's file sink gives the same guarantee, but a query can only write to one such sink.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._divided_by = partition_by
        if not files.exists(spark, f"{path}/_batches"):
            if files.exists(spark, path):
                raise FileExistsError(
                    f"{path} was not written by this stream, so it is left alone"
                )
            files.create_text(spark, f"{path}/_batches/started", "")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Stage the batch in a hidden directory, then move its files into the table.

        A marker records the staging directory, so a replayed batch only moves the remaining files.
        """
        marker_path = f"{self.path}/_batches/{batch_id}"
        if not files.exists(self.spark, marker_path):
            staging_subdir = f"_drafts/{uuid4().hex}"
            write_parquet(df, f"{self.path}/{staging_subdir}", self._divided_by)
            files.create_text(self.spark, marker_path, staging_subdir)
        staging_path = f"{self.path}/{files.read_text(self.spark, marker_path)}"
        files.move_into(self.spark, staging_path, _TABLE_FILE_GLOB, self.path)


def require_same_settings(table: VersionedTable, settings: str) -> None:
    """Save the table's settings on the first run, and raise if a later run uses different ones."""
    settings_path = f"{table.path}/settings"
    if not files.exists(table.spark, settings_path):
        files.create_text(table.spark, settings_path, settings)
    if (saved := files.read_text(table.spark, settings_path)) != settings:
        raise ValueError(
            f"{table.path} was built for {saved}; use a new output_dir for {settings}"
        )


def run_incremental_updates(
    table: VersionedTable,
    stream_df: DataFrame,
    update: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
    after_batch: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Call ``update(batch_df, batch_id)`` for each uncommitted batch, then return the table.

    ``update`` must commit the batch ID with its rows, so that batches replayed after a restart are
    skipped. ``after_batch`` runs after every batch, including replays. The checkpoint is stored in
    the table directory, since neither is usable without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # A stateful query only commits its state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            update(batch_df, batch_id)
            table.compact()
            table.retire()
        after_batch()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger.run(writer, f"{table.path}/checkpoint")
    return table.read()
