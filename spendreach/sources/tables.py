"""Parquet table I/O. A table is stored at ``<folder>/<name>.parquet``, as a file or a directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import takewhile
from posixpath import basename, dirname

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from spendreach.functions.dates import Period, parse_dates
from spendreach.functions.money import parse_amounts
from spendreach.functions.text import quote_identifier
from spendreach.schema import ACTIONS, FISCAL_YEAR, MONEY, IS_DELETED, Table
from spendreach.sources import files, scratch
from spendreach.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Set the config key <prefix><table name> to override the path that batch jobs read a table from.
TABLE_CONF_PREFIX = "spark.spendreach.table."

# In a partitioned write, each task buffers one compressed row group per open file.
MOST_OPEN_FILES = 64
ROW_GROUP_BYTES = 16 * 2**20
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_columns(found: Sequence[str], required: Sequence[str]) -> None:
    """Raise if a required column is missing, since Spark would otherwise read it as nulls."""
    missing = [name for name in required if name not in found]
    if missing:
        raise ValueError(f"the input is missing the column(s) {', '.join(missing)}")


def conform_to_schema(
    rows: DataFrame, schema: StructType, others: bool = False
) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types.

    String dates and amounts are parsed, and invalid values become null. Extra columns are
    dropped, or appended unchanged if ``others`` is set.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    require_columns(list(source_types), schema.names)
    extra_columns = [
        quote_identifier(name)
        for name in source_types
        if others and name not in schema.names
    ]
    return rows.select(
        *(_cast_column(field, source_types[field.name]) for field in schema),
        *extra_columns,
    )


def _cast_column(field: StructField, source_type: DataType) -> Column | str:
    if source_type == field.dataType:
        return field.name
    if source_type == StringType() and field.dataType == DateType():
        return parse_dates(field.name).alias(field.name)
    if source_type == StringType() and field.dataType == MONEY:
        return parse_amounts(field.name).alias(field.name)
    return F.col(field.name).try_cast(field.dataType).alias(field.name)


def _apply_table_schema(df: DataFrame, table: Table, others: bool = False) -> DataFrame:
    for name in takewhile(
        lambda name: name not in df.columns, reversed(table.optional)
    ):
        df = df.withColumn(name, F.lit(None))
    return conform_to_schema(df, table.schema, others)


def scan_parquet(
    spark: SparkSession, path: str, table: Table, others: bool = False
) -> DataFrame:
    """Read a Parquet path with the table's declared schema; raise if a required column is missing.

    For a versioned table, read the current version and exclude soft-deleted rows.
    """
    if files.is_file(spark, path) or not files.exists(spark, f"{path}/versions"):
        return _apply_table_schema(spark.read.parquet(path), table, others)
    df = VersionedTable(spark, path).read()
    if IS_DELETED in df.columns and IS_DELETED not in table.schema.names:
        df = df.where(~F.col(IS_DELETED))
    return _apply_table_schema(df, table, others)


def input_path(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the table's path from the session config, defaulting to its path under ``folder``."""
    return spark.conf.get(TABLE_CONF_PREFIX + table.name, None) or table_path(
        folder, table.name
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one of the declared tables from a data directory."""
    return scan_parquet(spark, input_path(spark, folder, table), table)


class Extract:
    """Reader for contract actions that applies their declared schema and filters by period.

    ``path`` overrides the location of the actions table. ``others`` keeps undeclared columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table = ACTIONS,
        path: str | None = None,
        others: bool = False,
    ) -> None:
        path = path or input_path(spark, folder, table)
        self.whole = scan_parquet(spark, path, table, others=True)
        self._columns = ["*"] if others else table.schema.names
        # Only trust the fiscal year as a partition column; otherwise it may not be the year signed.
        self._is_divided = FISCAL_YEAR in self.whole.columns and files.matches(
            spark, f"{path}/{FISCAL_YEAR}=*"
        )

    def signed_in(self, period: Period, *extra_periods: Period) -> DataFrame:
        """Return the actions signed in any of the given periods.

        The date filter is pushed down to the scan. If the table is partitioned by fiscal year,
        partitions for other years are pruned.
        """
        predicate = period.contains()
        for extra_period in extra_periods:
            predicate |= extra_period.contains()
        if self._is_divided:
            years = {year for p in (period, *extra_periods) for year in p.fiscal_years}
            predicate &= F.col(FISCAL_YEAR).isin(sorted(years))
        return self.whole.where(predicate).select(self._columns)


def register_table(rows: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Create or replace a temporary view of the DataFrame, and optionally cache it."""
    rows.createOrReplaceTempView(name)
    if cache:
        rows.sparkSession.catalog.cacheTable(name)
    return rows


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory if none is given."""
    return output_dir or scratch.new_scratch_dir(spark)


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark a path as an output that later runs may overwrite, and return it.

    Raises if the path exists without a marker file, so a wrong ``output_dir`` cannot overwrite
    an input or another program's table.
    """
    marker_path = f"{dirname(path)}/_{basename(path)}.replaceable"
    if not files.exists(spark, marker_path):
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} is no output of an earlier run, so it is left alone"
            )
        files.create_text(spark, marker_path, "")
    return path


def is_write_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether :func:`write_table` completed for the named table."""
    return files.exists(spark, f"{table_path(folder, name)}/_SUCCESS")


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None,
    mode: str = "error",
    **options: str,
) -> None:
    """Write a DataFrame as Parquet, optionally partitioned by the ``partition_by`` column.

    By default, Spark sorts each task's rows by the partition column, buffering them all
    uncompressed. Concurrent writers avoid this by keeping one file open per partition value. A task
    only sorts its remaining rows, spilling if needed, once it reaches ``MOST_OPEN_FILES`` values.
    """
    writer = rows.write.mode(mode).options(**options)
    if not partition_by:
        writer.parquet(path)
        return
    # The concurrent writer limit is a session config and cannot be set as a write option.
    conf = rows.sparkSession.conf
    previous_limit = conf.get(_MAX_FILE_WRITERS_CONF, None)
    conf.set(_MAX_FILE_WRITERS_CONF, MOST_OPEN_FILES)
    try:
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, partitionBy=partition_by
        )
    finally:
        if previous_limit is None:
            conf.unset(_MAX_FILE_WRITERS_CONF)
        else:
            conf.set(_MAX_FILE_WRITERS_CONF, previous_limit)


def write_table(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    by_year: bool = False,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Create or overwrite the named table, and return it read back from storage.

    ``by_year`` partitions the output by fiscal year. ``sort_by`` sorts the rows across and
    within files, so that a filter on the leading column can skip most of the data.
    """
    spark = rows.sparkSession
    path = claim_output_path(
        spark, table_path(resolve_output_dir(spark, output_dir), name)
    )
    if sort_by:
        rows = rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    partition_by = FISCAL_YEAR if by_year else None
    write_parquet(
        rows, path, partition_by, "overwrite", partitionOverwriteMode="static"
    )
    log.info("wrote %s", path)
    return _read_back(rows, path)


def overwrite_year_partitions(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite only the fiscal year partitions present in ``rows``, and return the full table."""
    path = claim_output_path(rows.sparkSession, table_path(folder, name))
    write_parquet(
        rows, path, FISCAL_YEAR, "overwrite", partitionOverwriteMode="dynamic"
    )
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` with the schema and column order of ``rows``."""
    df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return df if df.columns == rows.columns else df.select(rows.columns)


def write_metrics(
    metrics_df: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Write a small metrics table, and log its rows if INFO logging is enabled."""
    written_df = write_table(metrics_df, output_dir, name)
    if log.isEnabledFor(logging.INFO):
        for row in written_df.toLocalIterator():
            log.info("%s: %s", name, row.asDict())
    return written_df


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so executors can read it without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
