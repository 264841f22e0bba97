"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spendreach import schema

TABLES = [
    schema.REPORTED_ACTIONS,
    schema.CHANGES,
    schema.INVENTORY,
    schema.LEGACY_ACTIONS,
    schema.LEGACY_CELLS,
    schema.VEHICLE_OBLIGATIONS,
    schema.KEY_LISTS,
]
SCHEMAS = {table.name: table.schema for table in TABLES}


def make_action(
    action_id, signed, contract=None, pair="R425_541611", dollars=1, **columns
) -> dict:
    """Build a contract action record. Unspecified columns are written as null."""
    psc, naics = pair.split("_") if isinstance(pair, str) else pair
    return {
        schema.ACTION_ID: action_id,
        schema.DATE_SIGNED: date.fromisoformat(signed) if signed else None,
        schema.LABEL: contract,
        schema.BIC_LABEL: contract,
        schema.PSC: psc,
        schema.NAICS: naics,
        schema.AMOUNT: None if dollars is None else Decimal(dollars),
        schema.REPORTED_AT: datetime(2016, 1, 1),
        **columns,
    }


def make_change(change_id, day_of_month, new_action, deleted=False) -> dict:
    """Build a change record for an action."""
    change_metadata = {
        "change_id": change_id,
        "changed_at": datetime(2017, 1, day_of_month),
    }
    return {**new_action, **change_metadata, "is_deleted": deleted}


def write_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in `data_dir`."""
    for name, records in tables.items():
        table_path = Path(data_dir) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(
            arrow_table, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def _row_sort_key(row: tuple) -> list:
    return [
        f"{value:.8e}" if isinstance(value, float) else repr(value) for value in row
    ]


def sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by their values."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    normalized_rows = (tuple(_normalize_value(value) for value in row) for row in rows)
    return sorted(normalized_rows, key=_row_sort_key)


def _normalize_value(value):
    is_integral = isinstance(value, Decimal) and value == value.to_integral_value()
    return int(value) if is_integral else value


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared approximately."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(*values) for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB on `data_dir`."""
    expected = connect_duckdb(data_dir).execute(sql)
    duckdb_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    duckdb_to_spark = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    assert df.dtypes == [
        (name, duckdb_to_spark.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert_rows_equal(df, expected.fetchall())


def read_output_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a job's output table as plain Parquet, as a downstream consumer would."""
    return spark.read.parquet(f"{output_dir}/{name}.parquet")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
