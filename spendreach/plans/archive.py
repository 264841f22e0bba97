"""Jobs that load, partition and profile actions in the legacy schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.functions.dates import (
    ARCHIVE_PERIOD,
    TESTING_PERIOD,
    Period,
    parse_dates,
)
from spendreach.functions.text import missing
from spendreach.operators import awards, legacy, prepare, profiling
from spendreach.schema import (
    AWARD_ID,
    REPORTED_ACTIONS,
    FISCAL_YEAR,
    LEGACY_ACTIONS,
    LEGACY_CELLS,
    LEGACY_COLUMNS,
    LEGACY_PSC,
    LEGACY_DATE_SIGNED,
    DATE_SIGNED,
)
from spendreach.sources import delimited
from spendreach.sources.tables import read_table, register_table, write_table

DEFAULT_PSC_CODES = ("R961", "D873", "0742", "7E12", "ZZZZ")


def load_legacy_csv(
    spark: SparkSession, path: str, *, stitch: bool = False, cache: bool = False
) -> DataFrame:
    """Load CSV exports with embedded quotes and newlines, and register them as ``legacy_records``.

    ``stitch`` splits a very large file across tasks, and fails if the file is malformed.
    """
    records = legacy.cast_export_columns(
        delimited.scan_csv_multiline(spark, path, LEGACY_COLUMNS, stitch)
    )
    return register_table(records, "legacy_records", cache)


def scan_csv_lines(
    spark: SparkSession, path: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read CSV exports line by line as string columns, and register them as ``raw_legacy_records``.

    This is the fast path for very large files. Lines from multiline or malformed records are
    written to ``quarantined_csv_lines``.
    """
    malformed_lines = delimited.broken_csv_lines(spark, path, LEGACY_COLUMNS)
    write_table(malformed_lines, output_dir, "quarantined_csv_lines")
    return register_table(
        delimited.scan_csv(spark, path, LEGACY_COLUMNS), "raw_legacy_records"
    )


def assemble_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble full records from an export that was delivered column by column."""
    return legacy.assemble_columns(read_table(spark, data_dir, LEGACY_CELLS))


def filter_date_range(
    spark: SparkSession, data_dir: str, *, period: Period = TESTING_PERIOD
) -> DataFrame:
    """Return the legacy actions signed in ``period``, with the parsed date as ``signed_on``."""
    actions = legacy.signed_in(read_table(spark, data_dir, LEGACY_ACTIONS), period)
    return actions.withColumn("signed_on", parse_dates(LEGACY_DATE_SIGNED))


def filter_psc_list(
    spark: SparkSession, data_dir: str, *, codes: Sequence[str] = DEFAULT_PSC_CODES
) -> DataFrame:
    """Return the legacy actions whose product or service code is in ``codes``."""
    return prepare.filter_psc_list(
        read_table(spark, data_dir, LEGACY_ACTIONS), codes, LEGACY_PSC
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the legacy actions and the count of missing or invalid dates."""
    actions = read_table(spark, data_dir, LEGACY_ACTIONS)
    return profiling.date_range(legacy.to_current_layout(actions))


def distinct_psc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product and service codes in the legacy actions."""
    return profiling.distinct_psc(
        read_table(spark, data_dir, LEGACY_ACTIONS), LEGACY_PSC
    )


def fiscal_year_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Partition the legacy actions by fiscal year and return each partition's actual date range.

    Writes ``legacy_slices`` and registers each partition by year, e.g. as ``fy2012``.
    """
    actions = legacy.signed_in(read_table(spark, data_dir, LEGACY_ACTIONS), period)
    dated_actions = prepare.with_fiscal_year(
        actions.withColumn(DATE_SIGNED, parse_dates(LEGACY_DATE_SIGNED))
    )
    partitioned_actions = write_table(
        dated_actions, output_dir, "legacy_slices", by_year=True
    )
    for year in period.fiscal_years:
        register_table(
            partitioned_actions.filter(F.col(FISCAL_YEAR) == year), f"fy{year}"
        )
    return profiling.fiscal_year_ranges(partitioned_actions, period)


def unify_layouts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union legacy and current actions into ``unified_actions``, partitioned by fiscal year."""
    unified_actions = legacy.unify_layouts(
        read_table(spark, data_dir, REPORTED_ACTIONS),
        read_table(spark, data_dir, LEGACY_ACTIONS),
    )
    return write_table(unified_actions, output_dir, "unified_actions", by_year=True)


def build_award_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the legacy actions into the ``awards`` table, deduplicating re-exported records.

    Records without an award ID are written to ``quarantined_records``.
    """
    records = read_table(spark, data_dir, LEGACY_ACTIONS)
    write_table(records.filter(missing(AWARD_ID)), output_dir, "quarantined_records")
    return write_table(awards.build_awards(records), output_dir, "awards")
