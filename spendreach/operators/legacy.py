"""Reconstruct legacy contract actions and map them to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import Period, fiscal_year, parse_dates
from spendreach.functions.text import NOT_AVAILABLE, blank_to_null
from spendreach.operators.prepare import blanks_to_null
from spendreach.schema import (
    ACTION_ID,
    AMOUNT,
    AWARD_ID,
    FISCAL_YEAR,
    LEGACY_ACTIONS,
    LEGACY_AMOUNT,
    LEGACY_COLUMNS,
    LEGACY_PARENT_ID,
    LEGACY_PSC,
    LEGACY_DATE_SIGNED,
    LEGACY_SIZE,
    PAIR,
    PARENT_ID,
    PSC,
    ROW_INDEX,
    DATE_SIGNED,
    SIZE,
)
from spendreach.sources.tables import conform_to_schema

LEGACY_COLUMN_MAPPING = {
    LEGACY_PARENT_ID: PARENT_ID,
    LEGACY_PSC: PSC,
    LEGACY_SIZE: SIZE,
    LEGACY_AMOUNT: AMOUNT,
}


def cast_export_columns(records: DataFrame) -> DataFrame:
    """Trim spaces and tabs, convert empty and ``NA`` values to null, and cast to the legacy schema."""
    trim_chars = F.lit(" \t")
    trimmed = {
        name: blank_to_null(F.btrim(name, trim_chars), NOT_AVAILABLE)
        for name in LEGACY_COLUMNS
    }
    return conform_to_schema(records.withColumns(trimmed), LEGACY_ACTIONS.schema)


def assemble_columns(cells: DataFrame) -> DataFrame:
    """Pivot ``(row_index, field_name, cell_text)`` cells into typed records.

    A record is kept if it has an award id cell, even an empty one. This is equivalent to
    left-joining each other column to the award ids, but needs one shuffle and tolerates duplicates.
    """
    field = F.col("field_name")
    text = blank_to_null("cell_text")
    records = cells.groupBy(ROW_INDEX).agg(
        F.bool_or(field == AWARD_ID).alias("has_award"),
        *(
            F.max(F.when(field == name, text)).alias(name)
            for name in LEGACY_COLUMNS[1:]
        ),
    )
    return conform_to_schema(records.filter("has_award"), LEGACY_ACTIONS.schema)


def signed_in(legacy: DataFrame, period: Period) -> DataFrame:
    """Keep legacy actions whose signed date, stored as a string, falls within the period."""
    return legacy.filter(period.contains_text(LEGACY_DATE_SIGNED))


def to_current_layout(legacy: DataFrame) -> DataFrame:
    """Parse the date and rename columns to the current schema so all operators accept the result."""
    return legacy.withColumn(
        DATE_SIGNED, parse_dates(LEGACY_DATE_SIGNED)
    ).withColumnsRenamed(LEGACY_COLUMN_MAPPING)


def unify_layouts(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union current and legacy actions on their common columns, adding lineage columns."""

    def select_common_columns(
        actions: DataFrame, layout: str, id_column: str
    ) -> DataFrame:
        lineage = [F.lit(layout).alias("layout"), F.col(id_column).alias("record_id")]
        year = fiscal_year().alias(FISCAL_YEAR)
        return actions.select(
            *lineage, year, DATE_SIGNED, PARENT_ID, *PAIR, SIZE, AMOUNT
        )

    legacy_rows = select_common_columns(to_current_layout(legacy), "legacy", ROW_INDEX)
    return blanks_to_null(
        select_common_columns(current, "current", ACTION_ID).unionByName(legacy_rows)
    )
