"""Aggregate legacy actions to the award level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import parse_dates
from spendreach.functions.money import total
from spendreach.functions.text import is_present
from spendreach.operators.prepare import blanks_to_null
from spendreach.schema import (
    AWARD_ID,
    FUNDING_AGENCY,
    LEGACY_AMOUNT,
    LEGACY_COLUMNS,
    LEGACY_PARENT_ID,
    LEGACY_PSC,
    LEGACY_DATE_SIGNED,
    LEGACY_SIZE,
    NAICS,
    ROW_INDEX,
    DATE_SIGNED,
    SUPPLIER,
)

AWARD_ATTRIBUTES = [
    SUPPLIER,
    LEGACY_SIZE,
    FUNDING_AGENCY,
    LEGACY_PARENT_ID,
    LEGACY_PSC,
    NAICS,
]


def build_awards(legacy: DataFrame) -> DataFrame:
    """Return each award's action count, date range, obligations and latest non-null attributes.

    Records that differ only in row index are deduplicated, keeping the lowest index. Actions are
    ordered by signing date, nulls first, and then by row index.
    """
    required_cols = [AWARD_ID, LEGACY_DATE_SIGNED, LEGACY_AMOUNT, *AWARD_ATTRIBUTES]
    # The other columns include long descriptions and are only needed to deduplicate, so hash them.
    other_cols_json = F.to_json(
        F.struct(*(name for name in LEGACY_COLUMNS[1:] if name not in required_cols))
    )
    actions = (
        blanks_to_null(legacy.filter(is_present(AWARD_ID)))
        .groupBy(*required_cols, F.unhex(F.sha2(other_cols_json, 256)))
        .agg(F.min(ROW_INDEX).alias(ROW_INDEX))
        .withColumn(DATE_SIGNED, parse_dates(LEGACY_DATE_SIGNED))
    )

    def get_latest_value(name: str) -> Column:
        return F.max_by(
            name, F.when(is_present(name), F.struct(DATE_SIGNED, ROW_INDEX))
        ).alias(name)

    return actions.groupBy(F.col(AWARD_ID).alias("award_id")).agg(
        F.count("*").alias("action_count"),
        F.min(DATE_SIGNED).alias("first_signed"),
        F.max(DATE_SIGNED).alias("last_signed"),
        total(LEGACY_AMOUNT).alias("net_obligations"),
        total(LEGACY_AMOUNT, F.col(LEGACY_AMOUNT) < 0).alias("deobligations"),
        *map(get_latest_value, AWARD_ATTRIBUTES),
    )
