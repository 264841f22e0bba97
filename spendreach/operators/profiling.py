"""Data profiling for an extract: vehicles, categories, codes, dates and data quality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import ARCHIVE_PERIOD, Period, fiscal_year, month_start
from spendreach.functions.money import safe_divide, sum_counts, total
from spendreach.functions.suppliers import NO, OTHER, SMALL, YES
from spendreach.functions.text import blank_to_null, missing, is_present
from spendreach.operators.prepare import recode_size
from spendreach.schema import (
    ACTION_ID,
    AGENCY,
    AMOUNT,
    CATEGORY,
    CONTRACT,
    EIGHT_A,
    FISCAL_YEAR,
    LABEL,
    NAICS,
    PSC,
    REPORTED_AT,
    DATE_SIGNED,
    SIZE,
    VETERAN,
    WOMEN,
)


def list_contracts(
    actions: DataFrame, label: str = LABEL, agency: str | None = None
) -> DataFrame:
    """Return the distinct vehicle labels, optionally filtered to one managing agency."""
    if agency:
        actions = actions.filter(F.col(AGENCY) == agency)
    return (
        actions.filter(is_present(label))
        .select(F.col(label).alias(CONTRACT))
        .distinct()
    )


def contract_totals(actions: DataFrame, **periods: Period) -> DataFrame:
    """Sum ``obligations`` per vehicle, plus ``<name>_obligations`` for each named period."""
    period_totals = [
        total(AMOUNT, period.contains()).alias(f"{name}_obligations")
        for name, period in periods.items()
    ]
    by_vehicle = actions.filter(is_present(LABEL)).groupBy(F.col(LABEL).alias(CONTRACT))
    return by_vehicle.agg(total().alias("obligations"), *period_totals)


def category_totals(actions: DataFrame, *group_cols: str) -> DataFrame:
    """Sum obligations per top-level category as ``cat_total``, excluding uncategorised actions."""
    by_category = actions.filter(is_present(CATEGORY)).groupBy(*group_cols, CATEGORY)
    return by_category.agg(total().alias("cat_total"))


def distinct_psc(actions: DataFrame, column: str = PSC) -> DataFrame:
    """Return the distinct product and service codes, with one null row if any is missing."""
    return actions.select(blank_to_null(column).alias(column)).distinct()


def date_range(actions: DataFrame) -> DataFrame:
    """Return the earliest and latest signing dates, and the dated and undated row counts."""
    return actions.agg(
        F.min(DATE_SIGNED).alias("first_date"),
        F.max(DATE_SIGNED).alias("last_date"),
        F.count(DATE_SIGNED).alias("dated_rows"),
        (F.count("*") - F.count(DATE_SIGNED)).alias("undated_rows"),
    )


def fiscal_year_ranges(
    actions: DataFrame, period: Period = ARCHIVE_PERIOD
) -> DataFrame:
    """Return the row count and date range per fiscal year of the period, including empty years."""
    years = period.fiscal_years
    calendar = actions.sparkSession.range(years.start, years.stop, numPartitions=1)
    return (
        actions.filter(period.contains())
        .select(fiscal_year().alias(FISCAL_YEAR), DATE_SIGNED)
        .unionByName(
            calendar.select(F.col("id").cast("int").alias(FISCAL_YEAR)),
            allowMissingColumns=True,
        )
        .groupBy(FISCAL_YEAR)
        .agg(
            F.count(DATE_SIGNED).alias("row_count"),
            F.min(DATE_SIGNED).alias("first_date"),
            F.max(DATE_SIGNED).alias("last_date"),
        )
    )


def monthly_small_business(actions: DataFrame) -> DataFrame:
    """Sum small-business and other spend per signing month and category (batch or streaming)."""
    is_small = F.col(SIZE) == YES
    is_other = F.col(SIZE) == NO
    return (
        recode_size(actions.filter(F.col(DATE_SIGNED).isNotNull()))
        .groupBy(
            month_start().alias("signing_month"),
            blank_to_null(CATEGORY).alias(CATEGORY),
        )
        .agg(
            F.count("*").alias("row_count"),
            total(AMOUNT, is_small).alias("small_value"),
            F.count_if(is_small).alias("small_count"),
            total(AMOUNT, is_other).alias("other_value"),
            F.count_if(is_other).alias("other_count"),
        )
    )


def reporting_lag(actions: DataFrame, lag_thresholds: Sequence[int]) -> DataFrame:
    """Summarise, per fiscal year, the actions reported within each threshold (days since signing)."""
    lag = F.datediff(F.col(REPORTED_AT).cast("date"), DATE_SIGNED)
    lag_thresholds = sorted(set(lag_thresholds))
    lag_bucket = F.coalesce(*(F.when(lag <= days, days) for days in lag_thresholds))

    def summarise_within(days: int) -> Column:
        is_reported = F.col("wait") <= days
        return F.struct(
            F.lit(days).alias("within_days"),
            sum_counts("actions", is_reported).alias("row_count"),
            total("dollars", is_reported).alias("obligations"),
            safe_divide(
                sum_counts("actions", is_reported), sum_counts("actions")
            ).alias("row_share"),
        )

    return (
        actions.filter(F.col(DATE_SIGNED).isNotNull())
        .groupBy(fiscal_year().alias(FISCAL_YEAR), lag_bucket.alias("wait"))
        .agg(F.count("*").alias("actions"), total().alias("dollars"))
        .groupBy(FISCAL_YEAR)
        .agg(F.array(*map(summarise_within, lag_thresholds)).alias("progress"))
        .select(FISCAL_YEAR, F.inline("progress"))
    )


def _defect_conditions(expected_period: Period) -> dict[str, Column]:
    flags = [WOMEN, VETERAN, EIGHT_A]
    return {
        "missing_date": F.col(DATE_SIGNED).isNull(),
        "date_out_of_range": ~expected_period.contains(),
        "missing_code": missing(PSC) | missing(NAICS),
        "missing_category": missing(CATEGORY),
        "missing_amount": F.col(AMOUNT).isNull(),
        "missing_size": missing(SIZE),
        "odd_size": ~F.col(SIZE).isin("", SMALL, OTHER),
        "missing_flag": reduce(or_, map(missing, flags)),
        "odd_flag": reduce(or_, (~F.col(flag).isin("", YES, NO) for flag in flags)),
    }


def quality_profile(
    actions: DataFrame, expected_period: Period = ARCHIVE_PERIOD
) -> DataFrame:
    """Return the row count, obligations and row share per defect type, including zero counts.

    The duplicate ID check is the only row-level shuffle, and it needs only the ID and amount.
    """
    checks = _defect_conditions(expected_period)
    measures = [F.count("*").alias("actions"), total().alias("dollars")]
    by_defects = actions.groupBy(
        *(check.alias(name) for name, check in checks.items())
    ).agg(*measures)
    duplicates = actions.groupBy(ACTION_ID).agg(*measures).filter(F.col("actions") > 1)
    defect_groups = by_defects.withColumn("repeated_id", F.lit(False)).unionByName(
        duplicates.withColumn("repeated_id", F.lit(True)), allowMissingColumns=True
    )
    defect_metrics = [
        F.struct(
            F.lit(defect).alias("defect"),
            sum_counts("actions", F.col(defect)).alias("row_count"),
            total("dollars", F.col(defect)).alias("obligations"),
        )
        for defect in [*checks, "repeated_id"]
    ]
    return (
        defect_groups.agg(
            F.array(*defect_metrics).alias("findings"),
            sum_counts("actions", ~F.col("repeated_id")).alias("all_rows"),
        )
        .select(F.inline("findings"), "all_rows")
        .withColumn("row_share", safe_divide("row_count", "all_rows"))
        .drop("all_rows")
    )
