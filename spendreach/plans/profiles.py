"""Profiling jobs for the stored actions: category totals, data quality, sizes and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendreach.functions.dates import (
    ARCHIVE_PERIOD,
    TESTING_PERIOD,
    TRAINING_PERIOD,
    Period,
)
from spendreach.operators import profiling, sketches
from spendreach.operators.prepare import with_fiscal_year
from spendreach.plans.inputs import (
    build_footprints_by_parent_id,
    load_inventory_vehicles,
    load_legacy_actions,
)
from spendreach.schema import ACTIONS, REPORTED_ACTIONS, FISCAL_YEAR, DATE_SIGNED
from spendreach.sources.tables import Extract, read_table


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum obligations by top-level spend category and fiscal year."""
    dated_actions = read_table(spark, data_dir, ACTIONS).dropna(subset=DATE_SIGNED)
    return profiling.category_totals(with_fiscal_year(dated_actions), FISCAL_YEAR)


def extract_quality_profile(
    spark: SparkSession, data_dir: str, *, expected: Period = ARCHIVE_PERIOD
) -> DataFrame:
    """Validate the extract and report the row count and obligations affected by each defect type."""
    return profiling.quality_profile(
        read_table(spark, data_dir, REPORTED_ACTIONS), expected
    )


def reporting_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    waits: Sequence[int] = (7, 30, 90, 180, 365),
) -> DataFrame:
    """Measure the lag from signing to reporting, to show when each fiscal year's totals stabilize."""
    return profiling.reporting_lag(
        Extract(spark, data_dir, REPORTED_ACTIONS).signed_in(period), waits
    )


def heavy_pairs(spark: SparkSession, data_dir: str, *, one_in: int = 200) -> DataFrame:
    """Find heavy-hitter PSC/NAICS pairs, which inflate the market of any vehicle that covers them."""
    return sketches.heavy_pairs(read_table(spark, data_dir, ACTIONS), one_in)


def approx_footprint_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct PSC/NAICS pairs and contract IDs per vehicle and year."""
    return sketches.approx_footprint_sizes(read_table(spark, data_dir, ACTIONS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of action amounts per category and fiscal year."""
    return sketches.approx_amount_quantiles(read_table(spark, data_dir, ACTIONS))


def approx_addressable_suppliers(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Estimate distinct supplier and small business counts in each vehicle's addressable market.

    Reads the legacy actions because only the legacy schema identifies the supplier.
    """
    vehicles = load_inventory_vehicles(spark, data_dir)
    footprints = build_footprints_by_parent_id(
        load_legacy_actions(spark, data_dir, training), vehicles
    )
    return sketches.approx_addressable_suppliers(
        footprints, load_legacy_actions(spark, data_dir, testing)
    )
