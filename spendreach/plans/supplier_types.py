"""Spend analysis jobs for small, women-owned, veteran-owned and 8(a) suppliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendreach.functions.dates import ARCHIVE_PERIOD, TESTING_PERIOD, Period
from spendreach.functions.suppliers import SET_ASIDES, SetAside
from spendreach.operators import competition, set_asides
from spendreach.operators.inventory import attribute_vehicles
from spendreach.operators.prepare import filter_contract
from spendreach.plans.inputs import load_inventory_vehicles, load_legacy_actions
from spendreach.schema import ACTIONS, BIC_LABEL, VEHICLE_OBLIGATIONS, Table
from spendreach.sources.tables import read_table, write_table


def build_obligation_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``obligation_summary``: best-in-class obligations by year, pair and supplier type."""
    summary = set_asides.obligation_summary(read_table(spark, data_dir, ACTIONS))
    return write_table(summary, output_dir, "obligation_summary", by_year=True)


def set_aside_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    contracts: Sequence[str] | None = None,
    setting: SetAside | None = None,
    table: str = VEHICLE_OBLIGATIONS.name,
) -> DataFrame:
    """Sum obligations by vehicle and pair for one set-aside combination, or all 16 by default.

    ``table`` holds the obligations reported by vehicle offices; ``obligation_summary`` also works.
    """
    obligations = read_table(spark, data_dir, Table(table, VEHICLE_OBLIGATIONS.schema))
    settings = [setting] if setting else SET_ASIDES
    return set_asides.set_aside_breakdown(
        filter_contract(obligations, contracts, BIC_LABEL), settings
    )


def set_aside_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend by supplier type at the product code, category and fiscal year levels."""
    return set_asides.set_aside_rollup(read_table(spark, data_dir, ACTIONS))


def small_business_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ARCHIVE_PERIOD,
    goal_percent: int = 23,
) -> DataFrame:
    """Compute the small-business share and goal shortfall per funding agency and fiscal year.

    Reads legacy actions because only the legacy schema includes the funding agency.
    """
    actions = load_legacy_actions(spark, data_dir, period)
    return competition.small_business_scorecard(actions, goal_percent)


def set_aside_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    least_suppliers: int = 2,
) -> DataFrame:
    """Find pairs that have enough small suppliers for a set-aside but mostly non-small spend.

    Reads legacy actions because only the legacy schema includes the supplier.
    """
    market = load_legacy_actions(spark, data_dir, period)
    return competition.set_aside_candidates(market, least_suppliers)


def supplier_concentration(
    spark: SparkSession, data_dir: str, *, period: Period = TESTING_PERIOD
) -> DataFrame:
    """Compute the supplier concentration of each vehicle's spend from legacy actions."""
    market = load_legacy_actions(spark, data_dir, period)
    attributed_actions = attribute_vehicles(
        market, load_inventory_vehicles(spark, data_dir)
    )
    return competition.supplier_concentration(attributed_actions)
