"""Jobs for vehicle growth opportunities, overlap analysis and portfolio selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.functions.dates import TESTING_PERIOD, TRAINING_PERIOD, Period
from spendreach.functions.text import blank_to_null
from spendreach.operators import compliance, graphs, opportunities, overlap, portfolio
from spendreach.plans.inputs import (
    BEST_IN_CLASS,
    load_footprints_and_market,
    load_training_footprints,
    build_footprints_by_parent_id,
    load_inventory_vehicles,
    load_legacy_actions,
)
from spendreach.schema import (
    AMOUNT,
    CONTRACT,
    FUNDING_AGENCY,
    INVENTORY,
    LEGACY_AMOUNT,
    LEGACY_PSC,
    NAICS,
    PSC,
    ROW_INDEX,
    DATE_SIGNED,
    SUPPLIER,
)
from spendreach.sources.tables import Extract, read_table


def capture_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Split each vehicle's addressable spend into captured, other-vehicle and open-market spend."""
    actions = Extract(spark, data_dir).signed_in(training, testing)
    return opportunities.capture_rates(actions, training, testing)


def top_opportunities(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    places: int = 10,
) -> DataFrame:
    """Return each vehicle's top PSC/NAICS pairs, ranked by addressable open-market spend."""
    footprints, market = load_footprints_and_market(spark, data_dir, training, testing)
    return opportunities.top_opportunities(footprints, market, places)


def uncovered_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Return spend on pairs that no best-in-class vehicle covered in the training period."""
    extract = Extract(spark, data_dir)
    return opportunities.uncovered_pairs(
        extract.signed_in(training), extract.signed_in(testing)
    )


def agency_addressable_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Compute addressable and actual spend per vehicle and funding agency.

    Reads legacy actions because only the legacy schema includes the funding agency.
    """
    vehicles = load_inventory_vehicles(spark, data_dir)
    footprints = build_footprints_by_parent_id(
        load_legacy_actions(spark, data_dir, training), vehicles
    )
    market = load_legacy_actions(spark, data_dir, testing)
    return opportunities.agency_addressable_spend(footprints, market, vehicles)


def vehicle_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Measure overlap between vehicles by shared pairs and shared addressable spend."""
    return overlap.vehicle_overlap(
        *load_footprints_and_market(spark, data_dir, training, testing)
    )


def vehicle_families(
    spark: SparkSession, data_dir: str, *, training: Period = TRAINING_PERIOD
) -> DataFrame:
    """Cluster vehicles with similar footprints into families, as candidates for consolidation."""
    return graphs.vehicle_families(load_training_footprints(spark, data_dir, training))


def tier_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Compute addressable spend per tier without double-counting overlapping footprints."""
    extract = Extract(spark, data_dir)
    inventory = read_table(spark, data_dir, INVENTORY)
    training_actions = extract.signed_in(training)
    market = extract.signed_in(testing)
    return portfolio.tier_coverage(training_actions, market, inventory)


def greedy_vehicle_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    size: int = 10,
) -> DataFrame:
    """Select vehicles greedily by their marginal gain in addressable spend."""
    footprints, market = load_footprints_and_market(spark, data_dir, training, testing)
    return portfolio.greedy_vehicle_portfolio(footprints, market, size)


def spend_under_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by funding agency, fiscal year and tier, including spend with no tier."""
    inventory = read_table(spark, data_dir, INVENTORY)
    return compliance.spend_under_management(
        load_legacy_actions(spark, data_dir), inventory
    )


def off_vehicle_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    tier: str = BEST_IN_CLASS,
    within_days: int = 365,
) -> DataFrame:
    """Find off-vehicle purchases whose supplier recently sold the same pair through a vehicle."""
    actions = load_legacy_actions(spark, data_dir)
    inventory = read_table(spark, data_dir, INVENTORY)
    return compliance.off_vehicle_purchases(
        actions, inventory, tier, within_days
    ).select(
        ROW_INDEX,
        DATE_SIGNED,
        blank_to_null(FUNDING_AGENCY).alias(FUNDING_AGENCY),
        SUPPLIER,
        F.col(PSC).alias(LEGACY_PSC),
        NAICS,
        F.col(AMOUNT).alias(LEGACY_AMOUNT),
        CONTRACT,
        "last_sale_date",
    )
