"""Jobs that list contract vehicles and attribute actions to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.functions.dates import TESTING_PERIOD, TRAINING_PERIOD, Period
from spendreach.operators import graphs, inventory, prepare, profiling
from spendreach.plans.inputs import (
    BEST_IN_CLASS,
    DEFAULT_AGENCY,
    DEFAULT_VEHICLE,
    load_inventory_vehicles,
    load_legacy_actions,
)
from spendreach.schema import (
    ACTION_ID,
    ACTION_RECORDS,
    ACTIONS,
    AMOUNT,
    BIC_LABEL,
    CONTRACT,
    LABEL,
    PAIR,
    PARENT_ID,
    DATE_SIGNED,
)
from spendreach.sources.tables import Extract, read_table


def list_contracts(
    spark: SparkSession, data_dir: str, *, agency: str | None = DEFAULT_AGENCY
) -> DataFrame:
    """List the best-in-class vehicles and the vehicles managed by ``agency``."""
    actions = read_table(spark, data_dir, ACTIONS)
    bic_contracts = profiling.list_contracts(actions, BIC_LABEL).select(
        F.lit("bic"), CONTRACT
    )
    agency_contracts = profiling.list_contracts(actions, LABEL, agency).select(
        F.lit("agency"), CONTRACT
    )
    return bic_contracts.union(agency_contracts).toDF("listing", CONTRACT)


def select_vehicles(
    spark: SparkSession,
    data_dir: str,
    *,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
) -> DataFrame:
    """Return inventory vehicles and their contract IDs, filtered by agency and tier."""
    return load_inventory_vehicles(spark, data_dir, agency, tier)


def filter_contract(
    spark: SparkSession, data_dir: str, *, contracts: Sequence[str] = (DEFAULT_VEHICLE,)
) -> DataFrame:
    """Filter actions by vehicle label and select the analysis columns."""
    actions = prepare.filter_contract(
        read_table(spark, data_dir, ACTION_RECORDS), contracts
    )
    return prepare.project_columns(actions, ACTION_ID)


def attribute_vehicles(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
) -> DataFrame:
    """Attribute a period's actions to vehicles by joining to the inventory on parent ID."""
    market = Extract(spark, data_dir, ACTION_RECORDS).signed_in(period)
    attributed_actions = inventory.attribute_vehicles(
        market, load_inventory_vehicles(spark, data_dir, agency, tier)
    )
    return attributed_actions.select(
        CONTRACT, ACTION_ID, DATE_SIGNED, PARENT_ID, *PAIR, AMOUNT
    )


def contract_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Sum each vehicle's obligations, overall and for the training and testing periods."""
    actions = read_table(spark, data_dir, ACTIONS)
    return profiling.contract_totals(actions, training=training, testing=testing)


def vehicle_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle attribution by contract label, best-in-class label and inventory lookup."""
    actions = read_table(spark, data_dir, ACTIONS)
    return inventory.vehicle_label_agreement(
        actions, load_inventory_vehicles(spark, data_dir)
    )


def unlisted_contract_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract IDs used under a vehicle's label but missing from its inventory entries.

    Their obligations are omitted from that vehicle in all reports using inventory attribution.
    """
    actions = read_table(spark, data_dir, ACTIONS)
    return inventory.unlisted_contract_ids(
        actions, load_inventory_vehicles(spark, data_dir)
    )


def indirect_vehicle_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute legacy actions to vehicles transitively through intermediate awards."""
    actions = load_legacy_actions(spark, data_dir)
    return graphs.indirect_vehicle_spend(
        actions, load_inventory_vehicles(spark, data_dir)
    )
