"""Input loaders shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendreach.functions.dates import Period
from spendreach.operators import legacy
from spendreach.operators.footprints import build_contract_footprints
from spendreach.operators.inventory import attribute_vehicles, select_vehicles
from spendreach.operators.prepare import filter_contract
from spendreach.schema import CONTRACT, INVENTORY, LABEL, LEGACY_ACTIONS
from spendreach.sources.tables import Extract, read_table

# Default report scope: a single vehicle, or one agency's best-in-class tier.
DEFAULT_VEHICLE = "OASIS"
DEFAULT_AGENCY = "GSA"
BEST_IN_CLASS = "BIC"


def load_training_footprints(
    spark: SparkSession,
    data_dir: str,
    training: Period,
    contracts: Sequence[str] | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Return the training-period footprints of the given vehicles (all vehicles by default)."""
    return _build_footprints(
        Extract(spark, data_dir).signed_in(training), contracts, label
    )


def load_footprints_and_market(
    spark: SparkSession,
    data_dir: str,
    training: Period,
    testing: Period,
    contracts: Sequence[str] | None = None,
    label: str = LABEL,
    actions_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the training-period footprints and all testing-period actions."""
    extract = Extract(spark, data_dir, path=actions_path)
    return _build_footprints(
        extract.signed_in(training), contracts, label
    ), extract.signed_in(testing)


def _build_footprints(
    actions: DataFrame, contracts: Sequence[str] | None, label: str
) -> DataFrame:
    return build_contract_footprints(filter_contract(actions, contracts, label), label)


def load_inventory_vehicles(
    spark: SparkSession,
    data_dir: str,
    agency: str | None = None,
    tier: str | None = None,
) -> DataFrame:
    """Return inventory vehicles and their contract IDs, optionally filtered by agency and tier."""
    return select_vehicles(read_table(spark, data_dir, INVENTORY), agency, tier)


def build_footprints_by_parent_id(actions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build footprints by joining on parent contract ID, as legacy actions have no vehicle label."""
    return build_contract_footprints(attribute_vehicles(actions, vehicles), CONTRACT)


def load_legacy_actions(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the legacy actions with current column names, optionally filtered to ``period``."""
    actions = read_table(spark, data_dir, LEGACY_ACTIONS)
    return legacy.to_current_layout(
        legacy.signed_in(actions, period) if period else actions
    )
