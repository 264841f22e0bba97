"""Attribute actions to vehicles using the contract id inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendreach.functions.money import sum_counts, total
from spendreach.functions.text import is_present
from spendreach.operators.joins import lookup_join
from spendreach.schema import (
    AGENCY,
    BIC_LABEL,
    CONTRACT,
    CONTRACT_ID,
    LABEL,
    PARENT_ID,
    TIER,
)
from spendreach.sources.scratch import materialize

COUNTED = "counted"


def select_vehicles(
    inventory: DataFrame,
    agency: str | None = None,
    tier: str | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Return distinct (vehicle, contract id) rows, optionally filtered by agency and tier."""
    for column, value in ((AGENCY, agency), (TIER, tier)):
        if value:
            inventory = inventory.filter(F.col(column) == value)
    valid_rows = inventory.filter(is_present(label) & is_present(CONTRACT_ID))
    return valid_rows.select(F.col(label).alias(CONTRACT), CONTRACT_ID).distinct()


def attribute_vehicles(actions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join on parent id, returning one row per action and matching vehicle (``contract``)."""
    owners = vehicles.withColumnRenamed(CONTRACT_ID, PARENT_ID)
    return lookup_join(actions.filter(is_present(PARENT_ID)), owners, PARENT_ID)


def with_owners(actions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Like :func:`attribute_vehicles`, but keep unmatched actions with a null ``contract``.

    ``counted`` is true on exactly one row per action, so a single pass can compute both vehicle
    and market totals without double counting when vehicles share an id.
    """
    is_first = F.col(CONTRACT) == F.min(CONTRACT).over(Window.partitionBy(CONTRACT_ID))
    owners = vehicles.select(
        F.col(CONTRACT_ID).alias(PARENT_ID), CONTRACT, is_first.alias(COUNTED)
    )
    return lookup_join(actions, owners, PARENT_ID, "left").fillna({COUNTED: True})


def vehicle_label_agreement(actions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate action counts and obligations per vehicle by label and inventory match flags."""
    attribution_columns = [LABEL, BIC_LABEL, PARENT_ID]
    groups = materialize(
        actions.groupBy(*attribution_columns).agg(
            F.count("*").alias("row_count"), total().alias("obligations")
        )
    )
    label_matches = groups.withColumn(CONTRACT, F.explode(F.array(LABEL, BIC_LABEL)))
    inventory_matches = attribute_vehicles(groups, vehicles).withColumn(
        "listed", F.lit(True)
    )
    return (
        label_matches.filter(is_present(CONTRACT))
        .unionByName(inventory_matches, allowMissingColumns=True)
        .groupBy(CONTRACT, *groups.columns)
        .agg((F.count("listed") > 0).alias("by_inventory"))
        .groupBy(
            CONTRACT,
            F.col(CONTRACT).eqNullSafe(F.col(LABEL)).alias("by_name"),
            F.col(CONTRACT).eqNullSafe(F.col(BIC_LABEL)).alias("by_bic"),
            "by_inventory",
        )
        .agg(
            sum_counts("row_count").alias("row_count"),
            total("obligations").alias("obligations"),
        )
    )


def unlisted_contract_ids(actions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Find parent ids used under a vehicle's label but missing from that vehicle's inventory.

    ``listed_elsewhere`` is true if the id belongs to another vehicle, false if it belongs to none.
    """
    used_ids = (
        actions.filter(is_present(LABEL) & is_present(PARENT_ID))
        .groupBy(LABEL, PARENT_ID)
        .agg(F.count("*").alias("row_count"), total().alias("obligations"))
    )
    return (
        used_ids.join(
            vehicles.withColumnRenamed(CONTRACT_ID, PARENT_ID), PARENT_ID, "left"
        )
        .groupBy(*used_ids.columns)
        .agg(F.bool_and(F.col(CONTRACT) != F.col(LABEL)).alias("only_others"))
        .filter(~F.col("only_others").eqNullSafe(False))
        .select(
            *used_ids.columns,
            F.col("only_others").isNotNull().alias("listed_elsewhere"),
        )
        .withColumnRenamed(LABEL, CONTRACT)
    )
