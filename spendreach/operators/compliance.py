"""Measure agency spend through listed vehicles and detect avoidable off-vehicle purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spendreach.functions.dates import fiscal_year
from spendreach.functions.keys import has_pair
from spendreach.functions.money import safe_divide, total
from spendreach.functions.text import blank_to_null, is_present
from spendreach.operators.joins import lookup_join
from spendreach.schema import (
    CONTRACT,
    CONTRACT_ID,
    FISCAL_YEAR,
    FUNDING_AGENCY,
    LABEL,
    PAIR,
    PARENT_ID,
    DATE_SIGNED,
    SUPPLIER,
    TIER,
)

# Inventory tiers in priority order, and the label for spend that has no tier.
TIERS = ["BIC", "TIER 2", "TIER 1", "TIER 0"]
NO_TIER = "NONE"


def spend_under_management(actions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each tier's action count, spend and ``share`` per fiscal year and funding agency.

    Each action is counted once, under the highest inventory tier for its parent id.
    """
    tier_rank = F.array_position(F.lit(TIERS), F.col(TIER))
    best_tiers = _group_inventory_by_parent_id(inventory.filter(tier_rank > 0)).agg(
        F.min_by(TIER, tier_rank).alias(TIER)
    )
    window = Window.partitionBy(FISCAL_YEAR, FUNDING_AGENCY)
    return (
        lookup_join(actions, best_tiers, PARENT_ID, "left")
        .groupBy(
            fiscal_year().alias(FISCAL_YEAR),
            blank_to_null(FUNDING_AGENCY).alias(FUNDING_AGENCY),
            F.coalesce(TIER, F.lit(NO_TIER)).alias(TIER),
        )
        .agg(F.count("*").alias("row_count"), total().alias("obligations"))
        .withColumn(
            "share", safe_divide("obligations", F.sum("obligations").over(window))
        )
    )


def off_vehicle_purchases(
    actions: DataFrame, inventory: DataFrame, tier: str, lookback_days: int
) -> DataFrame:
    """Find actions with no listed parent id whose supplier recently sold the pair through ``tier``.

    Adds ``last_sale_date``, which may equal the action's own date, and the alphabetically first
    ``contract`` with such a sale on that date. The lookback window runs over one row per supplier,
    pair and day, so skew from high-volume suppliers is bounded by the number of days.
    """
    tier_label = F.when((F.col(TIER) == tier) & is_present(LABEL), F.col(LABEL))
    parents = _group_inventory_by_parent_id(inventory).agg(
        F.min(tier_label).alias("seller"), F.lit(True).alias("listed")
    )
    valid_actions = actions.filter(
        F.col(DATE_SIGNED).isNotNull() & is_present(SUPPLIER) & has_pair()
    )
    enriched = lookup_join(valid_actions, parents, PARENT_ID, "left")
    is_off_vehicle = F.col("listed").isNull()

    sale = F.struct(
        F.col("seller").alias(CONTRACT), F.col(DATE_SIGNED).alias("last_sale_date")
    )
    window = Window.partitionBy(SUPPLIER, *PAIR).orderBy(DATE_SIGNED)
    join_key = F.to_json(F.array(SUPPLIER, *PAIR, F.col(DATE_SIGNED).cast("string")))
    recent_sales = (
        enriched.filter(is_off_vehicle | is_present("seller"))
        .groupBy(SUPPLIER, *PAIR, DATE_SIGNED)
        .agg(
            F.min("seller").alias("seller"),
            F.bool_or(is_off_vehicle).alias("has_purchase"),
        )
        .withColumn(
            "sale",
            F.last(F.when(is_present("seller"), sale), ignorenulls=True).over(window),
        )
        .filter(
            F.col("has_purchase")
            & (F.datediff(DATE_SIGNED, "sale.last_sale_date") <= lookback_days)
        )
        .select(join_key.alias("occasion"), "sale.*")
    )
    purchases = enriched.filter(is_off_vehicle).select(
        *actions.columns, join_key.alias("occasion")
    )
    return lookup_join(purchases, recent_sales, "occasion").drop("occasion")


def _group_inventory_by_parent_id(inventory: DataFrame) -> GroupedData:
    return inventory.filter(is_present(CONTRACT_ID)).groupBy(
        F.col(CONTRACT_ID).alias(PARENT_ID)
    )
