"""Compute the combined coverage of vehicle sets, counting each pair once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.keys import has_pair
from spendreach.functions.money import safe_divide, total
from spendreach.functions.text import is_present
from spendreach.operators.addressability import (
    ADDRESSABLE,
    PAIR_COUNT,
    with_market_obligations,
)
from spendreach.operators.footprints import build_contract_footprints, sum_over_pair
from spendreach.operators.inventory import attribute_vehicles, select_vehicles
from spendreach.schema import CONTRACT, PAIR, PSC, TIER
from spendreach.sources import scratch
from spendreach.sources.tables import create_local_dataframe

_PORTFOLIO_SCHEMA = (
    "place int, contract string, new_pairs long,"
    " gain decimal(28,2), covered_obligations decimal(28,2)"
)


def tier_coverage(
    training: DataFrame, market: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each tier's addressable spend, the spend exclusive to it, and its market share."""
    footprints = build_contract_footprints(
        attribute_vehicles(training, select_vehicles(inventory, label=TIER)), CONTRACT
    ).withColumnRenamed(CONTRACT, TIER)
    spend = scratch.materialize(market.groupBy(*PAIR).agg(total().alias("dollars")))
    covered_pairs = footprints.withColumn("tiers", sum_over_pair(F.lit(1))).join(
        spend.filter(has_pair()), PAIR, "left"
    )
    all_tiers = inventory.filter(is_present(TIER)).select(TIER)
    return (
        covered_pairs.unionByName(all_tiers, allowMissingColumns=True)
        .groupBy(TIER)
        .agg(
            F.count(PSC).alias(PAIR_COUNT),
            total("dollars").alias(ADDRESSABLE),
            total("dollars", F.col("tiers") == 1).alias("exclusive_obligations"),
        )
        .withColumn(
            "market_share",
            safe_divide(ADDRESSABLE, spend.agg(total("dollars")).scalar()),
        )
    )


def greedy_vehicle_portfolio(
    footprints: DataFrame, market: DataFrame, max_vehicles: int = 10
) -> DataFrame:
    """Greedily select up to ``max_vehicles`` vehicles by marginal gain in covered spend.

    Stops early when no vehicle has a positive gain. Actions are read once. Each iteration uses the
    materialized footprints and the labels selected so far, so the query plan does not grow.
    """
    result_rows: list[tuple] = []
    selected_labels: list[str] = []
    covered_dollars = Decimal(0)
    with scratch.scope(footprints.sparkSession):
        footprint_spend = scratch.materialize(
            with_market_obligations(footprints, market)
        )
        for rank in range(1, max_vehicles + 1):
            covered_pairs = footprint_spend.filter(
                F.col(CONTRACT).isin(selected_labels)
            ).select(*PAIR)
            best = (
                footprint_spend.join(covered_pairs, PAIR, "left_anti")
                .groupBy(CONTRACT)
                .agg(
                    F.count("*").alias("new_pairs"), total("obligations").alias("gain")
                )
                .orderBy(F.desc("gain"), CONTRACT)
                .first()
            )
            if best is None or best.gain <= 0:
                break
            selected_labels.append(best[CONTRACT])
            covered_dollars += best.gain
            result_rows.append((rank, *best, covered_dollars))
    return create_local_dataframe(
        footprints.sparkSession, result_rows, _PORTFOLIO_SCHEMA
    )
