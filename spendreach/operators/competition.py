"""Competition metrics: small-business goals, set-aside candidates and supplier concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import fiscal_year
from spendreach.functions.keys import has_pair
from spendreach.functions.money import null_to_zero, safe_divide, total
from spendreach.functions.suppliers import qualifies
from spendreach.functions.text import blank_to_null, is_present
from spendreach.schema import (
    AMOUNT,
    CONTRACT,
    FISCAL_YEAR,
    FUNDING_AGENCY,
    PAIR,
    SUPPLIER,
)


def small_business_scorecard(actions: DataFrame, goal_percent: int) -> DataFrame:
    """Compare the small-business share of obligations to a goal, per funding agency and fiscal year.

    ``shortfall`` is the additional small-business spend needed to meet the goal, or 0 if it was met.
    """
    total_spend = total()
    small_spend = total(AMOUNT, qualifies("sb"))
    shortfall = F.greatest(
        (total_spend * goal_percent - small_spend * 100) / 100, F.lit(0)
    )
    agency = blank_to_null(FUNDING_AGENCY).alias(FUNDING_AGENCY)
    return actions.groupBy(agency, fiscal_year().alias(FISCAL_YEAR)).agg(
        total_spend.alias("obligations"),
        small_spend.alias("small_obligations"),
        safe_divide(small_spend, total_spend).alias("small_share"),
        null_to_zero(shortfall).alias("shortfall"),
    )


def set_aside_candidates(market: DataFrame, min_suppliers: int) -> DataFrame:
    """Find pairs with at least ``min_suppliers`` small suppliers where most spend goes to others.

    Pre-aggregating by supplier spreads a frequent pair across many tasks, which avoids skew.
    """
    is_small = F.col("is_small")
    return (
        market.filter(has_pair())
        .groupBy(*PAIR, SUPPLIER, qualifies("sb").alias("is_small"))
        .agg(total().alias("dollars"))
        .groupBy(*PAIR)
        .agg(
            F.count_if(is_small & is_present(SUPPLIER)).alias("small_suppliers"),
            total("dollars", is_small).alias("small_obligations"),
            total("dollars", ~is_small).alias("other_obligations"),
        )
        .filter(F.col("small_suppliers") >= min_suppliers)
        .filter(F.col("other_obligations") > F.greatest("small_obligations", F.lit(0)))
    )


def supplier_concentration(vehicle_actions: DataFrame) -> DataFrame:
    """Compute supplier concentration metrics for each vehicle.

    Only suppliers with positive net obligations are included. ``herfindahl`` is the sum of their
    squared shares, ranging from near 0 for many equal suppliers to 1 for a single supplier.
    """
    dollars = F.col("dollars")
    top_supplier = F.min(F.struct((-dollars).alias("behind"), SUPPLIER))
    total_spend = total(dollars)
    return (
        vehicle_actions.filter(is_present(SUPPLIER))
        .groupBy(CONTRACT, SUPPLIER)
        .agg(total().alias("dollars"))
        .filter(dollars > 0)
        .groupBy(CONTRACT)
        .agg(
            F.count("*").alias("suppliers"),
            total_spend.alias("obligations"),
            top_supplier[SUPPLIER].alias("top_supplier"),
            safe_divide(F.max(dollars), total_spend).alias("top_share"),
            safe_divide(F.sum(dollars**2), total_spend**2).alias("herfindahl"),
        )
    )
