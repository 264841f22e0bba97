"""Year-over-year addressable spend, computed for all years in a single pass over the actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendreach.functions.dates import Period, fiscal_year
from spendreach.functions.keys import has_pair
from spendreach.functions.money import null_to_zero, total
from spendreach.functions.text import blank_to_null
from spendreach.operators.addressability import ADDRESSABLE, PAIR_COUNT
from spendreach.operators.footprints import aggregate_by_pair_and_vehicle, sum_over_pair
from spendreach.schema import AMOUNT, CONTRACT, FISCAL_YEAR, LABEL, PAIR, DATE_SIGNED


def _next_year_total(amount: str, *group_cols: str) -> Column:
    return F.sum(amount).over(
        Window.partitionBy(*group_cols).orderBy("sold_in").rangeBetween(1, 1)
    )


def addressable_by_year(actions: DataFrame) -> DataFrame:
    """Compute yearly addressable spend from prior-year footprints, alongside actual obligations.

    ``own_obligations`` is the vehicle's total in ``fiscal_year``, and ``foreseen_obligations`` is
    the portion on pairs that the vehicle also sold in the prior year.
    The windows run over pre-aggregated rows: at most one per pair, vehicle and year.
    """
    return (
        actions.filter(F.col(DATE_SIGNED).isNotNull())
        .groupBy(
            fiscal_year().alias("sold_in"), blank_to_null(LABEL).alias(CONTRACT), *PAIR
        )
        .agg(total().alias("dollars"))
        .withColumn("market", _next_year_total("dollars", *PAIR))
        .filter(F.col(CONTRACT).isNotNull())
        .withColumn("foreseen", _next_year_total("dollars", *PAIR, CONTRACT))
        .groupBy(CONTRACT, "sold_in")
        .agg(
            F.count_if(has_pair()).alias(PAIR_COUNT),
            total("market", has_pair()).alias(ADDRESSABLE),
            total("foreseen", has_pair()).alias("foreseen_obligations"),
            total("dollars").alias("dollars"),
        )
        .select(
            CONTRACT,
            (F.col("sold_in") + 1).alias(FISCAL_YEAR),
            PAIR_COUNT,
            ADDRESSABLE,
            null_to_zero(_next_year_total("dollars", CONTRACT)).alias(
                "own_obligations"
            ),
            "foreseen_obligations",
        )
        .filter(F.col(PAIR_COUNT) > 0)
    )


def addressable_bridge(actions: DataFrame, year: int) -> DataFrame:
    """Break down the change in each vehicle's addressable spend from ``year - 1`` to ``year``.

    The new total equals the previous total, minus spend on dropped pairs, plus market growth on
    retained pairs, plus spend on gained pairs.
    """
    two_years_prior, prior_year, current_year = (
        Period.fiscal(year - offset).contains() for offset in (2, 1, 0)
    )
    pair_totals = aggregate_by_pair_and_vehicle(
        actions,
        was_in=F.bool_or(two_years_prior),
        is_in=F.bool_or(prior_year),
        before=total(AMOUNT, prior_year),
        now=total(AMOUNT, current_year),
    )
    in_old_footprint = F.col("was_in")
    in_new_footprint = F.col("is_in")
    return (
        pair_totals.withColumns(
            {"before": sum_over_pair("before"), "now": sum_over_pair("now")}
        )
        .filter(F.col(CONTRACT).isNotNull() & (in_old_footprint | in_new_footprint))
        .groupBy(CONTRACT)
        .agg(
            total("before", in_old_footprint).alias("previous_obligations"),
            total("before", in_old_footprint & ~in_new_footprint).alias(
                "dropped_obligations"
            ),
            total(
                F.col("now") - F.col("before"), in_old_footprint & in_new_footprint
            ).alias("market_growth"),
            total("now", in_new_footprint & ~in_old_footprint).alias(
                "gained_obligations"
            ),
            total("now", in_new_footprint).alias(ADDRESSABLE),
        )
    )
