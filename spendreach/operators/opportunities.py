"""Measure how addressable spend is captured and find gaps in vehicle coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import Period
from spendreach.functions.keys import has_pair
from spendreach.functions.money import safe_divide, total
from spendreach.functions.text import blank_to_null, missing
from spendreach.operators.addressability import ADDRESSABLE, market_by_pair
from spendreach.operators.footprints import aggregate_by_pair_and_vehicle, sum_over_pair
from spendreach.operators.inventory import COUNTED, with_owners
from spendreach.operators.ranking import top_per_group
from spendreach.schema import (
    AMOUNT,
    BIC_LABEL,
    CONTRACT,
    FUNDING_AGENCY,
    LABEL,
    MONEY_TOTAL,
    PAIR,
)
from spendreach.sources.scratch import materialize


def capture_rates(actions: DataFrame, training: Period, testing: Period) -> DataFrame:
    """Split each vehicle's addressable spend into own, other-vehicle and open-market obligations."""
    vehicle_pairs = aggregate_by_pair_and_vehicle(
        actions,
        in_footprint=F.bool_or(training.contains()),
        own=total(AMOUNT, testing.contains()),
    )
    is_open_market = F.col(CONTRACT).isNull()
    own_total = total("own")
    open_total = total("open")
    market_total = total("market")
    return (
        vehicle_pairs.select(
            "*",
            sum_over_pair("own").alias("market"),
            sum_over_pair(F.when(is_open_market, F.col("own"))).alias("open"),
        )
        .filter(F.col("in_footprint") & ~is_open_market)
        .groupBy(CONTRACT)
        .agg(
            own_total.alias("own_obligations"),
            (market_total - own_total - open_total)
            .cast(MONEY_TOTAL)
            .alias("other_obligations"),
            open_total.alias("open_obligations"),
            safe_divide(own_total, market_total).alias("capture_rate"),
        )
    )


def top_opportunities(
    footprints: DataFrame, market: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each vehicle's top footprint pairs, ranked by spend outside any vehicle."""
    open_market = market_by_pair(market.filter(missing(LABEL))).filter(
        F.col("obligations") > 0
    )
    top_pairs = top_per_group(
        footprints.join(open_market, PAIR),
        [CONTRACT],
        [F.desc("obligations"), *PAIR],
        top_n,
    )
    return top_pairs.select(
        CONTRACT,
        "place",
        *PAIR,
        F.col("obligations").alias("open_obligations"),
        F.col("row_count").alias("open_count"),
    )


def uncovered_pairs(
    training: DataFrame, market: DataFrame, label: str = BIC_LABEL
) -> DataFrame:
    """Return market pairs outside every footprint; ``is_new`` flags those absent from training."""
    is_covered = F.bool_or(~missing(label))
    training_pairs = (
        training.filter(has_pair()).groupBy(*PAIR).agg(is_covered.alias("covered"))
    )
    return (
        market_by_pair(market)
        .join(training_pairs, PAIR, "left")
        .filter(~F.col("covered").eqNullSafe(True))
        .select(
            *PAIR, "row_count", "obligations", F.col("covered").isNull().alias("is_new")
        )
    )


def agency_addressable_spend(
    footprints: DataFrame, market: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return each funding agency's spend per footprint and the amount attributed to that vehicle."""
    market = market.withColumn(FUNDING_AGENCY, blank_to_null(FUNDING_AGENCY))
    attributed = materialize(
        market_by_pair(with_owners(market, vehicles), FUNDING_AGENCY, CONTRACT, COUNTED)
    )
    agency_pairs = attributed.filter(COUNTED).groupBy(*PAIR, FUNDING_AGENCY)
    addressable = footprints.join(
        agency_pairs.agg(total("obligations").alias("spent")), PAIR
    )
    captured = footprints.join(attributed, [CONTRACT, *PAIR])
    return (
        addressable.unionByName(captured, allowMissingColumns=True)
        .groupBy(CONTRACT, FUNDING_AGENCY)
        .agg(
            total("spent").alias(ADDRESSABLE),
            total("obligations").alias("used_obligations"),
        )
    )
