"""Compute each vehicle's market share per pair and break down those markets by supplier type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.keys import has_pair
from spendreach.functions.money import safe_divide, sum_counts, total
from spendreach.functions.suppliers import flag_to_boolean
from spendreach.operators.inventory import COUNTED, with_owners
from spendreach.schema import CONTRACT, PAIR
from spendreach.sources.scratch import materialize

SPLIT_COLUMNS = ["yes_value", "yes_count", "no_value", "no_count"]


def pair_frequency(
    vehicle_count: str = "contract_count", market_count: str = "total_count"
) -> Column:
    """Return a vehicle's share of a pair, measured by action count rather than dollars."""
    return safe_divide(vehicle_count, market_count)


def pair_shares(
    market: DataFrame, vehicles: DataFrame, factors: Sequence[str] = ()
) -> DataFrame:
    """Return one row per vehicle and pair with attributed actions, scanning the market once.

    ``obligations`` and ``contract_count`` cover the vehicle; ``market_obligations`` and
    ``total_count`` cover the pair's whole market; ``frequency`` is the ratio of the counts. For each
    flag in ``factors``, ``<flag>_yes_value``, ``_yes_count``, ``_no_value`` and ``_no_count`` split
    the pair's market, and ``<flag>_own_count`` counts the vehicle's own ``YES`` actions.

    The result is materialized, so it is cheap to reuse.
    """
    return materialize(
        _compute_shares(
            _aggregate_market(market.filter(has_pair()), vehicles, factors), factors
        )
    )


def _aggregate_market(
    market: DataFrame, vehicles: DataFrame, factors: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``actions`` and ``dollars`` totals by pair, vehicle and factor values."""
    flag_columns = [flag_to_boolean(flag).alias(flag) for flag in factors]
    return materialize(
        with_owners(market, vehicles)
        .groupBy(*PAIR, CONTRACT, COUNTED, *flag_columns)
        .agg(F.count("*").alias("actions"), total().alias("dollars"))
    )


def _compute_shares(groups: DataFrame, factors: Sequence[str] = ()) -> DataFrame:
    vehicle_aggs = [
        total("dollars").alias("obligations"),
        sum_counts("actions").alias("contract_count"),
    ]
    pair_aggs = [
        total("dollars").alias("market_obligations"),
        sum_counts("actions").alias("total_count"),
    ]
    for flag in factors:
        vehicle_aggs.append(
            sum_counts("actions", F.col(flag)).alias(f"{flag}_own_count")
        )
        for flag_value, condition in (("yes", F.col(flag)), ("no", ~F.col(flag))):
            pair_aggs.append(
                total("dollars", condition).alias(f"{flag}_{flag_value}_value")
            )
            pair_aggs.append(
                sum_counts("actions", condition).alias(f"{flag}_{flag_value}_count")
            )

    vehicle_totals = (
        groups.filter(F.col(CONTRACT).isNotNull())
        .groupBy(CONTRACT, *PAIR)
        .agg(*vehicle_aggs)
    )
    pair_totals = groups.filter(COUNTED).groupBy(*PAIR).agg(*pair_aggs)
    return vehicle_totals.join(pair_totals, PAIR).withColumn(
        "frequency", pair_frequency()
    )


def pair_proportions(market: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return pair shares with ``proportion``: vehicle obligations over the entire market's total."""
    groups = _aggregate_market(market, vehicles)
    proportion = safe_divide(
        "obligations", groups.filter(COUNTED).agg(total("dollars")).scalar()
    )
    return _compute_shares(groups.filter(has_pair())).select(
        CONTRACT,
        *PAIR,
        "obligations",
        "contract_count",
        "total_count",
        proportion.alias("proportion"),
        "frequency",
    )


def flag_split(shares: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Unpivot market ``YES``/``NO`` obligations and counts to one row per vehicle, pair and factor.

    Actions with a missing or invalid flag value are excluded from both groups.
    """
    factor_structs = [
        F.struct(
            F.lit(flag).alias("factor"),
            *(F.col(f"{flag}_{column}").alias(column) for column in SPLIT_COLUMNS),
        )
        for flag in factors
    ]
    unpivoted = shares.select(CONTRACT, *PAIR, F.inline(F.array(*factor_structs)))
    return unpivoted.select(CONTRACT, "factor", *PAIR, *SPLIT_COLUMNS)


def flagged_total(splits: DataFrame) -> DataFrame:
    """Sum the ``YES`` obligations from :func:`flag_split` by vehicle and factor."""
    return splits.groupBy(CONTRACT, "factor").agg(
        total("yes_value").alias("flagged_obligations")
    )
