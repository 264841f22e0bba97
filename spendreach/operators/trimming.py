"""Compute exact percentiles of each vehicle's market shares and trim its low-share pairs.

The p-th percentile of n frequencies is at zero-based sorted position ``p * (n - 1) / 100``, with
linear interpolation. Frequencies are ratios of small counts, so ties at the percentile are common.
Pairs are therefore filtered on integer ranks rather than on the interpolated value.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.money import sum_counts, total
from spendreach.operators.addressability import ADDRESSABLE, PAIR_COUNT, market_by_pair
from spendreach.operators.joins import LookupTable
from spendreach.operators.market_share import pair_frequency
from spendreach.operators.ranking import running_total
from spendreach.schema import CONTRACT, PAIR, SIZE
from spendreach.sources.scratch import materialize

TRIM_PERCENT = 5

# Shares are concentrated near 0, so they are ranked in logarithmic rather than equal-width buckets.
# Since a share is at least 2**-63, a vehicle has at most about 2,000 buckets.
_BANDS_PER_HALVING = 32


def _ranked_frequencies(
    shares: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``pairs`` per group and distinct frequency, and add their running total."""
    frequency_counts = shares.groupBy(*group_cols, "frequency").agg(
        F.count("*").alias("pairs"), *extra_aggs
    )
    bucket = F.floor(F.log2("frequency") * _BANDS_PER_HALVING)
    return running_total(
        frequency_counts, group_cols, bucket, ["frequency"], F.col("pairs")
    )


class _Percentile:
    """Column expressions that compute one percentile from :func:`_ranked_frequencies`."""

    def __init__(self, percent: float) -> None:
        if not 0 <= percent <= 100:
            raise ValueError(f"{percent} is not a percentile between 0 and 100")
        quantile = (Fraction(percent) / 100).limit_denominator(10**6)
        # Scale positions by the denominator so that they remain integers.
        position = (F.col("group_total") - 1) * quantile.numerator
        last_tie_position = (F.col("running") - 1) * quantile.denominator
        frequency = F.col("frequency")
        lower_bound = F.min(
            F.when(last_tie_position + quantile.denominator > position, frequency)
        )
        interpolation_weight = (
            F.max(position % quantile.denominator) / quantile.denominator
        )

        self.is_reached = last_tie_position >= position
        self.lowest_kept = F.min(F.when(self.is_reached, frequency))
        self.value = lower_bound + interpolation_weight * (
            self.lowest_kept - lower_bound
        )


def frequency_quantiles(
    shares: DataFrame, percents: Sequence[int] = (5, 95)
) -> DataFrame:
    """Return each vehicle's pair count and frequency percentiles, as columns such as ``p05``."""
    return (
        _ranked_frequencies(shares, [CONTRACT])
        .groupBy(CONTRACT)
        .agg(
            sum_counts("pairs").alias(PAIR_COUNT),
            *(
                _Percentile(percent).value.alias(f"p{percent:02d}")
                for percent in percents
            ),
        )
    )


def trim_thresholds(
    shares: DataFrame,
    percent: float = TRIM_PERCENT,
    group_cols: Sequence[str] = (CONTRACT,),
) -> DataFrame:
    """Return each vehicle's percentile ``threshold`` and the lowest frequency at or above it."""
    cutoff = _Percentile(percent)
    return (
        _ranked_frequencies(shares, group_cols)
        .groupBy(*group_cols)
        .agg(cutoff.value.alias("threshold"), cutoff.lowest_kept.alias("lowest_kept"))
    )


def flag_retained_pairs(shares: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``is_kept`` to each pair, from materialized ``trim_thresholds``."""
    group_cols = [column for column in thresholds.columns if column in shares.columns]
    join_key = F.to_json(F.struct(*group_cols))
    lookup = LookupTable(
        thresholds.withColumn("group", join_key).drop(*group_cols), is_stored=True
    )
    joined = lookup.join_to(shares.withColumn("group", join_key), "group").drop("group")
    return joined.withColumn("is_kept", F.col("frequency") >= F.col("lowest_kept"))


def quantile_trim(
    shares: DataFrame,
    percent: float = TRIM_PERCENT,
    group_cols: Sequence[str] = (CONTRACT,),
) -> DataFrame:
    """Drop the pairs strictly below their vehicle's percentile threshold. Ties are retained."""
    return flag_retained_pairs(
        shares, materialize(trim_thresholds(shares, percent, group_cols))
    ).filter("is_kept")


def trim_sensitivity(shares: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return the retained pair count and market obligations per vehicle and trim percentile."""
    cutoffs = {percent: _Percentile(percent) for percent in percents}
    cutoff_metrics = [
        F.struct(
            F.lit(percent).alias("cut_percent"),
            cutoff.value.alias("threshold"),
            sum_counts("pairs", cutoff.is_reached).alias("kept_pairs"),
            total("dollars", cutoff.is_reached).alias("market_obligations"),
        )
        for percent, cutoff in cutoffs.items()
    ]
    return (
        _ranked_frequencies(
            shares, [CONTRACT], total("market_obligations").alias("dollars")
        )
        .groupBy(CONTRACT)
        .agg(F.array(*cutoff_metrics).alias("outcomes"))
        .select(CONTRACT, F.inline("outcomes"))
    )


def trim_order_comparison(
    shares: DataFrame, percent: float = TRIM_PERCENT
) -> DataFrame:
    """Compare retained pairs and small-business spend when trimming before or after filtering.

    ``trim_first`` trims on a vehicle's share of all suppliers' actions, ``filter_first`` on its
    share of small businesses' actions. ``shares`` must have been built with the size factor.
    """
    small_business_shares = shares.filter(F.col(f"{SIZE}_own_count") > 0).withColumn(
        "frequency", pair_frequency(f"{SIZE}_own_count", f"{SIZE}_yes_count")
    )
    combined_shares = shares.withColumn("trim_order", F.lit("trim_first")).unionByName(
        small_business_shares.withColumn("trim_order", F.lit("filter_first"))
    )
    group_cols = [CONTRACT, "trim_order"]
    return (
        quantile_trim(combined_shares, percent, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("kept_pairs"),
            total(f"{SIZE}_yes_value").alias("small_obligations"),
        )
    )


def trimmed_addressable_spend(
    shares: DataFrame, market: DataFrame, percent: float = TRIM_PERCENT
) -> DataFrame:
    """Return each vehicle's pair count and later-period market spend, before and after trimming."""
    is_retained = F.col("is_kept")
    return (
        flag_retained_pairs(shares, materialize(trim_thresholds(shares, percent)))
        .select(CONTRACT, *PAIR, is_retained)
        .join(market_by_pair(market), PAIR, "left")
        .groupBy(CONTRACT)
        .agg(
            F.count("*").alias(PAIR_COUNT),
            F.count_if(is_retained).alias("kept_pairs"),
            total("obligations").alias(ADDRESSABLE),
            total("obligations", is_retained).alias("trimmed_obligations"),
        )
    )
