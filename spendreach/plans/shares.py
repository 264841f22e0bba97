"""Market share, percentile trimming and small-business report jobs.

Actions are attributed to vehicles by joining to the inventory on parent ID. ``agency`` and ``tier``
filter the inventory; pass ``None`` to disable either filter. A pair is a (PSC, NAICS) combination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendreach.functions.dates import TESTING_PERIOD, TRAINING_PERIOD, Period
from spendreach.operators import market_share, trimming
from spendreach.operators.inventory import select_vehicles
from spendreach.operators.trimming import TRIM_PERCENT
from spendreach.plans.inputs import (
    BEST_IN_CLASS,
    DEFAULT_AGENCY,
    load_inventory_vehicles,
)
from spendreach.schema import ACTIONS, CONTRACT, FLAGS, INVENTORY, PAIR, SIZE
from spendreach.sources.delimited import scan_csv_multiline, scan_tsv_ragged
from spendreach.sources.tables import (
    Extract,
    conform_to_schema,
    write_metrics,
    write_table,
)


def _load_pair_shares(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    agency: str | None,
    tier: str | None,
    factors: Sequence[str] = (),
) -> DataFrame:
    market = Extract(spark, data_dir).signed_in(period)
    return market_share.pair_shares(
        market, load_inventory_vehicles(spark, data_dir, agency, tier), factors
    )


def small_business_report(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percent: float = TRIM_PERCENT,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop each vehicle's low-share pairs and split the remaining market by business size.

    Writes ``small_business_report``, and each vehicle's threshold to ``trim_thresholds``.
    """
    shares = _load_pair_shares(spark, data_dir, period, agency, tier, [SIZE])
    return _write_report(shares, percent, output_dir)


def small_business_report_from_tsv(
    spark: SparkSession,
    path: str,
    inventory_path: str,
    *,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percent: float = TRIM_PERCENT,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the small-business report directly from one year's TSV extracts and a CSV inventory.

    The extracts are scanned once, and no date filter is applied.
    """
    market = conform_to_schema(scan_tsv_ragged(spark, path), ACTIONS.schema)
    inventory = scan_csv_multiline(spark, inventory_path, INVENTORY.schema.names)
    shares = market_share.pair_shares(
        market, select_vehicles(inventory, agency, tier), [SIZE]
    )
    return _write_report(shares, percent, output_dir)


def _write_report(
    shares: DataFrame, percent: float, output_dir: str | None
) -> DataFrame:
    thresholds = write_metrics(
        trimming.trim_thresholds(shares, percent), output_dir, "trim_thresholds"
    )
    retained_pairs = trimming.flag_retained_pairs(shares, thresholds).filter("is_kept")
    size_breakdown = market_share.flag_split(retained_pairs, [SIZE]).drop("factor")
    return write_table(size_breakdown, output_dir, "small_business_report")


def pair_proportions(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
) -> DataFrame:
    """Compute obligations and market share, by value and by count, per vehicle and pair."""
    market = Extract(spark, data_dir).signed_in(period)
    return market_share.pair_proportions(
        market, load_inventory_vehicles(spark, data_dir, agency, tier)
    )


def frequency_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percents: Sequence[int] = (5, 95),
) -> DataFrame:
    """Compute exact percentiles of each vehicle's market share across its pairs."""
    return trimming.frequency_quantiles(
        _load_pair_shares(spark, data_dir, period, agency, tier), percents
    )


def quantile_trim(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percent: float = TRIM_PERCENT,
) -> DataFrame:
    """Return the pairs whose market share is at or above the vehicle's percentile threshold."""
    retained_pairs = trimming.quantile_trim(
        _load_pair_shares(spark, data_dir, period, agency, tier), percent
    )
    return retained_pairs.select(CONTRACT, *PAIR, "frequency", "threshold")


def flag_split(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percent: float = TRIM_PERCENT,
    factors: Sequence[str] = tuple(FLAGS),
) -> DataFrame:
    """Break down the market for each retained pair by each supplier flag in ``factors``."""
    shares = _load_pair_shares(spark, data_dir, period, agency, tier, factors)
    return market_share.flag_split(trimming.quantile_trim(shares, percent), factors)


def flagged_total(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percent: float = TRIM_PERCENT,
) -> DataFrame:
    """Sum market obligations by supplier type across each vehicle's retained pairs."""
    flag_breakdown = flag_split(
        spark, data_dir, period=period, agency=agency, tier=tier, percent=percent
    )
    return market_share.flagged_total(flag_breakdown)


def trim_order_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percent: float = TRIM_PERCENT,
) -> DataFrame:
    """Compare applying the small-business filter before and after trimming."""
    shares = _load_pair_shares(spark, data_dir, period, agency, tier, [SIZE])
    return trimming.trim_order_comparison(shares, percent)


def trim_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percents: Sequence[int] = (0, 5, 10, 25, 50, 95),
) -> DataFrame:
    """Compute each vehicle's retained pair count and market obligations at each percentile."""
    return trimming.trim_sensitivity(
        _load_pair_shares(spark, data_dir, period, agency, tier), percents
    )


def trimmed_addressable_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    agency: str | None = DEFAULT_AGENCY,
    tier: str | None = BEST_IN_CLASS,
    percent: float = TRIM_PERCENT,
) -> DataFrame:
    """Trim each training-period footprint and compute its testing-period addressable spend."""
    shares = _load_pair_shares(spark, data_dir, training, agency, tier)
    market = Extract(spark, data_dir).signed_in(testing)
    return trimming.trimmed_addressable_spend(shares, market, percent)
