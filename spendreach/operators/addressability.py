"""Addressable spend: market obligations on each vehicle's footprint, regardless of recipient.

The market is always pre-aggregated by pair before it is joined to the footprints. This avoids
shuffling individual actions, fanning them out across vehicles that share a pair, and join skew on
frequent pairs. Footprints overlap, so totals must not be summed across vehicles.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import Period, month_start
from spendreach.functions.keys import has_pair
from spendreach.functions.money import null_to_zero, sum_counts, total
from spendreach.functions.suppliers import PROFILES, SET_ASIDES, Profile, SetAside
from spendreach.functions.text import is_present
from spendreach.operators.footprints import select_vehicle_sales
from spendreach.operators.prepare import fill_flags
from spendreach.schema import (
    AMOUNT,
    CATEGORY,
    CONTRACT,
    KEY,
    LABEL,
    NAICS,
    PAIR,
    PSC,
    REPORTED_AT,
)

ADDRESSABLE = "addressable_obligations"
PAIR_COUNT = "pair_count"

_MONTH = "signing_month"
MONTHLY_TOTALS_KEY = [*PAIR, CONTRACT, _MONTH]


def market_by_pair(market: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``row_count`` and ``obligations`` by pair and any ``extra_keys``."""
    return (
        market.filter(has_pair())
        .groupBy(*PAIR, *extra_keys)
        .agg(F.count("*").alias("row_count"), total().alias("obligations"))
    )


def with_market_obligations(footprints: DataFrame, market: DataFrame) -> DataFrame:
    """Add each pair's total market ``obligations`` to the footprints."""
    joined = footprints.join(market_by_pair(market), PAIR, "left")
    return joined.select(
        CONTRACT, *PAIR, null_to_zero("obligations").alias("obligations")
    )


def build_briefing(history: DataFrame, market: DataFrame, contract: str) -> DataFrame:
    """Build a briefing's ``section``, ``label`` and ``obligations`` in one pass over each period.

    Each ``category`` row holds a category's historical obligations. The single ``addressable`` row
    holds market obligations on the pairs that the vehicle previously sold, or 0 if it sold none.
    """
    section, label = F.col("section"), F.col("label")
    sections = F.explode(F.lit(["category", "addressable"]))
    is_category = section == "category"
    is_sale = (F.col(LABEL) == contract) & is_present(LABEL) & has_pair()
    totals = (
        history.withColumn("section", sections)
        .filter(F.when(is_category, is_present(CATEGORY)).otherwise(is_sale))
        .withColumn("label", F.when(is_category, F.col(CATEGORY)).otherwise(contract))
        .groupBy(
            section,
            label,
            *(F.when(~is_category, F.col(code)).alias(code) for code in PAIR),
        )
        .agg(total().alias("spent"))
    )
    amount = (
        F.when(is_category, F.col("spent"))
        .otherwise(F.col("obligations"))
        .alias("dollars")
    )
    joined = totals.join(market_by_pair(market), PAIR, "left").select(
        section, label, amount
    )
    default_row = history.sparkSession.range(1, numPartitions=1).select(
        F.lit("addressable"), F.lit(contract), F.lit(0)
    )
    return (
        joined.union(default_row)
        .groupBy(section, label)
        .agg(total("dollars").alias("obligations"))
    )


def addressable_by_pair(footprints: DataFrame, market: DataFrame) -> DataFrame:
    """Sum market obligations per vehicle, matching on pair and ignoring supplier flags."""
    return _aggregate_addressable(footprints, market, PAIR)


def addressable_by_key(keys: DataFrame, market: DataFrame) -> DataFrame:
    """Sum market obligations per vehicle, matching on both pair and supplier profile."""
    return _aggregate_addressable(keys, fill_flags(market), KEY)


def _aggregate_addressable(
    keys: DataFrame, market: DataFrame, join_keys: list[str]
) -> DataFrame:
    return (
        keys.select(CONTRACT, *join_keys)
        .distinct()
        .join(market_by_pair(market, *join_keys[len(PAIR) :]), join_keys, "left")
        .groupBy(CONTRACT)
        .agg(F.count("*").alias(PAIR_COUNT), total("obligations").alias(ADDRESSABLE))
    )


def addressable_by_profile(
    footprints: DataFrame, market: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Compute addressable spend per vehicle and exact supplier profile."""
    return _addressable_by_segment(footprints, market, profiles)


def addressable_by_set_aside(
    footprints: DataFrame,
    market: DataFrame,
    set_asides: Sequence[SetAside] = SET_ASIDES,
) -> DataFrame:
    """Compute addressable spend per vehicle and set-aside setting."""
    return _addressable_by_segment(footprints, market, set_asides)


def _addressable_by_segment(
    footprints: DataFrame,
    market: DataFrame,
    segments: Sequence[Profile] | Sequence[SetAside],
) -> DataFrame:
    """Compute addressable spend per segment, pivoting for the join and unpivoting at the end."""
    first_segment = segments[0]
    columns = {f"segment_{index}": segment for index, segment in enumerate(segments)}
    pair_totals = (
        market_by_pair(market, *first_segment.reads)
        .groupBy(*PAIR)
        .agg(
            *(
                total("obligations", segment.matches()).alias(name)
                for name, segment in columns.items()
            )
        )
    )
    rows = [
        F.struct(*segment.labels(), total(name).alias(ADDRESSABLE))
        for name, segment in columns.items()
    ]
    return (
        footprints.join(pair_totals, PAIR, "left")
        .groupBy(CONTRACT)
        .agg(F.count("*").alias(PAIR_COUNT), F.array(*rows).alias("segments"))
        .select(CONTRACT, PAIR_COUNT, F.inline("segments"))
        .select(CONTRACT, *first_segment.label_names, PAIR_COUNT, ADDRESSABLE)
    )


def addressable_with_missing_codes(training: DataFrame, market: DataFrame) -> DataFrame:
    """Compute addressable spend with null-safe matching, and the portion from incomplete pairs."""
    # Replace missing codes with empty strings, because null join keys never match.
    codes = [F.coalesce(code, F.lit("")).alias(code) for code in PAIR]
    footprints = training.filter(is_present(LABEL)).select(
        F.col(LABEL).alias(CONTRACT), *codes
    )
    return (
        footprints.distinct()
        .join(market.groupBy(*codes).agg(total().alias("obligations")), PAIR, "left")
        .groupBy(CONTRACT)
        .agg(
            F.count("*").alias(PAIR_COUNT),
            total("obligations").alias(ADDRESSABLE),
            total("obligations", ~has_pair()).alias("incomplete_obligations"),
        )
    )


def addressable_by_match_level(footprints: DataFrame, market: DataFrame) -> DataFrame:
    """Compute addressable spend matching on both codes, product code only and industry code only.

    ``code_count`` is the footprint's size at that level. Actions without a pair are excluded.
    """
    psc = F.col(PSC)
    naics = F.col(NAICS)
    wildcard = F.lit("")
    codes = {
        "pair": (psc, naics),
        "product": (psc, wildcard),
        "industry": (wildcard, naics),
    }
    levels = [
        F.struct(
            F.lit(level).alias("match_level"), product.alias(PSC), industry.alias(NAICS)
        )
        for level, (product, industry) in codes.items()
    ]
    exploded_levels = F.inline(F.array(*levels))
    join_keys = ["match_level", *PAIR]
    spend = (
        market_by_pair(market)
        .select(exploded_levels, "obligations")
        .groupBy(*join_keys)
    )
    return (
        footprints.select(CONTRACT, exploded_levels)
        .distinct()
        .join(spend.agg(total("obligations").alias("obligations")), join_keys, "left")
        .groupBy(CONTRACT, "match_level")
        .agg(F.count("*").alias("code_count"), total("obligations").alias(ADDRESSABLE))
    )


def aggregate_monthly_totals(
    actions: DataFrame, training: Period, testing: Period
) -> DataFrame:
    """Aggregate actions into the additive totals used by :func:`addressable_by_month`.

    A row with a ``contract`` counts that vehicle's training-period sales of a pair. A row with a
    ``signing_month`` counts the whole market's testing-period actions on a pair.
    """
    sale = F.struct(
        F.col(LABEL).alias(CONTRACT), F.lit(None).cast("date").alias(_MONTH)
    )
    purchase = F.struct(
        F.lit(None).cast("string").alias(CONTRACT), month_start().alias(_MONTH)
    )
    group_keys = F.when(training.contains() & is_present(LABEL), sale), F.when(
        testing.contains(), purchase
    )
    exploded = actions.select(*PAIR, AMOUNT, F.inline(F.array(*group_keys)))
    return market_by_pair(
        exploded.dropna("all", subset=[CONTRACT, _MONTH]), CONTRACT, _MONTH
    )


def add_tallies(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sum two results of :func:`aggregate_monthly_totals` and rebalance partitions by month."""
    sums = [
        sum_counts("row_count").alias("row_count"),
        total("obligations").alias("obligations"),
    ]
    return (
        stored.unionByName(arrived)
        .groupBy(*MONTHLY_TOTALS_KEY)
        .agg(*sums)
        .hint("rebalance", _MONTH)
    )


def addressable_by_month(monthly_totals: DataFrame) -> DataFrame:
    """Sum addressable actions and spend per vehicle and signing month, omitting empty months."""
    return (
        monthly_totals.dropna(subset=CONTRACT)
        .select(CONTRACT, *PAIR)
        .join(monthly_totals.dropna(subset=_MONTH).drop(CONTRACT), PAIR)
        .groupBy(CONTRACT, _MONTH)
        .agg(
            sum_counts("row_count").alias("row_count"),
            total("obligations").alias(ADDRESSABLE),
        )
    )


def addressable_as_of(
    training: DataFrame, market: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute point-in-time addressable spend from the actions reported by the end of each date.

    Both inputs are scanned once, regardless of the number of dates.
    """
    columns = {
        f"known_{index}": day for index, day in enumerate(sorted(set(as_of_dates)))
    }
    reported_date = F.col(REPORTED_AT).cast("date")
    first_as_of = F.coalesce(
        *(F.when(reported_date <= day, day) for day in columns.values())
    )
    sales = select_vehicle_sales(training).groupBy(CONTRACT, *PAIR)
    footprints = sales.agg(F.min(reported_date).alias("since"))
    since = F.col("since")
    pair_totals = (
        market_by_pair(market.withColumn("since", first_as_of), "since")
        .groupBy(*PAIR)
        .agg(
            *(
                total("obligations", since <= day).alias(name)
                for name, day in columns.items()
            )
        )
    )
    rows = [
        F.struct(
            F.lit(day).alias("as_of"),
            F.count_if(since <= day).alias(PAIR_COUNT),
            total(name, since <= day).alias(ADDRESSABLE),
        )
        for name, day in columns.items()
    ]
    return (
        footprints.join(pair_totals, PAIR, "left")
        .groupBy(CONTRACT)
        .agg(F.array(*rows).alias("views"))
        .select(CONTRACT, F.inline("views"))
        .filter(F.col(PAIR_COUNT) > 0)
        .select("as_of", CONTRACT, PAIR_COUNT, ADDRESSABLE)
    )
