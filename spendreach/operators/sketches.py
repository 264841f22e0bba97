"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import fiscal_year
from spendreach.functions.keys import has_pair
from spendreach.functions.suppliers import qualifies
from spendreach.functions.text import blank_to_null, is_present
from spendreach.schema import (
    AMOUNT,
    CATEGORY,
    CONTRACT,
    FISCAL_YEAR,
    LABEL,
    MONEY,
    PAIR,
    PARENT_ID,
    DATE_SIGNED,
    SUPPLIER,
)

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size takes about 50 KB and has a normalised rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2048


def _hll_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, _HLL_LG_CONFIG_K)


def approx_footprint_sizes(actions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct pairs and parent IDs per vehicle and fiscal year."""
    pair_hash = F.when(has_pair(), F.xxhash64(*PAIR))
    return (
        actions.filter(F.col(DATE_SIGNED).isNotNull() & is_present(LABEL))
        .groupBy(F.col(LABEL).alias(CONTRACT), fiscal_year().alias(FISCAL_YEAR))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(_hll_sketch(pair_hash)).alias("pair_estimate"),
            F.hll_sketch_estimate(_hll_sketch(blank_to_null(PARENT_ID))).alias(
                "id_estimate"
            ),
        )
    )


def approx_addressable_suppliers(footprints: DataFrame, market: DataFrame) -> DataFrame:
    """Estimate the number of distinct suppliers and small businesses active on each footprint.

    Suppliers are sketched once per pair, and the sketches are merged per vehicle. An exact count
    would fan out each pair's suppliers to every vehicle that sells it.
    """
    supplier = F.col(SUPPLIER)
    sketches = {
        "supplier_estimate": _hll_sketch(supplier),
        "small_estimate": _hll_sketch(F.when(qualifies("sb"), supplier)),
    }
    pair_sketches = (
        market.filter(has_pair() & is_present(supplier))
        .groupBy(*PAIR)
        .agg(*(sketch.alias(name) for name, sketch in sketches.items()))
    )
    return (
        footprints.join(pair_sketches, PAIR, "left")
        .groupBy(CONTRACT)
        .agg(
            F.count("*").alias("pair_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketches
            ),
        )
    )


def approx_amount_quantiles(
    actions: DataFrame, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate amount percentiles per fiscal year and category, as columns such as ``p05``."""
    # Sketch integer cents so that results are actual amounts; percentile_approx uses doubles.
    cents = (F.col(AMOUNT) * 100).cast("long")

    def estimate_quantile(percent: int) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percent / 100)
        )
        return (
            (quantile_cents.cast("decimal(18,0)") / 100)
            .cast(MONEY)
            .alias(f"p{percent:02d}")
        )

    return (
        actions.filter(
            F.col(DATE_SIGNED).isNotNull()
            & is_present(CATEGORY)
            & F.col(AMOUNT).isNotNull()
        )
        .groupBy(fiscal_year().alias(FISCAL_YEAR), CATEGORY)
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(FISCAL_YEAR, CATEGORY, "row_count", *map(estimate_quantile, percents))
    )


def heavy_pairs(actions: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return the pairs found in at least ``1 / support_denominator`` of the actions with a pair.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = (
        actions.filter(has_pair())
        .groupBy(*PAIR)
        .agg(F.count("*").alias("row_estimate"))
    )
    counts = counts.withColumn("total_rows", counts.agg(F.sum("row_estimate")).scalar())
    return counts.filter(
        F.col("row_estimate") * support_denominator >= F.col("total_rows")
    )
