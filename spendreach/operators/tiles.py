"""Aggregate over the pairs shared by any two vehicles, using tiled matrix multiplication.

A self-join of the footprints would emit a row for every two vehicles on every pair. The same sums
are the product of two sparse pair-by-vehicle matrices, which is computed in tiles instead.
Each task multiplies one slice of the pairs for two blocks of vehicles, and Spark sums the tiles.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendreach.schema import CONTRACT, MONEY_TOTAL, PAIR

# Approximate column and row counts of a tile's matrices, regardless of input size or skew.
VEHICLES_PER_BLOCK = 128
PAIRS_PER_SLICE = 20_000

# Cents are split into three digits in this base. Per-tile sums of these digits stay well below
# 2**53, so floating-point matrix products are exact.
_BASE = 10**10
_DIGITS = ["cents_low", "cents_middle", "cents_high"]


def bucket_count(num_items: int, bucket_size: int) -> int:
    """Return the number of buckets needed for ``num_items``, with a minimum of one."""
    return max(ceil(num_items / bucket_size), 1)


def hash_bucket(num_buckets: int, *columns: str) -> Column:
    """Hash the columns uniformly into one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: int) -> Column:
    """Replicate a row into each of ``num_buckets`` buckets."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def shared_pair_totals(footprints: DataFrame) -> DataFrame:
    """Count ``shared_pairs`` for each ``contract`` and overlapping ``other``, including itself.

    ``footprints`` must be materialized, with one row per non-null vehicle and pair. If it has an
    ``obligations`` column, the result also sums the obligations of ``other`` on the shared pairs.
    """
    cardinalities = footprints.agg(
        F.approx_count_distinct(CONTRACT), F.approx_count_distinct(F.xxhash64(*PAIR))
    )
    num_vehicles, num_pairs = cardinalities.first()
    num_blocks = bucket_count(num_vehicles, VEHICLES_PER_BLOCK)
    num_slices = bucket_count(num_pairs, PAIRS_PER_SLICE)
    digits = (
        _split_cents_into_digits("obligations")
        if "obligations" in footprints.columns
        else {}
    )
    measures = ["shared_pairs", *digits]

    def multiply_tile(tile: pd.DataFrame) -> pd.DataFrame:
        row_idx = tile.groupby(PAIR, sort=False).ngroup().to_numpy()
        col_idx, labels = pd.factorize(tile[CONTRACT])

        def build_matrix(measure: str) -> np.ndarray:
            values = np.zeros((row_idx.max() + 1, len(labels)))
            values[row_idx, col_idx] = tile[measure]
            return values

        incidence = build_matrix("shared_pairs").T
        sums = {
            measure: (incidence @ build_matrix(measure)).astype("int64")
            for measure in measures
        }
        mask = sums["shared_pairs"] > 0
        if tile["low"].iat[0] != tile["high"].iat[0]:
            # Overlaps within a block are already counted in that block's diagonal tile.
            block_ids = tile["block"].groupby(col_idx).first().to_numpy()
            mask &= block_ids[:, None] != block_ids
        contract_idx, other_idx = np.nonzero(mask)
        totals = {
            measure: values[contract_idx, other_idx] for measure, values in sums.items()
        }
        return pd.DataFrame(
            {CONTRACT: labels[contract_idx], "other": labels[other_idx], **totals}
        )

    cells = footprints.select(
        CONTRACT,
        *PAIR,
        F.lit(1.0).alias("shared_pairs"),
        *(digit.alias(name) for name, digit in digits.items()),
        hash_bucket(num_slices, *PAIR).alias("slice"),
        hash_bucket(num_blocks, CONTRACT).alias("block"),
    )
    schema = ", ".join(
        [f"{CONTRACT} string", "other string", *(f"{m} long" for m in measures)]
    )
    obligation_aggs = [_dollars_from_digits().alias("obligations")] if digits else []
    return (
        _replicate_to_tiles(cells, num_blocks)
        .groupBy("slice", "low", "high")
        .applyInPandas(multiply_tile, schema)
        .groupBy(CONTRACT, "other")
        .agg(F.sum("shared_pairs").alias("shared_pairs"), *obligation_aggs)
    )


def _replicate_to_tiles(cells: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each cell to one ``(low, high)`` tile for every block that contains its pair."""
    if num_blocks == 1:
        blocks_with_pair = F.array("block")
    else:
        blocks_with_pair = F.collect_set("block").over(Window.partitionBy(*PAIR))
    return (
        cells.withColumn("met", blocks_with_pair)
        .withColumn("met", F.explode("met"))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .drop("met")
    )


def _split_cents_into_digits(amount: str) -> dict[str, Column]:
    digits = {}
    quotient = (F.col(amount) * 100).cast("decimal(30,0)")
    for name in _DIGITS:
        digits[name] = (quotient % _BASE).cast("double")
        quotient = F.call_function("div", quotient, F.lit(_BASE))
    return digits


def _dollars_from_digits() -> Column:
    weights = (
        F.lit(str(_BASE**exponent)).cast("decimal(21,0)")
        for exponent in range(len(_DIGITS))
    )
    terms = (
        F.sum(F.col(name).cast("decimal(16,0)")) * weight
        for name, weight in zip(_DIGITS, weights)
    )
    return (reduce(add, terms).cast("decimal(30,0)") / 100).cast(MONEY_TOTAL)
