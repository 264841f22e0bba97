"""Obligations by supplier type: small, women-owned, veteran-owned and 8(a)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.money import sum_counts, total
from spendreach.functions.suppliers import (
    SET_ASIDES,
    SET_ASIDE_FLAGS,
    SetAside,
    qualifies,
)
from spendreach.functions.text import blank_to_null, is_present
from spendreach.operators.prepare import blanks_to_null, fill_flags, with_fiscal_year
from spendreach.schema import (
    BIC_LABEL,
    CATEGORY,
    CONTRACT,
    FISCAL_YEAR,
    FLAGS,
    PAIR,
    PSC,
    DATE_SIGNED,
)

_ROLLUP_COLUMNS = {
    "sb": "small_obligations",
    "wo": "women_obligations",
    "vo": "veteran_obligations",
    "eighta": "eight_a_obligations",
}


def obligation_summary(actions: DataFrame) -> DataFrame:
    """Fill missing flags and sum best-in-class spend by fiscal year, vehicle, codes and flags."""
    bic_actions = actions.filter(F.col(DATE_SIGNED).isNotNull() & is_present(BIC_LABEL))
    return (
        with_fiscal_year(fill_flags(blanks_to_null(bic_actions)))
        .groupBy(FISCAL_YEAR, BIC_LABEL, *PAIR, *FLAGS)
        .agg(total().alias("obligations"))
    )


def set_aside_breakdown(
    df: DataFrame,
    settings: Sequence[SetAside] = SET_ASIDES,
    amount: str = "obligations",
) -> DataFrame:
    """Sum each best-in-class vehicle's obligations by setting and pair, keeping missing codes.

    ``df`` may hold reported obligations, an :func:`obligation_summary` or raw actions. Rows are
    pre-aggregated by set-aside flag before being exploded to the settings they qualify for.
    """
    subtotals = (
        df.filter(is_present(BIC_LABEL))
        .groupBy(
            F.col(BIC_LABEL).alias(CONTRACT),
            *(blank_to_null(code).alias(code) for code in PAIR),
            *(qualifies(flag).alias(f"meets_{flag}") for flag in SET_ASIDE_FLAGS),
        )
        .agg(F.sum(amount).alias("dollars"))
    )
    exploded_settings = F.inline(
        F.array(*(F.struct(*setting.labels()) for setting in settings))
    )
    is_eligible = reduce(
        and_, (F.col(f"meets_{flag}") | ~F.col(flag) for flag in SET_ASIDE_FLAGS)
    )
    return (
        subtotals.select("*", exploded_settings)
        .filter(is_eligible)
        .groupBy(CONTRACT, *SET_ASIDE_FLAGS, *PAIR)
        .agg(total("dollars").alias("obligations"))
    )


def set_aside_rollup(actions: DataFrame) -> DataFrame:
    """Roll up obligations by supplier type at the ``year``, ``category`` and ``product`` grains.

    The grouping sets run on pre-aggregated rows to avoid expanding each action into three rows.
    """
    levels = [FISCAL_YEAR, CATEGORY, PSC]
    subtotals = (
        with_fiscal_year(blanks_to_null(actions.filter(F.col(DATE_SIGNED).isNotNull())))
        .groupBy(*levels, *(qualifies(flag).alias(flag) for flag in SET_ASIDE_FLAGS))
        .agg(F.count("*").alias("actions"), total().alias("dollars"))
    )
    grain = (
        F.when(F.grouping(CATEGORY) == 1, "year")
        .when(F.grouping(PSC) == 1, "category")
        .otherwise("product")
    )
    rollup = subtotals.groupingSets([levels[:1], levels[:2], levels], *levels).agg(
        grain.alias("grain"),
        sum_counts("actions").alias("row_count"),
        total("dollars").alias("obligations"),
        *(
            total("dollars", F.col(flag)).alias(name)
            for flag, name in _ROLLUP_COLUMNS.items()
        ),
    )
    return rollup.select(
        "grain", *levels, "row_count", "obligations", *_ROLLUP_COLUMNS.values()
    )
