"""Predict the most likely vehicle for a purchase, given its pair.

A vehicle's probability for a pair is its share of the pair's actions, smoothed towards its
probability for the product code, which in turn is smoothed towards its overall share. Frequent
pairs therefore rely on their own counts, while rare and unseen pairs back off to the parent level.

The model is a table of rules: one per pair, one per product code (null industry code) and one
global default (both codes null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendreach.functions.money import safe_divide, sum_counts
from spendreach.operators.footprints import select_vehicle_sales
from spendreach.operators.joins import lookup_join
from spendreach.schema import CONTRACT, NAICS, PAIR, PSC
from spendreach.sources.scratch import materialize

SUGGESTED = "suggested_contract"


def _ranking_key() -> Column:
    """Return a sort key that orders vehicles by descending probability, breaking ties by label."""
    return F.struct((-F.col("chance")).alias("against"), CONTRACT)


def _smooth_level_probabilities(
    parent_level: DataFrame, counts: DataFrame, group_cols: list[str], prior: float
) -> DataFrame:
    """Compute each observed vehicle's smoothed ``chance`` and the ``best`` vehicle per group."""
    window = Window.partitionBy(*group_cols)
    denominator = F.sum("seen").over(window) + prior
    probability = (F.col("seen") + F.col("chance") * prior) / denominator
    # Among vehicles not observed in the group, only the parent level's top vehicle can rank first.
    parent_best = F.col("best").withField(
        "against", F.col("best.against") * prior / denominator
    )
    observed = counts.groupBy(*group_cols, CONTRACT).agg(F.sum("count").alias("seen"))
    parent_key = F.to_json(F.array(*group_cols[:-1], CONTRACT)).alias("parent")
    return (
        lookup_join(
            observed.select("*", parent_key),
            parent_level.select(parent_key, "chance", "best"),
            "parent",
        )
        .select(
            *group_cols,
            CONTRACT,
            probability.alias("chance"),
            parent_best.alias("best"),
        )
        .withColumn("best", F.least("best", F.min(_ranking_key()).over(window)))
    )


def train(actions: DataFrame, prior_actions: float = 3.0) -> DataFrame:
    """Train the rule table. ``prior_actions`` is the pseudocount given to the parent level."""
    counts = materialize(select_vehicle_sales(actions).groupBy(CONTRACT, *PAIR).count())
    total_count = counts.agg(F.sum("count")).scalar()
    overall = counts.groupBy(CONTRACT).agg(F.sum("count").alias("seen"))
    overall = overall.select(CONTRACT, safe_divide("seen", total_count).alias("chance"))
    overall = overall.withColumn("best", overall.agg(F.min(_ranking_key())).scalar())
    by_psc = _smooth_level_probabilities(overall, counts, [PSC], prior_actions)
    by_pair = _smooth_level_probabilities(by_psc, counts, PAIR, prior_actions)

    best = F.col("best")
    return (
        by_pair.unionByName(by_psc, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
        .select(
            *PAIR, best[CONTRACT].alias(SUGGESTED), (-best["against"]).alias("chance")
        )
        .distinct()
    )


def suggest(rules: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each pair's ``suggested_contract`` from the most specific matching rule."""
    has_psc = F.col(PSC).isNotNull()
    has_naics = F.col(NAICS).isNotNull()
    by_pair = rules.filter(has_naics).select(*PAIR, F.col(SUGGESTED).alias("for_pair"))
    by_psc = rules.filter(has_psc & ~has_naics).select(
        PSC, F.col(SUGGESTED).alias("for_psc")
    )
    fallback = rules.filter(~has_psc).select(SUGGESTED).scalar()
    return (
        pairs.join(by_pair, PAIR, "left")
        .join(by_psc, PSC, "left")
        .select(
            *pairs.columns, F.coalesce("for_pair", "for_psc", fallback).alias(SUGGESTED)
        )
    )


def accuracy(suggestions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compute the share of vehicle ``actions`` in ``holdout`` that used the suggested vehicle."""
    evaluated = holdout.filter(F.col(CONTRACT).isNotNull()).join(suggestions, PAIR)
    correct = sum_counts("actions", F.col(CONTRACT) == F.col(SUGGESTED))
    return evaluated.agg(
        sum_counts("actions").alias("judged_actions"),
        safe_divide(correct, sum_counts("actions")).alias("accuracy"),
    )
