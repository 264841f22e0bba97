"""Toxicity scoring with gradient-boosted trees (GBT) over dense features and isotonic calibration.

Features use a fixed list of insults and a lexicon of word stems learned from the labels. To avoid
target leakage, training features are computed out of fold: each document uses a lexicon fitted
without its own fold. Calibration is likewise cross-fitted, using predictions from a GBT trained on
the other half of the folds, so every label is used for both training and calibration.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.llm.batches import map_texts, matrix_to_list_array
from spendreach.llm.labels import sample_labelled_rows
from spendreach.llm.rows import pack, unpack
from spendreach.llm.toxicity_features import (
    STEM_LENGTHS,
    distinct_words,
    feature_matrix,
)
from spendreach.operators.ranking import top_per_group
from spendreach.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_LEXICON_STEMS = 5_000

_NUM_FOLDS = 4

# A stem enters the lexicon if its odds of being in a toxic text are at least _MIN_LIFT times the
# baseline odds, measured at the lower bound of the Wilson interval with this z-score.
_MIN_LIFT = 4
_WILSON_Z_SCORE = 3

# Minimum examples per leaf, to avoid overfitting to label noise. The minimum is capped at the
# given fraction of the minority class.
_LEAF_EXAMPLES, _LEAF_SHARE = 20, 0.2

# Isotonic regression produces many ties. Blending in this much of the raw score preserves ranking.
_TIE_BREAK = 0.001


@dataclass
class ToxicityModel:
    """Fitted stem weights, GBT and calibration, or a ``constant`` score for single-class data."""

    constant: float | None = None
    stems: dict[str, float] = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    lexicon_stems: int = MAX_LEXICON_STEMS,
    trees: int = 20,
) -> ToxicityModel:
    """Fit a model on the ``text`` of at most ``max_examples`` documents with a ``toxic`` label.

    The lexicon is limited to ``lexicon_stems`` stems. Null and conflicting labels are ignored. If
    only one class remains, the model always predicts that label. With no labels, it predicts 0.
    """
    sample_df = sample_labelled_rows(
        docs_df.select("doc_id", "text"), labels_df, "toxic", max_examples
    )
    examples_df = materialize(_deduplicate_sample(sample_df))
    agg_exprs = [F.count("*").alias("texts"), F.sum(F.size("words") + 1).alias("words")]
    fold_stats = examples_df.groupBy("label", "fold").agg(*agg_exprs).collect()
    clean_words, toxic_words = (
        sum(row.words for row in fold_stats if row.label == label) for label in (0, 1)
    )
    if not (clean_words and toxic_words):
        return ToxicityModel(constant=float(toxic_words > 0))

    lexicons = _fit_lexicons(examples_df, log(toxic_words / clean_words), lexicon_stems)
    features = map_texts(
        partial(_compute_out_of_fold_features, lexicons), "array<float>", "text", "fold"
    )
    features_df = materialize(
        examples_df.select("doc_id", "label", "fold", features.alias("features"))
    )

    minority_count = min(
        sum(row.texts for row in fold_stats if row.label == label) for label in (0, 1)
    )
    gbt = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, maxBins=128, seed=0)
    gbt.setMinInstancesPerNode(min(_LEAF_EXAMPLES, ceil(minority_count * _LEAF_SHARE)))
    gbt_model, calibration = _fit_calibrated_gbt(
        gbt, features_df, cross_fit=len(fold_stats) == 2 * _NUM_FOLDS
    )
    return ToxicityModel(
        stems=lexicons[_NUM_FOLDS], trees=gbt_model, calibration=calibration
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based only on its full ``text``.

    Null text is scored as empty text, which has no toxicity signals. Rows are scored independently
    without a shuffle, so duplicates are preserved and identical texts get the same score.
    """
    if model.constant is not None:
        return unpack(pack(docs_df), score=F.lit(model.constant))
    extract_features = partial(feature_matrix, model.stems)
    features = map_texts(
        lambda texts: matrix_to_list_array(extract_features(texts)),
        "array<float>",
        "text",
    )
    features_df = pack(docs_df, features=array_to_vector(features))
    scored_df = model.calibration.transform(_with_raw_score(features_df, model.trees))
    return unpack(
        scored_df,
        score=F.col("calibrated") * (1 - _TIE_BREAK) + F.col("raw") * _TIE_BREAK,
    )


def _fit_calibrated_gbt(
    gbt: GBTClassifier, features_df: DataFrame, cross_fit: bool
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    """Fit a GBT on all examples and return it with its calibration model.

    ``cross_fit`` requires both classes in every fold. When false, calibration uses in-sample scores.
    """
    # The sample is bounded and narrow. With one sorted partition, each of the many training passes
    # is a single short task and training is deterministic. The models are then fitted concurrently.
    train_df = (
        features_df.coalesce(1)
        .sortWithinPartitions("doc_id")
        .withColumn("features", array_to_vector(F.col("features")))
    )
    holdouts = [F.col("fold") % 2 == parity for parity in (0, 1) if cross_fit]
    fit = inheritable_thread_target(features_df.sparkSession)(
        lambda df: gbt.copy().fit(df)
    )
    with ThreadPoolExecutor(len(holdouts) + 1) as pool:
        final_model, *cv_models = pool.map(
            fit, [train_df, *(train_df.filter(~holdout) for holdout in holdouts)]
        )

    holdout_dfs = [
        _with_raw_score(train_df.filter(holdout), trees)
        for holdout, trees in zip(holdouts, cv_models)
    ]
    scored_df = (
        reduce(DataFrame.union, holdout_dfs)
        if cross_fit
        else _with_raw_score(train_df, final_model)
    )
    return final_model, IsotonicRegression(
        featuresCol="raw", predictionCol="calibrated"
    ).fit(scored_df)


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Add ``words`` and ``fold``, and deduplicate by label and a bottom-k sketch of word hashes.

    Otherwise every word in a heavily duplicated toxic text would be learned as an insult.
    """
    words_df = sample_df.withColumn(
        "words", map_texts(distinct_words, "array<string>", "text")
    )
    min_hashes = F.slice(
        F.sort_array(F.transform("words", lambda word: F.xxhash64(word))), 1, 4
    )
    sketches_df = words_df.withColumn("sketch", F.xxhash64(min_hashes))
    deduped_df = top_per_group(sketches_df, ["label", "sketch"], ["doc_id"], 1)
    return deduped_df.withColumn("fold", F.pmod("sketch", F.lit(_NUM_FOLDS)))


def _fit_lexicons(
    examples_df: DataFrame, baseline_log_odds: float, max_stems: int
) -> list[dict[str, float]]:
    """Return one lexicon of stem weights per held-out fold, followed by one fitted on all folds."""

    def count_out_of_fold(label: int) -> Column:
        conditions = (
            (F.col("label") == label) & (F.col("fold") != fold)
            for fold in range(_NUM_FOLDS + 1)
        )
        return F.array(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0))
                for condition in conditions
            )
        )

    def compute_weight(toxic_count: Column, clean_count: Column) -> Column:
        log_lift = _wilson_lower_log_odds(toxic_count, clean_count) - baseline_log_odds
        return F.when(log_lift >= log(_MIN_LIFT), log_lift)

    stems = F.array_distinct(
        F.array(*(F.substring("word", 1, n) for n in STEM_LENGTHS))
    )
    top_stems = (
        examples_df.select("label", "fold", F.explode("words").alias("word"))
        .groupBy(
            "label", "fold", F.substring("word", 1, STEM_LENGTHS[-1]).alias("word")
        )
        .count()
        .withColumn("stem", F.explode(stems))
        .groupBy("stem")
        .agg(
            F.zip_with(
                count_out_of_fold(1), count_out_of_fold(0), compute_weight
            ).alias("weights")
        )
        .filter(F.array_max("weights").isNotNull())
        .orderBy(F.array_max("weights").desc(), "stem")
        .take(max_stems)
    )
    return [
        {stem: weights[fold] for stem, weights in top_stems if weights[fold]}
        for fold in range(_NUM_FOLDS + 1)
    ]


def _wilson_lower_log_odds(successes: Column, failures: Column) -> Column:
    """Return the log odds of the Wilson score interval's lower bound, or null with no successes."""
    trials, z = successes + failures, _WILSON_Z_SCORE
    margin = z * F.sqrt(F.try_divide(successes * failures, trials) + z**2 / 4)
    lower_bound = (successes + z**2 / 2 - margin) / (trials + z**2)
    return F.when(successes > 0, F.ln(lower_bound / (1 - lower_bound)))


def _compute_out_of_fold_features(
    lexicons: list[dict[str, float]], texts: pa.Array, folds: pa.Array
) -> pa.Array:
    fold_indices = [
        np.flatnonzero(folds.to_numpy() == fold) for fold in range(_NUM_FOLDS)
    ]
    features = list(map(feature_matrix, lexicons, map(texts.take, fold_indices)))
    return matrix_to_list_array(
        np.concatenate(features)[np.argsort(np.concatenate(fold_indices))]
    )
