"""Predict whether an action is awarded to a small business, without using its size code.

The model is a logistic regression over hashed categorical features, so its size is independent of
feature cardinality, and missing or unseen values need no special handling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.suppliers import OTHER, SMALL
from spendreach.operators.prepare import blanks_to_null
from spendreach.schema import (
    AMOUNT,
    CATEGORY,
    EIGHT_A,
    LABEL,
    NAICS,
    PSC,
    SIZE,
    VETERAN,
    WOMEN,
)
from spendreach.sources import scratch
from spendreach.sources.tables import create_local_dataframe

FEATURES = [CATEGORY, PSC, NAICS, LABEL, WOMEN, VETERAN, EIGHT_A, "magnitude"]

_NUM_HASHED_FEATURES = 2**15


def _prepare_features(actions_df: DataFrame) -> DataFrame:
    size = F.col(SIZE)
    return blanks_to_null(actions_df).withColumns(
        {
            "magnitude": F.floor(F.log10(F.abs(AMOUNT) + 1)).cast("string"),
            "is_small": F.when(size.isin(SMALL, OTHER), size == SMALL),
        }
    )


def train(
    actions_df: DataFrame, reg_param: float = 0.1, max_iter: int = 20
) -> PipelineModel:
    """Fit the model on actions with a known size, aggregating identical examples into weighted rows."""
    spark = actions_df.sparkSession
    labelled_df = _prepare_features(actions_df).filter(F.col("is_small").isNotNull())
    examples_df = labelled_df.groupBy(
        *FEATURES, F.col("is_small").cast("double").alias("label")
    ).count()
    # One featureless example of each class keeps the odds finite when a class never occurs.
    prior_df = create_local_dataframe(
        spark, [(0.0, 1), (1.0, 1)], "label double, count long"
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        ),
        LogisticRegression(
            weightCol="count", regParam=reg_param, maxIter=max_iter, tol=1e-4
        ),
    ]
    with scratch.scope(spark):
        train_df = scratch.materialize(
            examples_df.unionByName(prior_df, allowMissingColumns=True)
        )
        return Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel, actions_df: DataFrame) -> DataFrame:
    """Add ``score``, the small-business probability, and ``is_small``, the true label if known."""
    probability = vector_to_array(F.col("probability"))[1]
    scored_df = model.transform(_prepare_features(actions_df))
    return scored_df.select(*actions_df.columns, "is_small", probability.alias("score"))


def area_under_roc(scored_df: DataFrame) -> DataFrame:
    """Return the labelled row count and ROC AUC. The AUC is null unless both classes are present."""
    labelled_df = scored_df.filter(F.col("is_small").isNotNull())
    positive_count, total_count = labelled_df.agg(
        F.count_if("is_small"), F.count("*")
    ).first()
    auc = None
    if 0 < positive_count < total_count:
        score_counts_df = labelled_df.groupBy(
            "score", F.col("is_small").cast("double").alias("label")
        ).count()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", weightCol="count"
        )
        auc = evaluator.setNumBins(0).evaluate(score_counts_df)
    schema = "judged_actions long, area_under_roc double"
    return create_local_dataframe(scored_df.sparkSession, [(total_count, auc)], schema)
