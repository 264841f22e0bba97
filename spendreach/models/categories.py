"""Impute missing spend categories for actions from the product code or the description.

Each word in the training descriptions votes for the category it most often occurs with. Votes are
weighted by confidence, so one highly predictive word outweighs many uninformative ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.money import safe_divide
from spendreach.functions.text import is_present
from spendreach.operators.joins import lookup_join
from spendreach.schema import CATEGORY, DESCRIPTION, PSC, ROW_INDEX

CODE_CATEGORY = "code_category"
TEXT_CATEGORY = "text_category"

# A word's vote weight scales with (top category count / (total + _SMOOTHING_ROWS)) ** _SHARPNESS.
_SMOOTHING_ROWS = 5
_SHARPNESS = 4


def with_code_category(actions_df: DataFrame, categorised_df: DataFrame) -> DataFrame:
    """Add ``code_category``, the most frequent category among actions with the same product code."""
    labelled_df = categorised_df.filter(is_present(PSC) & is_present(CATEGORY))
    by_code = labelled_df.groupBy(PSC, CATEGORY).count().groupBy(PSC)
    return lookup_join(
        actions_df,
        by_code.agg(_most_frequent_category(CATEGORY).alias(CODE_CATEGORY)),
        PSC,
        "left",
    )


def with_text_category(actions_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``text_category``, predicted from the description alone, or null with no training rows.

    Descriptions with no known words fall back to the most frequent training category. Ties are
    broken by category sort order.
    """
    confidence = F.max("count") / (F.sum("count") + _SMOOTHING_ROWS)
    # Use integer weights so that sums and ties do not depend on summation order.
    weight = F.ceil(confidence**_SHARPNESS * 10**9)
    votes_df = (
        train_df.select(CODE_CATEGORY, _explode_distinct_words())
        .groupBy("word", CODE_CATEGORY)
        .count()
        .groupBy("word")
        .agg(
            _most_frequent_category(CODE_CATEGORY).alias("choice"),
            weight.alias("weight"),
        )
    )
    predictions_df = (
        lookup_join(
            actions_df.select(ROW_INDEX, _explode_distinct_words()), votes_df, "word"
        )
        .groupBy(ROW_INDEX, "choice")
        .agg(F.sum("weight").alias("count"))
        .groupBy(ROW_INDEX)
        .agg(_most_frequent_category("choice").alias(TEXT_CATEGORY))
    )
    default_category = (
        train_df.groupBy(CODE_CATEGORY)
        .count()
        .agg(_most_frequent_category(CODE_CATEGORY))
        .scalar()
    )
    joined_df = actions_df.join(predictions_df, ROW_INDEX, "left")
    return joined_df.withColumn(
        TEXT_CATEGORY, F.coalesce(TEXT_CATEGORY, default_category)
    )


def compute_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return the row count and the fraction of rows where the text and code categories match."""
    correct_count = F.count_if(F.col(TEXT_CATEGORY) == F.col(CODE_CATEGORY))
    row_count = F.count("*")
    return predictions_df.agg(
        row_count.alias("test_rows"),
        safe_divide(correct_count, row_count).alias("accuracy"),
    )


def _explode_distinct_words() -> Column:
    words = F.regexp_extract_all(F.lower(DESCRIPTION), F.lit(r"\p{L}+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def _most_frequent_category(category_col: str) -> Column:
    """Aggregate to the category with the highest ``count``, breaking ties by sort order."""
    return F.min(F.struct(-F.col("count"), category_col))[category_col]
