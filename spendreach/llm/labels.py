"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.operators.ranking import top_per_group


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows, one per ``doc_id``, each with a ``label`` of 0 or 1.

    Sampling is by a hash of the id, so it is deterministic. Null labels, labels of unknown
    documents and documents with conflicting labels are excluded.
    """
    consistent_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    matched_labels = consistent_labels.join(df.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled = df.join(F.broadcast(sampled_labels), "doc_id")
    return top_per_group(labelled, ["doc_id"], [F.xxhash64(*df.columns)], 1).drop(
        "place"
    )
