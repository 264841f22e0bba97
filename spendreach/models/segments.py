"""Cluster pairs into segments by their mix of supplier types, using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.keys import has_pair
from spendreach.functions.suppliers import qualifies
from spendreach.schema import PAIR
from spendreach.sources.scratch import materialize

SHARES = {
    "small_share": "sb",
    "women_share": "wo",
    "veteran_share": "vo",
    "eight_a_share": "eighta",
}


def compute_supplier_mix(market: DataFrame) -> DataFrame:
    """Compute the fraction of each pair's actions that go to each supplier type."""
    shares = [
        F.avg(qualifies(flag).cast("int")).alias(name) for name, flag in SHARES.items()
    ]
    return market.filter(has_pair()).groupBy(*PAIR).agg(*shares)


def segment_pairs(mixes: DataFrame, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Add a zero-based ``segment`` to each row of :func:`compute_supplier_mix`.

    All pairs have equal weight. Rare pairs have few possible mixes, so k-means is fitted on the
    much smaller set of distinct mixes, each weighted by its number of pairs.
    """
    mixes = materialize(mixes)
    features = array_to_vector(F.array(*SHARES))
    distinct_mixes = mixes.groupBy(*SHARES).count().withColumn("features", features)
    k = min(num_segments, distinct_mixes.count())
    if k < 2:
        return mixes.withColumn("segment", F.lit(0))
    # Spark fails if initialization finds fewer than k centroids. Using k initialization steps finds
    # them even when there are very few distinct mixes.
    k_means = KMeans(k=k, initSteps=k, seed=seed, maxIter=50, weightCol="count")
    model = k_means.fit(distinct_mixes).setPredictionCol("segment")
    return model.transform(mixes.withColumn("features", features)).drop("features")


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return the pair count and mean shares for each segment."""
    means = [F.avg(name).alias(name) for name in SHARES]
    return segmented.groupBy("segment").agg(F.count("*").alias("pairs"), *means)
