"""Recommend new pairs for each vehicle using neighbor-based collaborative filtering.

A pair is scored by summing the squared similarities of the vehicles that sell it, so that a few
close neighbors outweigh many distant ones. Scoring is tiled: each task scores one slice of the
pairs for one block of vehicles and emits only the top candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.operators.overlap import jaccard_similarities
from spendreach.operators.ranking import running_total, top_per_group
from spendreach.operators.tiles import VEHICLES_PER_BLOCK, bucket_count, hash_bucket
from spendreach.schema import CONTRACT, NAICS, PAIR, PSC
from spendreach.sources.scratch import materialize

MODEL, BASELINE = "similar_vehicles", "most_sold"

VOTES_PER_SLICE = 200_000

# Scale weights to integers so that scores and ties do not depend on summation order.
_WEIGHT_SCALE = 10**9

_CANDIDATE_SCHEMA = f"{CONTRACT} string, {PSC} string, {NAICS} string, score double"


def suggest_pairs(footprints: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each vehicle's top pairs outside its footprint, per ``method``.

    The methods are the similarity model and an unweighted popularity baseline. Popularity also
    breaks the model's ties, so a vehicle with no neighbors still gets recommendations.
    ``footprints`` should already be materialized.
    """
    popularity = materialize(
        footprints.groupBy(*PAIR).agg(F.count("*").alias("sellers"))
    )
    baseline = materialize(_recommend_by_popularity(footprints, popularity, top_k))
    # A pair that no neighbor sells is scored on popularity alone, so it can only reach the top k
    # if it is also in the baseline's top k.
    scored = _recommend_by_neighbors(footprints, popularity, top_k).unionByName(
        baseline
    )
    model_scores = scored.groupBy(CONTRACT, *PAIR).agg(F.max("score").alias("score"))
    candidates = model_scores.withColumn("method", F.lit(MODEL)).unionByName(
        baseline.withColumn("method", F.lit(BASELINE))
    )
    ranked = top_per_group(
        candidates, ["method", CONTRACT], [F.desc("score"), *PAIR], top_k
    )
    return ranked.select("method", CONTRACT, "place", *PAIR)


def _recommend_by_popularity(
    footprints: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return the most popular pairs outside each vehicle's footprint.

    Only ranks up to the footprint size plus ``top_k`` can qualify, so the rest are skipped.
    """
    ranked = running_total(
        popularity, [], F.struct(-F.col("sellers"), PSC), PAIR, F.lit(1)
    )
    rank = F.explode(F.sequence(F.lit(1), F.col("count") + top_k)).alias("running")
    candidates = footprints.groupBy(CONTRACT).count().select(CONTRACT, rank)
    new_pairs = candidates.join(ranked, "running").join(
        footprints, [CONTRACT, *PAIR], "left_anti"
    )
    top_pairs = top_per_group(new_pairs, [CONTRACT], ["running"], top_k)
    return top_pairs.select(
        CONTRACT, *PAIR, F.col("sellers").cast("double").alias("score")
    )


def _recommend_by_neighbors(
    footprints: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return each vehicle's top new pairs per slice, among those that its neighbors sell."""
    num_vehicles, num_rows = footprints.agg(
        F.approx_count_distinct(CONTRACT), F.count("*")
    ).first()
    num_blocks = bucket_count(num_vehicles, VEHICLES_PER_BLOCK)
    num_slices = bucket_count(num_rows, VOTES_PER_SLICE)

    def score_tile(neighbors: pd.DataFrame, votes: pd.DataFrame) -> pd.DataFrame:
        by_pair = votes.groupby(PAIR)
        pair_ids = by_pair.ngroup().to_numpy()
        seller_counts = by_pair["sellers"].first()
        pairs_by_vehicle = {
            vehicle: pair_ids[rows]
            for vehicle, rows in votes.groupby("other").indices.items()
        }
        candidates = []
        for contract, group in neighbors.groupby(CONTRACT):
            neighbor_pairs = [pairs_by_vehicle[neighbor] for neighbor in group["other"]]
            weights = np.repeat(
                group["weight"].to_numpy(), list(map(len, neighbor_pairs))
            )
            scores = np.bincount(
                np.concatenate(neighbor_pairs), weights, len(seller_counts)
            )
            scores += seller_counts.to_numpy()
            scores[pairs_by_vehicle.get(contract, [])] = 0
            top_scores = pd.Series(scores, seller_counts.index).nlargest(
                top_k, keep="first"
            )
            candidates += [
                (contract, *codes, score)
                for codes, score in top_scores.items()
                if score
            ]
        return pd.DataFrame(candidates)

    similarity = F.col("similarity")
    neighbors = materialize(
        jaccard_similarities(footprints).select(
            CONTRACT,
            "other",
            F.floor(similarity * similarity * _WEIGHT_SCALE).alias("weight"),
            hash_bucket(num_blocks, CONTRACT).alias("block"),
        )
    )
    votes = footprints.withColumnRenamed(CONTRACT, "other")
    slice_id = hash_bucket(num_slices, *PAIR)
    # Each tile receives only the neighbors with pairs in its slice, and only those neighbors' pairs.
    tile_neighbors = neighbors.join(
        votes.select("other", slice_id.alias("slice")).distinct(), "other"
    )
    neighbor_blocks = neighbors.select(
        "other", F.col("block").alias("voter_block")
    ).distinct()
    tile_votes = (
        votes.join(popularity, PAIR)
        .join(neighbor_blocks, "other")
        .withColumn("slice", slice_id)
    )
    tiles = tile_neighbors.groupBy("block", "slice").cogroup(
        tile_votes.groupBy("voter_block", "slice")
    )
    return tiles.applyInPandas(score_tile, _CANDIDATE_SCHEMA)


def hits(suggestions: DataFrame, later_footprints: DataFrame) -> DataFrame:
    """Count the model and baseline recommendations that the vehicles later sold."""

    def count_hits(method: str) -> Column:
        return F.count_if(F.col("method") == method)

    matched = suggestions.join(later_footprints, [CONTRACT, *PAIR])
    return matched.agg(
        count_hits(MODEL).alias("hits"), count_hits(BASELINE).alias("baseline_hits")
    )
