"""Link 64-bit fingerprints within a small Hamming distance using exact, tiled comparison.

A tile holds a bounded number of fingerprints with the same population count (popcount). The Hamming
distance between two fingerprints is at least their popcount difference, so tiles are paired only if
their popcounts are within the radius. Paired tiles are compared exhaustively with XOR and popcount.

On its own, this is quadratic in the corpus size. A large corpus is therefore first hashed into
overlapping buckets of bounded size, such that any two fingerprints within the radius share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.llm.components import find_local_components
from spendreach.operators.joins import LookupTable
from spendreach.operators.tiles import bucket_count
from spendreach.sources.scratch import materialize

FINGERPRINT_BITS = 64
TILE_ROWS = 4096
BUCKET_ROWS = 2**16

# Rows of one tile compared against the other tile at a time, sized to stay within the CPU cache.
_STRIP_ROWS = 16


def build_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_rows: int = TILE_ROWS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be materialized, with distinct ``long`` values in ``fingerprint``. Each
    tile pair's matches are reduced to a forest, so a cluster of near duplicates yields edges in
    proportion to its size.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")

    def compare_pairs(tile_pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tile_pairs:
            for left, right in zip(batch["host"], batch["guest"]):
                nodes, roots = _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                yield pa.record_batch({"node": nodes, "centre": roots}).filter(
                    nodes != roots
                )

    buckets = _explode_buckets(bucket_count(fingerprints.count(), bucket_rows), radius)
    # The blocking key encodes bucket and popcount, spaced so the radius never spans two buckets.
    blocking_key = (
        F.col("section") * 2 * FINGERPRINT_BITS + F.bit_count("fingerprint")
    ).alias("shelf")
    keyed = fingerprints.withColumn("section", buckets).select(
        "fingerprint", blocking_key
    )
    return _build_tile_pairs(keyed, radius, tile_rows).mapInArrow(
        compare_pairs, "node long, centre long"
    )


def _explode_buckets(num_buckets: int, radius: int) -> Column:
    """Return a column that explodes a fingerprint into one row per bucket it belongs to.

    If the bits are split into ``radius + m`` blocks, fingerprints within the radius agree on at
    least ``m`` of them. So for each combination of ``m`` blocks, fingerprints are bucketed by a
    hash of those bits.
    """
    blocks = radius + 1
    while (
        blocks < FINGERPRINT_BITS
        and 2 ** (FINGERPRINT_BITS * (blocks - radius) // blocks) < num_buckets
    ):
        blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, blocks))
        for start in range(blocks)
    ]
    buckets = []
    for masks in combinations(block_masks, blocks - radius):
        masked_bits = F.col("fingerprint").bitwiseAND(
            int(np.uint64(sum(masks)).view(np.int64))
        )
        buckets.append(
            F.pmod(F.xxhash64(masked_bits), num_buckets) + len(buckets) * num_buckets
        )
        if len(buckets) >= num_buckets:
            # Replication would cost more comparisons than it saves, so use a single bucket.
            return F.lit(0)
    return F.explode(F.array(*buckets))


def _build_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return the ``host`` (left) and ``guest`` (right) fingerprints of each candidate tile pair."""
    key, tile = F.col("shelf"), F.col("tile")
    tile_counts = LookupTable(
        fingerprints.groupBy(key).agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    )
    left_tiles = materialize(
        tile_counts.join_to(fingerprints, "shelf")
        .groupBy(
            key, F.pmod(F.xxhash64("fingerprint", key), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("host"))
    )
    right_tiles = left_tiles.toDF("own_shelf", "own_tile", "guest")
    candidate_keys = F.explode(F.sequence("own_shelf", F.col("own_shelf") + radius))
    first_tile = F.when(key == F.col("own_shelf"), F.col("own_tile")).otherwise(0)
    return (
        tile_counts.join_to(right_tiles.withColumn("shelf", candidate_keys), "shelf")
        .withColumn("tile", F.explode(F.sequence(first_tile, F.col("tiles") - 1)))
        .join(left_tiles.hint("merge"), ["shelf", "tile"])
        .select("host", "guest")
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the connected components of the matches between two tiles, as nodes and their roots.

    Each left fingerprint is linked to its first match on the right. Its other matches are listed
    only if they merge separate components, so a cluster of near duplicates costs little more than
    unrelated fingerprints do.
    """
    left_bits = left.view(np.uint64)
    right_bits = right.view(np.uint64)
    indices = np.arange(len(right), dtype=np.min_scalar_type(len(right)))
    roots = indices  # For each right fingerprint, the lowest index known to be in its component.
    edges = []
    for start in range(0, len(left), _STRIP_ROWS):
        distances = np.bitwise_count(
            left_bits[start : start + _STRIP_ROWS, None] ^ right_bits
        )
        if distances.min() > radius:
            continue
        matched_rows = np.flatnonzero(distances.min(axis=1) <= radius)
        is_match = distances[matched_rows] <= radius
        match_roots = roots[is_match.argmax(axis=1)]
        edges.append((left[start + matched_rows], right[match_roots]))

        cross_edges = np.flatnonzero(is_match & (roots != match_roots[:, None]))
        if len(cross_edges):
            rows, columns = np.divmod(cross_edges, len(right))
            old_roots, new_roots = find_local_components(
                match_roots[rows], roots[columns]
            )
            root_mapping = indices.copy()
            root_mapping[old_roots] = new_roots
            roots = root_mapping[roots]
    is_child = roots != indices
    edges.append((right[is_child], right[roots[is_child]]))
    return find_local_components(*np.concatenate(edges, axis=1))
