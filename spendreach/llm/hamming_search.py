"""Exact nearest-neighbour search over binary codes using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing"
(2014). Codes are hash-partitioned into shards of bounded size. A task indexes one shard and
searches it for one block of queries, and Spark merges the shard results into a top k per query.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spendreach.llm.batches import lengths_to_offsets, ranges
from spendreach.operators.ranking import top_per_group
from spendreach.operators.tiles import bucket_count, hash_bucket, explode_buckets
from spendreach.sources.scratch import materialize

SHARD_ROWS = 2**20
BLOCK_ROWS = 2**15

_TASKS_PER_CORE = 4
_NEIGHBOR_SCHEMA = "query_id long, query_code binary, neighbor_id long, distance int"


def binarize_vector(vector: Column | str) -> Column:
    """Encode a vector as one bit per component, most significant first, set if it is positive.

    Null and NaN components, and the padding bits in the last byte, are 0. A null or empty vector
    has a null code.
    """

    def encode_hex_byte(start: Column) -> Column:
        bits = F.transform(
            F.slice(vector, start, 8), lambda x: F.when((x > 0) & ~F.isnan(x), "1")
        )
        return F.lpad(
            F.conv(F.rpad(F.array_join(bits, "", "0"), 8, "0"), 2, 16), 2, "0"
        )

    starts = F.sequence(F.lit(1), F.size(vector), F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(starts, encode_hex_byte), "")),
    )


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the ``k`` corpus rows nearest to each query by Hamming distance.

    Both tables have an integer ``id`` and a binary ``code``. Returns ``query_id``, a 1-based
    ``rank``, ``neighbor_id`` and ``distance``; ties go to the smaller id, and a query that is in
    the corpus matches itself. Only codes of equal length are compared, so a query may get fewer
    rows or none. Rows without an id or a code are dropped, and duplicate rows count once. An id
    with several codes counts once per code.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_select_valid_codes(queries))
    # Among rows with the same code, only the k with the smallest ids can appear in a result.
    corpus = materialize(
        top_per_group(_select_valid_codes(corpus), ["code"], ["id"], k).drop("place")
    )
    num_blocks = bucket_count(queries.count(), block_rows)
    num_cores = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        bucket_count(corpus.count(), shard_rows), bucket_count(num_cores, num_blocks)
    )

    def repartition_and_group(df: DataFrame) -> GroupedData:
        # Groups are small but compute-heavy. By default, Spark would coalesce many into one task.
        group_keys = ["width", "shard", "block"]
        return df.repartition(_TASKS_PER_CORE * num_cores, *group_keys).groupBy(
            *group_keys
        )

    query_blocks = queries.withColumn("block", hash_bucket(num_blocks, "id", "code"))
    corpus_shards = corpus.withColumn("shard", hash_bucket(num_shards, "code"))
    candidates = (
        repartition_and_group(
            query_blocks.withColumn("shard", explode_buckets(num_shards))
        )
        .cogroup(
            repartition_and_group(
                corpus_shards.withColumn("block", explode_buckets(num_blocks))
            )
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), _NEIGHBOR_SCHEMA
        )
    )
    top_k = top_per_group(
        candidates, ["query_id", "query_code"], ["distance", "neighbor_id"], k
    )
    return top_k.select(
        "query_id", F.col("place").alias("rank"), "neighbor_id", "distance"
    )


def _select_valid_codes(df: DataFrame) -> DataFrame:
    codes = df.select(F.col("id").cast("long"), "code", F.length("code").alias("width"))
    return codes.filter(F.col("id").isNotNull() & (F.col("width") > 0)).distinct()


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    k = min(k, len(shard))
    rows, distances = np.empty((2, len(queries), k), np.int32)
    shard = shard.sort_by("id")
    if rows.size:
        find_nearest = partial(MultiIndex(_to_code_matrix(shard)).nearest, k=k)
        rows[:], distances[:] = zip(*map(find_nearest, _to_code_matrix(queries)))
    query_rows = queries.take(np.repeat(np.arange(len(queries)), k))
    columns = [
        query_rows["id"],
        query_rows["code"],
        shard["id"].take(rows.ravel()),
        distances.ravel(),
    ]
    return pa.table(columns, ["query_id", "query_code", "neighbor_id", "distance"])


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["code"].to_numpy()), np.uint8).reshape(
        len(table), -1
    )


class _SegmentIndex:
    """A hash table mapping each value of one code segment to the rows with that value."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray) -> None:
        self._bytes = bits // 8
        self._masks = (1 << bits % 8).astype(np.uint8)
        values = self._values(codes)
        all_values = np.arange(2 ** len(bits))
        self._rows = np.argsort(values)
        self._offsets = lengths_to_offsets(
            np.bincount(values, minlength=len(all_values))
        )
        popcounts = np.bitwise_count(all_values)
        self._flips = [
            all_values[popcounts == radius] for radius in range(len(bits) + 1)
        ]

    def _values(self, codes: np.ndarray) -> np.ndarray:
        packed = np.packbits(
            codes[..., self._bytes] & self._masks, axis=-1, bitorder="little"
        )
        return packed @ 256 ** np.arange(packed.shape[-1])

    def rows_at(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the rows that differ from ``code`` in exactly ``radius`` of this segment's bits."""
        probes = self._values(code) ^ self._flips[radius]
        starts = self._offsets[probes]
        return self._rows[ranges(starts, self._offsets[probes + 1] - starts)]


class MultiIndex:
    """An index over codes (rows of a byte matrix) with one hash table per disjoint bit segment."""

    def __init__(self, codes: np.ndarray) -> None:
        bits = np.arange(8 * codes.shape[1])
        # Segments of about log2(rows) bits leave about one row in each bucket.
        segments = np.array_split(
            bits, ceil(len(bits) / max(len(codes).bit_length(), 4))
        )
        self._codes = codes
        self._segments = [_SegmentIndex(codes, segment) for segment in segments]

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest rows and their distances; ties go to the earlier row.

        Each step increases one segment's search radius by one bit. Any row unvisited after step
        ``n`` has a total distance above ``n``, so the search ends once ``k`` rows are within ``n``.
        """
        visited = np.zeros(len(self._codes), bool)
        rows = distances = np.empty(0, np.int64)
        for covered_radius in count():
            radius, segment = divmod(covered_radius, len(self._segments))
            new_rows = self._segments[segment].rows_at(code, radius)
            new_rows = new_rows[~visited[new_rows]]
            visited[new_rows] = True
            new_distances = np.bitwise_count(self._codes[new_rows] ^ code).sum(
                axis=1, dtype=np.int64
            )
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate([distances, new_distances])
            if np.count_nonzero(distances <= covered_radius) >= k or len(rows) == len(
                visited
            ):
                break
        top_k = np.argsort(distances * len(visited) + rows)[:k]
        return rows[top_k], distances[top_k]
