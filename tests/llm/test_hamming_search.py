"""Tests for exact nearest neighbor search over binary codes by Hamming distance."""

import math
from random import Random

import numpy as np
import pytest

from spendreach.llm import hamming_search, jobs
from spendreach.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbors,
    binarize_vector,
)
from spendreach.sources.tables import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, connect_duckdb


def create_codes_df(spark, rows):
    return create_local_dataframe(spark, rows, "id long, code binary")


def reference_nearest_neighbors(queries, corpus, k):
    neighbors = []
    for query_id, query in set(queries):
        candidates = (
            (code_id, int(code.hex(), 16))
            for code_id, code in set(corpus)
            if len(code) == len(query)
        )
        ranked = sorted(
            ((int(query.hex(), 16) ^ code).bit_count(), code_id)
            for code_id, code in candidates
        )
        neighbors += [
            (query_id, i + 1, code_id, distance)
            for i, (distance, code_id) in enumerate(ranked[:k])
        ]
    return neighbors


@pytest.mark.parametrize(
    ("rows", "width"), [(1, 1), (3, 3), (700, 1), (5000, 8), (300, 33)]
)
def test_multi_index_matches_linear_scan(rows, width):
    rng = np.random.default_rng(rows)
    codes = rng.integers(256, size=(rows, width), dtype=np.uint8)
    index = MultiIndex(codes)
    for query in [
        codes[0],
        ~codes[0],
        *rng.integers(256, size=(20, width), dtype=np.uint8),
    ]:
        distances = np.unpackbits(codes ^ query, axis=1).sum(axis=1)
        expected = np.argsort(distances, kind="stable")[:7]
        np.testing.assert_array_equal(
            index.nearest(query, 7), [expected, distances[expected]]
        )


def test_search_radius_expands_only_as_needed(monkeypatch):
    codes = np.random.default_rng(0).integers(256, size=(50_000, 8), dtype=np.uint8)
    codes[1] = codes[0] ^ np.array([3, 0, 1, 0, 1, 0, 1, 0], np.uint8)
    radii = []
    original_rows_at = hamming_search._SegmentIndex.rows_at

    def spy_rows_at(segment, code, radius):
        radii.append(radius)
        return original_rows_at(segment, code, radius)

    monkeypatch.setattr(hamming_search._SegmentIndex, "rows_at", spy_rows_at)
    np.testing.assert_array_equal(
        MultiIndex(codes).nearest(codes[0], 2), [[0, 1], [0, 5]]
    )
    assert radii == [0, 0, 0, 0, 1, 1]


def test_matches_brute_force_with_shards_blocks_and_skewed_codes(spark):
    rng = Random(0)
    corpus = [(n, rng.randbytes(2) if n % 3 else b"ab") for n in range(1500)]
    queries = [*corpus[::50], (-1, b"ac")]
    result_df = find_nearest_neighbors(
        create_codes_df(spark, queries),
        create_codes_df(spark, corpus),
        5,
        90,
        block_rows=8,
    )
    assert_rows_equal(result_df, reference_nearest_neighbors(queries, corpus, 5))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_code_rows = [(5, b"x" * 500), (6, b"x" * 499 + b"y")]
    valid_rows = [
        (1, b"a"),
        (1, b"a"),
        (2, b"a"),
        (2, b"b"),
        (3, b"ab"),
        *long_code_rows,
    ]
    invalid_rows = [(None, b"a"), (7, None), (8, b"")]
    codes_df = with_conflicting_columns(
        create_codes_df(spark, valid_rows + invalid_rows), "shard"
    )
    assert_rows_equal(
        find_nearest_neighbors(codes_df, codes_df),
        reference_nearest_neighbors(valid_rows, valid_rows, 10),
    )
    assert find_nearest_neighbors(codes_df, create_codes_df(spark, [])).isEmpty()
    assert find_nearest_neighbors(create_codes_df(spark, []), codes_df).isEmpty()


def test_binarizes_vectors_by_sign(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, math.nan, math.inf, -0.0, 2.0, 3.0],
        [-1.0],
        [],
        None,
    ]
    vectors_df = create_local_dataframe(
        spark, [(vector,) for vector in vectors], "vector array<float>"
    )
    codes = [row[0] for row in vectors_df.select(binarize_vector("vector")).collect()]
    assert codes == [bytes([0b10000101, 0b10000000]), b"\0", None, None]


def test_full_recall_on_sample_embeddings(spark, large_sample_dir):
    vectors = (
        connect_duckdb(large_sample_dir)
        .execute("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    corpus = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = reference_nearest_neighbors(
        [row for row in corpus if row[0] % 100 == 0], corpus, 10
    )
    assert_rows_equal(jobs.nearest_embeddings(spark, large_sample_dir), expected)
