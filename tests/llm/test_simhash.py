"""Tests for SimHash fingerprints, tiled Hamming comparison and near-duplicate grouping."""

import re
from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendreach.llm import hamming_tiles, jobs
from spendreach.llm.components import connected_components
from spendreach.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from spendreach.operators.joins import BROADCAST_SETTING
from spendreach.sources.scratch import materialize
from spendreach.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    reference_connected_components,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb, settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_random_bits(rng, value, num_bits):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \v",
        "One",
        "a b c",
        "A\tb\r\nc  D",
        "a b c d e",
        "É İ x\x1fy z w v",
    ]
    texts += ["to be " * 9 + "or not", generate_text(1, 70_000)]
    actual = (
        create_documents_df(spark, enumerate(texts))
        .select(fingerprint("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        to_signed_int64(reference_simhash(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("radius", "tile_rows", "section_rows"),
    [(4, 999, 999), (4, 7, 999), (4, 5, 40), (1, 9, 9)],
)
def test_tiled_comparison_matches_brute_force_components(
    spark, radius, tile_rows, section_rows
):
    rng = Random(0)
    fingerprints = [
        0,
        -1,
        15,
        31 << 20,
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(60)),
    ]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(rng, rng.choice(fingerprints), rng.randint(1, 6))
        )
    fingerprints_df = create_local_dataframe(
        spark, [(fp,) for fp in set(fingerprints)], "fingerprint long"
    )
    edges = hamming_tiles.build_similarity_edges(
        fingerprints_df, radius, tile_rows, section_rows
    ).collect()
    expected = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    assert reference_connected_components(fingerprints, edges) == expected


@pytest.mark.parametrize("loose_bits", [10, 18, 24, 30])
def test_dense_near_duplicates_reduce_to_spanning_forest(loose_bits):
    fingerprints = Random(loose_bits).sample(range(2**loose_bits), 700)
    left_tile = fingerprints[:400]
    right_tile = fingerprints[400:]
    pairs = [(a, b) for a in left_tile for b in right_tile if (a ^ b).bit_count() <= 4]
    nodes, roots = hamming_tiles._compare_tiles(
        np.array(left_tile), np.array(right_tile), 4
    )
    assert len(nodes) <= len(fingerprints)
    assert reference_connected_components(
        fingerprints, zip(nodes, roots)
    ) == reference_connected_components(fingerprints, pairs)


def test_pairs_only_tiles_with_popcounts_within_radius(spark):
    rows = [(2**popcount - 1, popcount) for popcount in (0, 4, 5, 10)]
    bucketed_df = create_local_dataframe(spark, rows, "fingerprint long, shelf int")
    tile_pairs_df = hamming_tiles._build_tile_pairs(bucketed_df, radius=4, tile_rows=9)
    popcount_pairs = [
        (row.guest[0].bit_count(), row.host[0].bit_count())
        for row in tile_pairs_df.collect()
    ]
    assert sorted(popcount_pairs) == [(0, 0), (0, 4), (4, 4), (4, 5), (5, 5), (10, 10)]


@pytest.mark.parametrize(
    ("wanted", "copies"), [(5, 1), (1000, 5), (10**6, 15), (10**8, 35)]
)
def test_similar_fingerprints_share_a_bucket_at_any_scale(spark, wanted, copies):
    rng = Random(wanted)
    fingerprints = [to_signed_int64(rng.getrandbits(64)) for _ in range(300)]
    rows = [
        (n, fp)
        for n, original in enumerate(fingerprints)
        for fp in (original, flip_random_bits(rng, original, 4))
    ]
    fingerprints_df = create_local_dataframe(spark, rows, "pair int, fingerprint long")
    bucketed_df = fingerprints_df.select(
        "pair", hamming_tiles._explode_buckets(wanted, 4).alias("section")
    )
    assert bucketed_df.count() == len(rows) * copies
    shared_buckets_df = (
        bucketed_df.groupBy("pair", "section").count().filter(F.col("count") == 2)
    )
    assert shared_buckets_df.select("pair").distinct().count() == len(fingerprints)


def test_finds_all_injected_edges_across_many_buckets(spark):
    rng = Random(0)
    fingerprints = [
        to_signed_int64(rng.getrandbits(64))
        for _ in range(6 * hamming_tiles.BUCKET_ROWS)
    ]
    injected_pairs = [
        (fp, flip_random_bits(rng, fp, 1 + n % 5))
        for n, fp in enumerate(fingerprints[:5000])
    ]
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints + [b for _, b in injected_pairs]})
    )
    edges = hamming_tiles.build_similarity_edges(
        materialize(fingerprints_df), 4
    ).collect()
    expected = [
        pair
        for pair in injected_pairs
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 4
    ]
    assert (
        set(map(frozenset, edges)) == set(map(frozenset, expected))
        and len(expected) == 4000
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(0)
    edges = [
        *pairwise(range(300)),
        *((1000, -leaf) for leaf in range(1, 300)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    components = defaultdict(list)
    for row in connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), 60
    ).collect():
        components[row.component].append(row.node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, components.values())) == reference_connected_components(
        nodes, edges
    )
    assert sum(map(len, components.values())) == len(nodes)


@pytest.fixture
def copied(spark):
    """Return documents where a third share one text, ID 50 has two texts, and a duplicate has a null ID."""
    base_text = generate_text(1, 3000)
    rows = [(n, base_text.upper()) for n in range(10, 20)] + [
        (7, f"{base_text} extra"),
        (None, base_text),
    ]
    rows += [(n, generate_text(n, 50)) for n in range(50, 60)] + [
        (50, generate_text(2, 50)),
        (61, generate_text(2, 50)),
    ]
    return with_conflicting_columns(
        create_documents_df(spark, rows + edge_case_rows()), "component_id"
    )


def test_groups_duplicates_and_edge_case_rows(copied):
    expected = [(n, 7, 12) for n in (*range(10, 20), 7, None)]
    expected += [(n, n, 1) for n in (*range(50, 60), 9003, None)]
    expected += [(50, 50, 2), (61, 50, 2), (9004, 9004, 2), (9004, 9004, 2)]
    expected += [(n, 9000, 4) for n in (9000, 9001, 9002, None)]
    assert_rows_equal(find_near_duplicate_groups(copied).drop("fingerprint"), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_deduplication_keeps_one_row_per_group(spark, copied, broadcast_bytes):
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        deduplicated_rows = drop_near_duplicates(copied).collect()
    assert_columns_preserved(deduplicated_rows)
    expected = (7, *range(50, 60), 50, 9000, 9003, 9004, None)
    assert_rows_equal(
        [(row.doc_id,) for row in deduplicated_rows], [(doc_id,) for doc_id in expected]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = (
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    ids_by_fingerprint = defaultdict(list)
    for doc_id, text in texts:
        ids_by_fingerprint[reference_simhash(text)].append(doc_id)
    expected = []
    for component in reference_connected_components(
        ids_by_fingerprint, find_pairs_within_radius(ids_by_fingerprint, 4)
    ):
        members = [
            (doc_id, f"{fp:016x}")
            for fp in component
            for doc_id in ids_by_fingerprint[fp]
        ]
        expected += [(*member, min(members)[0], len(members)) for member in members]
    assert_rows_equal(jobs.near_duplicates(spark, sample_dir), expected)
