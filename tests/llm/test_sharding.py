"""Tests for rendezvous-hash sharding."""

import math
import re
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendreach.llm import jobs
from spendreach.llm.sharding import assign_shards, rendezvous_shard, write_shards
from spendreach.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb, get_physical_plan, settings

WEIGHTS = {0: 1.0, 1: 1.0, 5: 2.0, 9: 4.0}
NUM_KEYS = 20_000


def compute_shard_assignments(spark, weights):
    return [
        row[0]
        for row in spark.range(NUM_KEYS)
        .select(rendezvous_shard("id", weights))
        .collect()
    ]


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert_rows_equal([(row.shard, row.slot) for row in rows], expected)


def test_assigns_key_to_shard_with_highest_weighted_score(spark):
    def compute_score(key, shard):
        seed = xxh64_intdigest(struct.pack("<Q", xxh64_intdigest(b"%d" % key, 42)), 42)
        uniform = (
            (xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5
        ) / 2**52
        return -WEIGHTS[shard] / math.log(uniform)

    actual = compute_shard_assignments(spark, WEIGHTS)
    assert actual == [
        max(WEIGHTS, key=lambda shard: compute_score(key, shard))
        for key in range(NUM_KEYS)
    ]
    for shard, size in Counter(actual).items():
        assert size / NUM_KEYS == pytest.approx(WEIGHTS[shard] / 8, abs=0.01)


@pytest.mark.parametrize(
    ("shard", "weight", "moved_share"), [(7, 2.0, 0.2), (0, 3.0, 0.175)]
)
def test_rebalancing_moves_keys_only_to_new_or_upweighted_shard(
    spark, shard, weight, moved_share
):
    before = compute_shard_assignments(spark, WEIGHTS)
    after = compute_shard_assignments(spark, WEIGHTS | {shard: weight})
    target_shards = [new for old, new in zip(before, after) if old != new]
    assert set(target_shards) == {shard}
    assert len(target_shards) / NUM_KEYS == pytest.approx(moved_share, abs=0.01)


@pytest.mark.parametrize("shards", [0, {}, {0: 0.0}, {0: 1.0, 1: math.nan}])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError, match="shard"):
        rendezvous_shard("id", shards)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(n if n % 3 else 7, str(n)) for n in range(900)]
    )
    sharded_df = assign_shards(docs_df, 4, bands=16)
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(sharded_df))
    assert_contiguous_slots(sharded_df.collect())
    assert_rows_equal(assign_shards(docs_df.repartition(7), 4, bands=16), sharded_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_hot_key_slot_assignment_is_spread_across_tasks(spark, broadcast_bytes):
    docs_df = create_documents_df(
        spark, [(n, str(n)) if n % 3 else (None, None) for n in range(6000)]
    )
    spark_conf = {
        BROADCAST_SETTING: broadcast_bytes,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, spark_conf):
        sharded_df = assign_shards(docs_df, 4, crowd_rows=50)
        actual = sharded_df.withColumn("task", F.spark_partition_id()).collect()
        assert_rows_equal(
            assign_shards(docs_df.repartition(7), 4, crowd_rows=50), sharded_df
        )
    assert_contiguous_slots(actual)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 6
    slots = [row.slot for row in actual if row.doc_id is None]
    assert max(slots) - min(slots) + 1 == len(slots) == 2000


@pytest.mark.parametrize("crowd_rows", [1, 100])
def test_handles_edge_case_rows_and_empty_input(spark, crowd_rows):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "shard", "slot"
    )
    actual = assign_shards(docs_df, 3, crowd_rows=crowd_rows).collect()
    assert_columns_preserved(actual)
    assert_contiguous_slots(actual)
    assert len(actual) == len(edge_case_rows())
    assert len({row.shard for row in actual if row.doc_id is None}) == 1
    assert assign_shards(create_documents_df(spark, []), 3).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, output_dir):
    docs_df = create_documents_df(spark, [(doc_id, "text") for doc_id in range(100)])
    write_shards(assign_shards(docs_df, 2), output_dir, rows_per_file=20)
    doc_ids = []
    for file in Path(output_dir).glob("shard=*/part=*/*.parquet"):
        table = pq.ParquetFile(file).read()
        first_slot = 20 * int(file.parent.name[5:])
        assert table["slot"].to_pylist() == list(
            range(first_slot, first_slot + len(table))
        )
        doc_ids += table["doc_id"].to_pylist()
    assert sorted(doc_ids) == list(range(100))


def test_shard_manifest_on_sample_corpus(spark, sample_dir):
    texts = (
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, encode(text) FROM documents")
        .fetchall()
    )
    actual = jobs.shard_assignment(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    assert_contiguous_slots(actual)
    assert {row.shard for row in actual} == set(range(16))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {16}
