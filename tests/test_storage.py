"""Tests for schema enforcement, table writes, the scratch directory and versioned tables."""

import time
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendreach.functions.dates import TESTING_PERIOD
from spendreach.operators.merging import (
    append_new_rows,
    find_candidate_files,
    merge_into,
)
from spendreach.plans import addressable, archive, keys, supplier_types
from spendreach.schema import (
    ACTION_ID,
    ACTIONS,
    AMOUNT,
    REPORTED_ACTIONS,
    LEGACY_COLUMNS,
    NAICS,
    DATE_SIGNED,
)
from spendreach.sources import files, scratch, tables, versioned
from spendreach.sources.tables import create_local_dataframe, read_table, write_table
from spendreach.sources.versioned import VersionedTable
from spendreach.streaming.feeds import AppendOnlyTable
from tests.support import (
    make_action,
    assert_rows_equal,
    settings,
    read_output_table,
    write_tables,
)


def test_missing_column_fails_job(spark, worked_dir, output_dir):
    write_table(
        read_table(spark, worked_dir, ACTIONS).drop(NAICS), output_dir, ACTIONS.name
    )
    with pytest.raises(ValueError, match=NAICS):
        addressable.addressable_spend(spark, output_dir)


def test_period_filter_uses_date_signed_not_fiscal_year_column(
    spark, worked_dir, output_dir
):
    actions_df = read_table(spark, worked_dir, ACTIONS).withColumn(
        "fiscal_year", F.lit(1999)
    )
    write_table(actions_df, output_dir, ACTIONS.name)
    assert_rows_equal(
        addressable.addressable_spend(spark, output_dir), [("A", 2, 305), ("B", 1, 65)]
    )


def test_read_table_casts_parquet_to_declared_schema(spark, worked_dir, output_dir):
    actions_df = read_table(spark, worked_dir, ACTIONS).limit(1)
    mismatched_df = actions_df.select(
        *reversed(actions_df.columns), F.lit(0).alias("extra")
    ).withColumns(
        {
            DATE_SIGNED: F.lit("2016/01/05 10:00"),
            AMOUNT: F.lit("7.125"),
            NAICS: F.lit(541611),
        }
    )
    write_table(mismatched_df, output_dir, ACTIONS.name)
    result_df = read_table(spark, output_dir, ACTIONS)
    assert result_df.dtypes == actions_df.dtypes
    expected = [(date(2016, 1, 5), Decimal("7.13"), "541611")]
    assert_rows_equal(result_df.select(DATE_SIGNED, AMOUNT, NAICS), expected)


def test_year_partitions_are_directly_readable_and_overwritten_on_rerun(
    spark, awkward_dir, output_dir
):
    ranges_df = archive.fiscal_year_slices(spark, awkward_dir, output_dir=output_dir)
    row_count = ranges_df.filter("fiscal_year = 2016").first().row_count
    partition_df = spark.read.parquet(
        f"{output_dir}/legacy_slices.parquet/fiscal_year=2016"
    )
    assert set(partition_df.columns) >= set(LEGACY_COLUMNS)
    assert partition_df.count() == spark.table("fy2016").count() == row_count > 0

    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        archive.fiscal_year_slices(
            spark, awkward_dir, period=TESTING_PERIOD, output_dir=output_dir
        )
    assert read_output_table(spark, output_dir, "legacy_slices").count() == row_count


@pytest.mark.parametrize("way", ["written", "replaced", "appended"])
def test_partitioned_write_does_not_buffer_all_task_rows(spark, output_dir, way):
    def count_part_files():
        return len(list(Path(output_dir).rglob("part-*.parquet")))

    def generate_batches(_):
        multi_year_batch = pa.record_batch(
            {"begun": [0] * 30_000, "fiscal_year": [2016, 2014, 2015] * 10_000}
        )
        yield from [multi_year_batch, multi_year_batch]
        deadline = time.monotonic() + 10
        while count_part_files() < 3 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"begun": [count_part_files()], "fiscal_year": [2016]})

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "begun long, fiscal_year long"
    )
    if way == "written":
        write_table(df, output_dir, "years", by_year=True)
    elif way == "replaced":
        tables.overwrite_year_partitions(df, output_dir, "years")
    else:
        AppendOnlyTable(spark, f"{output_dir}/years.parquet", "fiscal_year").append(
            df, 0
        )
    counts_df = (
        read_output_table(spark, output_dir, "years")
        .groupBy("fiscal_year", "begun")
        .count()
    )
    assert_rows_equal(
        counts_df,
        [(2014, 0, 20_000), (2015, 0, 20_000), (2016, 0, 20_000), (2016, 3, 1)],
    )


def test_write_keeps_all_rows_when_partitions_exceed_open_file_limit(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_OPEN_FILES", 3)
    year = F.nullif(F.col("id") % 7, F.lit(0))
    df = spark.range(70, numPartitions=1).withColumn("fiscal_year", year)
    assert_rows_equal(write_table(df, output_dir, "years", by_year=True), df)


@pytest.mark.parametrize("own", [{}, {"spark.sql.maxConcurrentOutputFileWriters": 5}])
def test_failed_partitioned_write_restores_session_config(spark, output_dir, own):
    failing_df = spark.range(4).filter(F.assert_true(F.col("id") < 3).isNull())
    with settings(spark, own):
        original_conf = spark.conf.getAll
        with pytest.raises(Exception, match="is not true"):
            write_table(
                failing_df.withColumn("fiscal_year", F.col("id")),
                output_dir,
                "years",
                True,
            )
        assert spark.conf.getAll == original_conf


def test_externally_written_table_is_not_overwritten(spark, output_dir):
    spark.range(3).write.parquet(f"{output_dir}/theirs.parquet")
    with pytest.raises(FileExistsError, match="left alone"):
        write_table(spark.range(1), output_dir, "theirs")
    assert read_output_table(spark, output_dir, "theirs").count() == 3


def test_set_aside_breakdown_reads_stored_summary(spark, worked_dir, output_dir):
    supplier_types.build_obligation_summary(spark, worked_dir, output_dir=output_dir)
    breakdown_df = supplier_types.set_aside_breakdown(
        spark, output_dir, contracts=["B"], table="obligation_summary"
    )
    assert_rows_equal(
        breakdown_df.filter("NOT (wo OR vo OR eighta)").select("obligations"),
        [(45,), (45,)],
    )


def test_stored_pool_is_priced_without_rebuilding(spark, tmp_path, output_dir):
    training_dir = write_tables(
        tmp_path / "past", contract_actions=[make_action(1, "2015-01-05", "A")]
    )
    market_dir = write_tables(
        tmp_path / "now", contract_actions=[make_action(2, "2016-01-05", dollars=7)]
    )
    keys.addressability_pool(spark, training_dir, output_dir=output_dir)
    priced_df = keys.key_values(spark, market_dir, pool_dir=output_dir)
    assert_rows_equal(priced_df.select("key_value"), [(7,)] + [(0,)] * 7)
    pool_path = f"{output_dir}/key_pool.parquet"
    assert_rows_equal(
        keys.price_supplied_pool(spark, market_dir, pool_path=pool_path), priced_df
    )
    matrix_df = keys.value_matrix_wide(spark, market_dir, pool_dir=output_dir)
    assert_rows_equal(matrix_df, [("A", 1, 0, 0, 0, 7, 0, 0, 0, 0)])


def test_scope_cleans_up_only_its_own_scratch_data(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_file = scratch.materialize(spark.range(3)).inputFiles()[0]
        assert urlparse(
            scratch.get_checkpoint_dir(spark)
        ).path in scoped_file and files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_read_from_session_config():
    session = SimpleNamespace(
        sparkContext=None, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def table(spark, output_dir):
    """Return a versioned table with IDs 0 to 29 split across three files."""
    ids_df = spark.range(30, numPartitions=3)
    versioned_table = VersionedTable(spark, output_dir, ids_df.schema, ranged_by="id")
    versioned_table.commit(ids_df)
    return versioned_table


def test_merge_rewrites_only_files_with_updated_keys(spark, table):
    original_files = set(table.files)
    snapshot_df = table.read()
    merge_into(
        table,
        spark.range(12, 14),
        ["id"],
        lambda target_df, updates_df: target_df.subtract(updates_df),
    )
    assert len(original_files - set(table.files)) == 1
    assert VersionedTable(spark, table.path).read().count() == 28
    assert snapshot_df.count() == 30


@pytest.mark.parametrize(
    ("ids", "lows"), [([3, 29, 99], [0, 20]), ([-1, 30], []), ([19], [10])]
)
def test_candidate_files_are_pruned_by_key_range(spark, table, ids, lows):
    candidate_files = find_candidate_files(
        table, create_local_dataframe(spark, [(key,) for key in ids], "id long")
    )
    assert sorted(table.ranges[name][0] for name in candidate_files) == lows


def test_late_rows_do_not_widen_key_ranges_of_new_files(spark, table):
    append_new_rows(table, spark.range(-1, 40, numPartitions=1))
    assert sorted(table.ranges.values()) == [
        [-1, -1],
        [0, 9],
        [10, 19],
        [20, 29],
        [30, 39],
    ]
    assert_rows_equal(table.read(), spark.range(-1, 40))


def test_retire_deletes_only_superseded_files_from_same_writer(spark, table):
    previous_run_files = set(table.files)
    reopened_table = VersionedTable(spark, table.path, table.schema)
    committed_files = []
    for _ in range(3):
        reopened_table.commit(
            spark.range(5, numPartitions=1), reopened_table.file_names
        )
        reopened_table.retire(grace=1)
        committed_files += reopened_table.files
    assert set(
        map(str, Path(table.path).rglob("*.parquet"))
    ) == previous_run_files | set(committed_files[1:])


def test_small_files_are_compacted_when_count_exceeds_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MOST_SMALL_FILES", 3)
    table.compact()
    assert len(table.files) == 3
    table.commit(spark.range(30, 31), batch_id=7)
    table.compact()
    assert len(table.files) == 1 and table.holds(7)
    assert_rows_equal(table.read(), spark.range(31))


def test_failed_commit_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).filter(F.assert_true(F.col("id") < 3).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.commit(failing_df, replacing={Path(file).name for file in table.files})
    assert VersionedTable(spark, table.path).read().count() == 30


def test_commit_from_stale_writer_is_rejected(spark, table):
    stale_writer = VersionedTable(spark, table.path, table.schema)
    table.commit(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.commit(spark.range(5))
    assert VersionedTable(spark, table.path).read().count() == 31
