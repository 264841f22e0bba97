"""Tests for query plan properties that determine performance on large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from spendreach.operators.joins import BROADCAST_SETTING, lookup_join, salted_join
from spendreach.operators.prepare import with_fiscal_year
from spendreach.plans import (
    addressable,
    archive,
    keys,
    shares,
    strategy,
    supplier_types,
)
from spendreach.schema import PSC
from spendreach.sources.tables import write_table
from tests.support import assert_rows_equal, get_physical_plan, settings, written_plans

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def plan(spark, capsys):
    def capture_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 1000)
    return spark.range(24_000, numPartitions=48).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows for each key from 0 to 249."""
    return spark.range(500).select(
        (F.col("id") % 250).alias("key"), F.col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_rows_equal(
        salted_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salting_distributes_hot_and_null_keys(spark, skewed, lookup):
    with settings(spark, {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": 48}):
        joined_df = salted_join(skewed, lookup.filter("value < 250"), "key", "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, lookup, plan):
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert "Exchange hashpartitioning" not in plan(
            lookup_join(skewed, lookup, "key")
        )
        with settings(spark, {BROADCAST_SETTING: 1000}):
            fallback_plan = plan(lookup_join(skewed, lookup, "key"))
    assert re.search(r"SortMergeJoin \[key\S+ _salt", fallback_plan)


@pytest.mark.parametrize(
    "large",
    [
        "sequence(1, 500)",
        "map(1, array(repeat('a', 5000)))",
        "binary(repeat('a', 5000))",
    ],
)
def test_nested_and_binary_values_count_towards_broadcast_threshold(
    spark, skewed, plan, large
):
    single_row_df = spark.range(1).selectExpr("id AS key", f"{large} AS value")
    with settings(spark, {**FORCE_SHUFFLE_CONF, BROADCAST_SETTING: 1000}):
        assert re.search(
            r"SortMergeJoin \[key\S+ _salt",
            plan(lookup_join(skewed, single_row_df, "key")),
        )


def test_scans_push_down_filters_and_prune_columns(spark, worked_dir, plan):
    plan_text = plan(addressable.addressable_spend(spark, worked_dir, contracts=["A"]))
    training_scan, testing_scan = (
        line for line in plan_text.splitlines() if "FileScan" in line
    )
    assert "LessThanOrEqual(date_signed,2015-09-30)" in training_scan
    assert "EqualTo(contract_name,A)" in training_scan
    assert "GreaterThanOrEqual(date_signed,2015-10-01)" in testing_scan
    assert (
        "dollars_obligated" not in training_scan and "contract_name" not in testing_scan
    )
    assert "level_1_category" not in plan_text


def test_string_date_filter_is_pushed_down(spark, awkward_dir, plan):
    plan_text = plan(archive.filter_date_range(spark, awkward_dir))
    assert "GreaterThanOrEqual(signeddate,2015/10/01)" in plan_text


def test_pull_keys_pushes_down_contract_filter(spark, worked_dir, plan):
    plan_text = plan(keys.pull_keys(spark, worked_dir, contract="A"))
    assert "EqualTo(official_bic_contract,A)" in plan_text


@pytest.mark.parametrize(
    ("job", "scans", "pair_joins"),
    [
        (shares.pair_proportions, 1, 1),
        (shares.small_business_report, 1, 1),
        (shares.flagged_total, 1, 1),
        (shares.trim_order_comparison, 1, 1),
        (shares.trimmed_addressable_spend, 2, 2),
    ],
)
def test_share_jobs_avoid_redundant_scans_and_shuffle_joins(
    spark, worked_dir, job, scans, pair_joins
):
    with settings(spark, FORCE_SHUFFLE_CONF), written_plans() as plans:
        plans.append(get_physical_plan(job(spark, worked_dir)))
    plan_text = "".join(plans)
    assert plan_text.count("FileScan parquet [date_signed") == scans
    assert re.findall(r"SortMergeJoin \[(\w+)", plan_text) == [PSC] * pair_joins


@pytest.mark.parametrize(
    ("job", "scans", "most_shuffles"),
    [
        (archive.assemble_columns, 1, 1),
        (addressable.addressable_spend, 2, 4),
        (addressable.addressable_by_set_aside, 2, 5),
        (addressable.addressable_spend_as_of, 2, 5),
        (addressable.addressable_spend_by_year, 1, 4),
        (addressable.footprint_drift, 1, 1),
        (addressable.notebook_report, 2, 4),
        (strategy.capture_rates, 1, 3),
        (supplier_types.set_aside_breakdown, 1, 2),
        (supplier_types.set_aside_rollup, 1, 2),
    ],
)
def test_scan_and_shuffle_counts_are_within_limits(
    spark, awkward_dir, plan, job, scans, most_shuffles
):
    with settings(spark, FORCE_SHUFFLE_CONF):
        plan_text = plan(job(spark, awkward_dir))
    assert plan_text.count("FileScan") == scans
    assert plan_text.count("Exchange ") <= most_shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_top_n_limit_is_applied_before_shuffle(spark, worked_dir, plan):
    plan_text = plan(strategy.top_opportunities(spark, worked_dir))
    assert re.search("WindowGroupLimit.*Partial", plan_text)
