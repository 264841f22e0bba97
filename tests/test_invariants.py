"""Reconciliation tests for jobs that aggregate the same obligations."""

from pyspark.sql import functions as F

from spendreach import Profile
from spendreach.operators.matrices import PROFILE_COLUMNS
from spendreach.plans import addressable, keys, shares, strategy
from spendreach.schema import BIC_LABEL, LABEL, PROFILE
from tests.datasets import generate_edge_case_tables
from tests.support import assert_rows_equal, settings, write_tables

TOTALS_COLUMNS = ["contract", "addressable_obligations"]


def test_addressable_spend_totals_reconcile_across_reports(spark, sample_dir):
    expected = (
        addressable.addressable_spend(spark, sample_dir)
        .select(TOTALS_COLUMNS)
        .collect()
    )
    filters_by_job = {
        addressable.addressable_by_set_aside: "NOT (sb OR wo OR vo OR eighta)",
        addressable.addressable_spend_by_year: "fiscal_year = 2016",
        addressable.addressable_by_match_level: "match_level = 'pair'",
    }
    for job, predicate in filters_by_job.items():
        assert_rows_equal(
            job(spark, sample_dir).filter(predicate).select(TOTALS_COLUMNS), expected
        )
    # The bridge also includes vehicles that have stopped selling, with a total of 0.
    bridge_totals = dict(
        addressable.addressable_spend_bridge(spark, sample_dir)
        .select(TOTALS_COLUMNS)
        .collect()
    )
    assert bridge_totals == dict.fromkeys(bridge_totals, 0) | dict(expected)
    capture_rates_df = strategy.capture_rates(spark, sample_dir)
    total_expr = "own_obligations + other_obligations + open_obligations"
    assert_rows_equal(capture_rates_df.selectExpr("contract", total_expr), expected)


def test_profile_spend_sums_to_total_when_flags_are_valid(spark, worked_dir):
    by_profile_df = addressable.addressable_spend_by_profile(spark, worked_dir)
    totals_df = addressable.addressable_spend(spark, worked_dir).select(TOTALS_COLUMNS)
    assert_rows_equal(
        by_profile_df.groupBy("contract").sum("addressable_obligations"), totals_df
    )


def test_key_pools_and_matrices_match_profile_reports(spark, tmp_path):
    actions = [
        row | {BIC_LABEL: row[LABEL]}
        for row in generate_edge_case_tables(seed=6)["contract_actions"]
    ]
    input_dir = write_tables(tmp_path, contract_actions=actions)

    unpivoted_df = keys.value_matrix_wide(spark, input_dir).unpivot(
        "contract", PROFILE_COLUMNS, "of", "cell"
    )
    assert_rows_equal(
        unpivoted_df.groupBy("contract", F.upper("of")).sum("cell"),
        addressable.addressable_spend_by_profile(spark, input_dir).select(
            "contract", F.concat_ws("_", *PROFILE), "addressable_obligations"
        ),
    )
    keys_df = keys.pull_keys(spark, input_dir, contract="oasis", profile=Profile())
    matrix_df = addressable.addressability_matrix(spark, input_dir, contracts=["oasis"])
    assert_rows_equal(keys_df, matrix_df.select(keys_df.columns))


def test_report_is_unaffected_by_file_layout_and_duplicate_inventory(spark, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    actions = tables["contract_actions"]
    inventory = tables["contract_inventory"]
    expected = shares.small_business_report(
        spark, write_tables(tmp_path / "whole", **tables)
    )
    for part in range(5):
        part_tables = {
            "contract_actions": actions[part::5],
            "contract_inventory": inventory,
        }
        input_dir = write_tables(tmp_path / "pieces", **part_tables)
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 3}
    ):
        assert_rows_equal(shares.small_business_report(spark, input_dir), expected)
