"""Tests that stored tables reach the same state regardless of batching, ordering, replays and failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from spendreach import Period
from spendreach.plans import corrections, corrections_sql
from spendreach.sources import files
from spendreach.sources.versioned import VersionedTable
from spendreach.streaming import upkeep, upkeep_sql
from tests.datasets import generate_edge_case_tables
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_rows_equal,
    make_change,
    write_tables,
)

STREAMING_JOBS = {
    upkeep.stream_addressable_spend: upkeep_sql.MONTHLY_ADDRESSABLE_SPEND,
    upkeep.stream_monthly_small_business: upkeep_sql.MONTHLY_SMALL_BUSINESS,
    upkeep.stream_footprint_upkeep: upkeep_sql.YEARLY_FOOTPRINTS,
    upkeep.stream_deduplicated_totals: upkeep_sql.DEDUPLICATED_TOTALS,
    upkeep.stream_latest_actions: upkeep_sql.LATEST_ACTIONS,
}
MERGE_JOBS = {
    corrections.apply_action_changes: corrections_sql.APPLY_ACTION_CHANGES,
    corrections.restate_market_totals: corrections_sql.RESTATE_MARKET_TOTALS,
}


@contextmanager
def stopped_at(version, published):
    """Inject a failure just before or after a table version is committed, and expect the block to raise."""
    create_text = files.create_text

    def create_text_with_failure(spark, path, text):
        is_target_version = Path(path).stem.lstrip("0") == str(version)
        if published or not is_target_version:
            create_text(spark, path, text)
        if is_target_version:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(files, "create_text", create_text_with_failure)
        yield


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_streams_are_exactly_once_across_failures(spark, tmp_path, output_dir, job):
    tables = generate_edge_case_tables(seed=2)
    actions = tables["contract_actions"]
    changes = tables["action_changes"]
    input_dir = str(tmp_path / "feed")
    write_tables(input_dir, contract_actions=actions[:400], action_changes=changes[:50])

    def run():
        return job(spark, input_dir, output_dir=output_dir, files_per_batch=1)

    run()
    write_tables(
        input_dir, contract_actions=actions[400:700], action_changes=changes[50:90]
    )
    write_tables(
        input_dir,
        contract_actions=actions[700:] + actions[:50],
        action_changes=changes[90:],
    )
    for published in (False, True):
        with stopped_at(2, published):
            run()
    assert_matches_sql(run(), input_dir, STREAMING_JOBS[job])


def test_late_arriving_training_actions_are_applied_after_restart(
    spark, tmp_path, output_dir
):
    def run(*actions, **options):
        input_dir = write_tables(tmp_path / "feed", contract_actions=list(actions))
        result = upkeep.stream_addressable_spend(spark, input_dir, **options)
        return result.select("contract", "row_count", "addressable_obligations")

    assert run(make_action(1, "2016-01-05", dollars=5), output_dir=output_dir).isEmpty()
    resumed_df = run(
        make_action(2, "2015-01-05", "A"),
        make_action(3, "2016-01-06"),
        output_dir=output_dir,
    )
    assert_rows_equal(resumed_df, [("A", 2, 6)])
    assert_rows_equal(resumed_df, run())
    with pytest.raises(ValueError, match="new output_dir"):
        run(output_dir=output_dir, training=Period.fiscal(2014))


def test_replayed_input_is_deduplicated(spark, tmp_path, output_dir):
    actions = [make_action(1, "2016-01-05", "A", dollars=amount) for amount in (1, 2)]
    actions.append(make_action(2, None))
    for _ in range(2):
        input_dir = write_tables(tmp_path / "feed", contract_actions=actions)
        totals_df = upkeep.stream_deduplicated_totals(
            spark, input_dir, output_dir=output_dir
        )
    assert_rows_equal(totals_df, [("A", 2016, 2, 3)])
    assert VersionedTable(spark, f"{output_dir}/distinct_actions").read().count() == 3


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path / "feed", contract_actions=[make_action(1, "2016-01-05", "A")]
    )
    upkeep.stream_deduplicated_totals(spark, input_dir, output_dir=output_dir)
    write_tables(input_dir, contract_actions=[make_action(2, "2016-01-05", "A")])
    os.utime(f"{input_dir}/contract_actions.parquet/part-1.parquet", (10**9, 10**9))
    totals_df = upkeep.stream_deduplicated_totals(
        spark, input_dir, output_dir=output_dir
    )
    assert_rows_equal(totals_df, [("A", 2016, 2, 2)])


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path / "feed", contract_actions=[make_action(1, "2016-03-01", "A")]
    )

    def wait_for_first_signed(version):
        deadline = time.monotonic() + 120
        while (
            table := VersionedTable(spark, f"{output_dir}/yearly_footprints")
        ).version < version:
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return str(table.read().first().first_signed)

    with ThreadPoolExecutor() as pool:
        options = {"output_dir": output_dir, "interval": "200 milliseconds"}
        future = pool.submit(
            upkeep.stream_footprint_upkeep, spark, input_dir, **options
        )
        try:
            assert wait_for_first_signed(1) == "2016-03-01"
            late_dir = write_tables(
                tmp_path / "late", contract_actions=[make_action(2, "2015-11-01", "A")]
            )
            table = "contract_actions.parquet"
            os.link(
                f"{late_dir}/{table}/part-0.parquet",
                f"{input_dir}/{table}/part-1.parquet",
            )
            assert wait_for_first_signed(2) == "2015-11-01"
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 1


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, output_dir, job
):
    for published in (False, True):
        with stopped_at(1, published):
            job(spark, awkward_dir, output_dir=output_dir)
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, output_dir=output_dir), awkward_dir, MERGE_JOBS[job]
        )


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_incremental_merge_recovers_from_failure(spark, tmp_path, output_dir, job):
    tables = generate_edge_case_tables(seed=2)
    actions = tables["contract_actions"]
    changes = tables["action_changes"]
    input_dir = write_tables(
        tmp_path / "input", contract_actions=actions, action_changes=[]
    )
    job(spark, input_dir, output_dir=output_dir)
    write_tables(input_dir, action_changes=changes)
    with stopped_at(2, published=False):
        job(spark, input_dir, output_dir=output_dir)
    assert_matches_sql(
        job(spark, input_dir, output_dir=output_dir), input_dir, MERGE_JOBS[job]
    )


def test_initial_load_writes_once_and_replay_is_noop(spark, awkward_dir, output_dir):
    for _ in range(2):
        corrections.apply_action_changes(spark, awkward_dir, output_dir=output_dir)
    table = VersionedTable(spark, f"{output_dir}/corrected_actions")
    assert table.version == 1
    assert set(map(str, Path(output_dir).rglob("*.parquet"))) == set(table.files)


def test_only_newer_change_restores_deleted_action(spark, tmp_path, output_dir):
    def apply_change(name, change):
        originals = [
            make_action(1, "2016-01-05"),
            make_action(1, "2016-01-05"),
            make_action(2, "2016-01-05"),
        ]
        input_dir = str(tmp_path / name)
        write_tables(input_dir, contract_actions=originals, action_changes=[change])
        merged_df = corrections.apply_action_changes(
            spark, input_dir, output_dir=output_dir
        )
        return merged_df.select("action_id", "dollars_obligated", "is_changed")

    assert_rows_equal(
        apply_change(
            "withdrawn", make_change(5, 2, make_action(1, None), deleted=True)
        ),
        [(2, 1, False)],
    )
    assert_rows_equal(
        apply_change("older", make_change(6, 1, make_action(1, None, dollars=7))),
        [(2, 1, False)],
    )
    restored_df = apply_change(
        "newer", make_change(7, 2, make_action(1, None, dollars=8))
    )
    assert_rows_equal(restored_df, [(1, 8, True), (2, 1, False)])


def test_totals_are_restated_when_action_changes_fiscal_year(
    spark, tmp_path, output_dir
):
    originals = [
        make_action(1, "2015-01-05", dollars=5),
        make_action(2, "2016-01-05", dollars=1),
    ]
    input_dir = write_tables(tmp_path / "input", contract_actions=originals)

    def restate_totals(change):
        write_tables(input_dir, action_changes=[change])
        corrections.restate_market_totals(spark, input_dir, output_dir=output_dir)
        table = VersionedTable(spark, f"{output_dir}/market_totals")
        return table.version, table.read().select(
            "fiscal_year", "row_count", "obligations"
        )

    _, totals_df = restate_totals(
        make_change(1, 1, make_action(1, "2017-01-05", dollars=6))
    )
    assert_rows_equal(totals_df, [(2016, 1, 1), (2017, 1, 6)])
    second_change = make_change(2, 2, make_action(1, "2016-01-05", dollars=6))
    version, totals_df = restate_totals(second_change)
    assert_rows_equal(totals_df, [(2016, 2, 7)])
    assert restate_totals(second_change)[0] == version
