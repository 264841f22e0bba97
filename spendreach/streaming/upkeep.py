"""Streaming jobs. Each incrementally updates a table in ``output_dir`` and returns the result.

Actions can be reported years late or dated decades ahead, so no job sets a watermark and late data
is never dropped. Rerunning a job with the same ``output_dir`` processes only new files.
``files_per_batch`` and ``interval`` set the job's
:class:`~spendreach.streaming.feeds.TriggerConfig`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.functions.dates import (
    TESTING_PERIOD,
    TRAINING_PERIOD,
    Period,
    fiscal_year,
)
from spendreach.functions.money import total
from spendreach.operators import addressability, changes, footprints, lines, profiling
from spendreach.operators.merging import (
    append_new_rows,
    merge_into,
    null_safe_anti_join,
)
from spendreach.operators.prepare import blanks_to_null
from spendreach.schema import (
    ACTION_COLUMNS,
    ACTION_ID,
    ACTIONS,
    AMOUNT,
    CATEGORY,
    CHANGES,
    CONTRACT,
    REPORTED_ACTIONS,
    FISCAL_YEAR,
    LABEL,
    PAIR,
    REPORTED_AT,
    DATE_SIGNED,
)
from spendreach.sources import scratch
from spendreach.sources.tables import resolve_output_dir, table_path
from spendreach.sources.versioned import VersionedTable
from spendreach.streaming.feeds import (
    AppendOnlyTable,
    TriggerConfig,
    read_text_stream,
    run_incremental_updates,
    require_same_settings,
    read_table_stream,
)


def stream_extract_ingest(
    spark: SparkSession,
    path: str,
    *,
    layout: Sequence[str] = tuple(ACTION_COLUMNS),
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming text extracts to ``contract_actions`` and quarantine invalid lines.

    Both outputs are Parquet: actions are partitioned by fiscal year, and ``quarantined_lines``
    records why each line was rejected. Returns the row count and obligations per fiscal year.
    """
    trigger = TriggerConfig(files_per_batch, interval)
    output_root = resolve_output_dir(spark, output_dir)
    table = AppendOnlyTable(spark, table_path(output_root, ACTIONS.name), FISCAL_YEAR)
    quarantine = AppendOnlyTable(spark, table_path(output_root, "quarantined_lines"))
    stream_df = lines.classify_lines(read_text_stream(spark, path, trigger), layout)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(spark):
            classified_df = scratch.materialize(batch_df)
            table.append(lines.loaded_actions(classified_df), batch_id)
            quarantine.append(lines.bad_lines(classified_df), batch_id)

    trigger.run(
        stream_df.writeStream.foreachBatch(write_batch), f"{table.path}/_checkpoint"
    )
    actions_df = spark.read.schema(lines.loaded_actions(stream_df).schema).parquet(
        table.path
    )
    return actions_df.groupBy(FISCAL_YEAR).agg(
        F.count("*").alias("row_count"), total().alias("obligations")
    )


def stream_addressable_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track addressable spend per vehicle and signing month in ``monthly_addressable``.

    Footprints and market totals per pair and month are maintained in ``addressable_tallies``,
    and their join is published after each batch. A late-arriving training action therefore
    backfills all earlier spend for its pair.
    """
    trigger = TriggerConfig(files_per_batch, interval)
    output_root = resolve_output_dir(spark, output_dir)
    stream_df = read_table_stream(spark, data_dir, ACTIONS, trigger).select(
        DATE_SIGNED, LABEL, *PAIR, AMOUNT
    )
    stream_df = stream_df.filter(training.contains() | testing.contains())
    schema = addressability.aggregate_monthly_totals(
        stream_df, training, testing
    ).schema
    totals_table = VersionedTable(spark, f"{output_root}/addressable_tallies", schema)
    require_same_settings(totals_table, f"training {training} and testing {testing}")
    schema = addressability.addressable_by_month(totals_table.read()).schema
    result_table = VersionedTable(spark, f"{output_root}/monthly_addressable", schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = addressability.aggregate_monthly_totals(
            batch_df, training, testing
        )
        merge_into(
            totals_table,
            updates_df,
            addressability.MONTHLY_TOTALS_KEY,
            addressability.add_tallies,
            batch_id,
        )

    def publish_result() -> None:
        if not result_table.holds(totals_table.version):
            monthly_df = addressability.addressable_by_month(totals_table.read())
            result_table.commit(
                monthly_df, result_table.file_names, totals_table.version
            )
            result_table.retire()

    run_incremental_updates(
        totals_table, stream_df, merge_batch, trigger, publish_result
    )
    return result_table.read()


def stream_monthly_small_business(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track small-business spend per signing month and category in ``monthly_small_business``.

    The streaming state has one row per month and category. Each batch upserts the changed rows.
    """
    trigger = TriggerConfig(files_per_batch, interval)
    output_root = resolve_output_dir(spark, output_dir)
    totals_df = profiling.monthly_small_business(
        read_table_stream(spark, data_dir, ACTIONS, trigger)
    )
    table = VersionedTable(
        spark, f"{output_root}/monthly_small_business", totals_df.schema
    )
    merge_keys = ["signing_month", CATEGORY]

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return null_safe_anti_join(existing_df, updates_df, merge_keys).unionByName(
            updates_df
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(table, batch_df, merge_keys, upsert, batch_id)

    return run_incremental_updates(table, totals_df, merge_batch, trigger)


def stream_footprint_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each vehicle's footprint per fiscal year in ``yearly_footprints``."""
    trigger = TriggerConfig(files_per_batch, interval)
    output_root = resolve_output_dir(spark, output_dir)
    stream_df = read_table_stream(spark, data_dir, ACTIONS, trigger).select(
        DATE_SIGNED, LABEL, *PAIR
    )
    schema = footprints.build_footprint_spans(stream_df).schema
    table = VersionedTable(spark, f"{output_root}/yearly_footprints", schema)

    def merge_footprints(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Cluster files by fiscal year so that a batch rewrites only the affected years.
        return footprints.merge_spans(existing_df, updates_df).hint(
            "rebalance", FISCAL_YEAR
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(
            table,
            footprints.build_footprint_spans(batch_df),
            footprints.SPAN_KEY,
            merge_footprints,
            batch_id,
        )

    return run_incremental_updates(table, stream_df, merge_batch, trigger)


def stream_deduplicated_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate actions into ``distinct_actions`` and return totals per vehicle and fiscal year.

    Records that differ only in arrival time are duplicates. The table itself serves as the
    deduplication state, so duplicates are detected however far apart they arrive.
    """
    trigger = TriggerConfig(files_per_batch, interval)
    output_root = resolve_output_dir(spark, output_dir)
    stream_df = blanks_to_null(
        read_table_stream(spark, data_dir, REPORTED_ACTIONS, trigger).drop(REPORTED_AT)
    )
    table = VersionedTable(
        spark, f"{output_root}/distinct_actions", stream_df.schema, ranged_by=ACTION_ID
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(table, batch_df, batch_id)

    return (
        run_incremental_updates(table, stream_df, append_batch, trigger)
        .dropna(subset=[LABEL, DATE_SIGNED])
        .groupBy(F.col(LABEL).alias(CONTRACT), fiscal_year().alias(FISCAL_YEAR))
        .agg(F.count("*").alias("action_count"), total().alias("obligations"))
    )


def stream_latest_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest version of each corrected action in ``latest_actions``.

    Deletes are kept as tombstones, so an older, late-arriving change cannot restore a deleted
    action. Tombstones are excluded from the result.
    """
    trigger = TriggerConfig(files_per_batch, interval)
    output_root = resolve_output_dir(spark, output_dir)
    table = VersionedTable(
        spark, f"{output_root}/latest_actions", CHANGES.schema, ranged_by=ACTION_ID
    )

    def keep_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return changes.get_latest_changes(
            existing_df.unionByName(updates_df)
        ).repartitionByRange(ACTION_ID)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(table, batch_df, [ACTION_ID], keep_latest, batch_id)

    latest_df = run_incremental_updates(
        table,
        read_table_stream(spark, data_dir, CHANGES, trigger),
        merge_batch,
        trigger,
    )
    return latest_df.filter(~F.col("is_deleted")).select(
        ACTION_ID, "change_id", *ACTION_COLUMNS
    )
