"""Jobs that apply corrections and newer extracts to stored tables.

Each job loads its tables from ``data_dir`` on the first run, and updates or overwrites them on later
runs. Reruns with the same ``output_dir`` are idempotent, even after an interrupted run.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.functions.dates import TESTING_PERIOD, TRAINING_PERIOD, Period
from spendreach.functions.money import total
from spendreach.operators import changes, history
from spendreach.operators.merging import find_candidate_files, merge_into
from spendreach.operators.prepare import (
    blanks_to_null,
    filter_date_range,
    with_fiscal_year,
)
from spendreach.plans.addressable import addressable_spend
from spendreach.schema import (
    ACTION_COLUMNS,
    ACTION_ID,
    ACTIONS,
    CHANGES,
    REPORTED_ACTIONS,
    FISCAL_YEAR,
    REPORTED_AT,
    DATE_SIGNED,
    IS_DELETED,
)
from spendreach.sources import tables
from spendreach.sources.delimited import scan_tsv_ragged
from spendreach.sources.scratch import materialize
from spendreach.sources.tables import resolve_output_dir, read_table
from spendreach.sources.versioned import VersionedTable


def apply_action_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, deletes and inserts into the ``corrected_actions`` table.

    The initial load merges changes as it writes. Later runs rewrite only files containing an action
    with a newer change, and are a no-op if there are none. Returns the non-deleted rows.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/corrected_actions"
    table = VersionedTable(spark, path, CHANGES.schema, ranged_by=ACTION_ID)
    if table.version:
        incoming_changes = read_table(spark, data_dir, CHANGES)
        pending_changes = changes.get_pending_changes(
            table.read(find_candidate_files(table, incoming_changes)), incoming_changes
        )
        merge_into(table, pending_changes, [ACTION_ID], changes.merge_changes)
    else:
        base_actions = changes.to_change_schema(
            read_table(spark, data_dir, REPORTED_ACTIONS)
        )
        table.commit(
            changes.merge_changes(base_actions, read_table(spark, data_dir, CHANGES))
        )
    is_changed = F.col("change_id").isNotNull().alias("is_changed")
    return (
        table.read()
        .filter(~F.col(IS_DELETED))
        .select(ACTION_ID, *ACTION_COLUMNS, is_changed)
    )


def restate_market_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``market_totals`` by fiscal year and PSC/NAICS pair, and return the changed totals.

    Assumes that ``data_dir`` contains the complete change log for its extract.
    """
    restated_totals = materialize(
        changes.compute_restated_totals(
            read_table(spark, data_dir, REPORTED_ACTIONS),
            read_table(spark, data_dir, CHANGES),
        )
    )
    old_totals = changes.select_totals(restated_totals, "old")
    new_totals = changes.select_totals(restated_totals, "new")
    target_dir = resolve_output_dir(spark, output_dir)
    table = VersionedTable(spark, f"{target_dir}/market_totals", old_totals.schema)
    if not table.version:
        table.commit(old_totals)
    updates = changes.diff_totals(table.read(), new_totals)
    merge_into(table, updates, changes.TOTALS_KEY, changes.upsert_totals)
    return changes.filter_changed_totals(restated_totals)


def refresh_fiscal_year(
    spark: SparkSession,
    data_dir: str,
    path: str,
    *,
    year: int = 2016,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite one fiscal year partition with rows from a newer TSV extract.

    The target is ``contract_actions`` in ``output_dir``. Other partitions are left untouched, as is
    this one if the extract has no rows for it. Returns updated row counts and obligations per year.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    if not tables.is_write_complete(spark, target_dir, ACTIONS.name):
        dated_actions = read_table(spark, data_dir, ACTIONS).dropna(subset=DATE_SIGNED)
        tables.write_table(
            with_fiscal_year(dated_actions), target_dir, ACTIONS.name, by_year=True
        )
    incoming_actions = tables.conform_to_schema(
        scan_tsv_ragged(spark, path), ACTIONS.schema
    )
    replacement = with_fiscal_year(
        filter_date_range(incoming_actions, Period.fiscal(year))
    )
    return (
        tables.overwrite_year_partitions(replacement, target_dir, ACTIONS.name)
        .groupBy(FISCAL_YEAR)
        .agg(F.count("*").alias("row_count"), total().alias("obligations"))
    )


def addressable_spend_after_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute addressable spend at three stages: as delivered, deduplicated and corrected.

    The last two stages are written as ``distinct_actions`` and ``corrected_actions``, and each
    stage's spend is computed from its own table.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    base_actions = blanks_to_null(
        read_table(spark, data_dir, REPORTED_ACTIONS).drop(REPORTED_AT)
    )
    distinct_actions = tables.write_table(
        base_actions.distinct(), target_dir, "distinct_actions"
    )
    incoming_changes = blanks_to_null(read_table(spark, data_dir, CHANGES))
    corrected_actions = changes.merge_changes(
        changes.to_change_schema(distinct_actions), incoming_changes
    ).filter(~F.col(IS_DELETED))
    tables.write_table(
        corrected_actions.select(distinct_actions.columns),
        target_dir,
        "corrected_actions",
    )

    def compute_stage_spend(stage: str) -> DataFrame:
        path = (
            None
            if stage == "delivered"
            else tables.table_path(target_dir, f"{stage}_actions")
        )
        spend = addressable_spend(
            spark, data_dir, training=training, testing=testing, actions=path
        )
        return spend.select(F.lit(stage).alias("stage"), "*")

    return reduce(
        DataFrame.union,
        map(compute_stage_spend, ("delivered", "distinct", "corrected")),
    )


def action_version_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``action_history``, an SCD Type 2 table of action versions and their validity intervals.

    If ``as_of`` is given, returns only the versions valid at that timestamp.
    """
    versions = history.build_version_history(
        read_table(spark, data_dir, REPORTED_ACTIONS),
        read_table(spark, data_dir, CHANGES),
    )
    action_history = tables.write_table(versions, output_dir, "action_history")
    return (
        history.get_versions_as_of(action_history, as_of) if as_of else action_history
    )
