"""Apply CDC updates and deletes to actions. Changes may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import fiscal_year
from spendreach.functions.keys import has_pair
from spendreach.functions.money import total
from spendreach.operators.joins import lookup_join
from spendreach.operators.ranking import top_per_group
from spendreach.schema import ACTION_ID, AMOUNT, CHANGES, FISCAL_YEAR, PAIR, DATE_SIGNED

TOTALS_KEY = [FISCAL_YEAR, *PAIR]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each action, breaking ties by highest ``change_id``.

    Deletes are kept as tombstones, so that a late-arriving older change cannot restore the action.
    """
    newest_first = [F.desc("changed_at"), F.desc("change_id")]
    return top_per_group(changes, [ACTION_ID], newest_first, 1).drop("place")


def to_change_schema(actions: DataFrame) -> DataFrame:
    """Convert actions to the change schema, with a null ``change_id`` to mark them as unchanged."""
    metadata_cols = {
        name: F.lit(value).cast(CHANGES.schema[name].dataType)
        for name, value in (
            ("change_id", None),
            ("changed_at", None),
            ("is_deleted", False),
        )
    }
    return actions.withColumns(metadata_cols).select(CHANGES.schema.names)


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the stored actions, keeping the latest row for each changed action.

    Previously applied changes are ranked together with the new ones, so the merge is idempotent and
    independent of arrival order.
    """
    was_changed = F.col("change_id").isNotNull()
    changed_ids = changes.select(ACTION_ID).distinct()
    unchanged = lookup_join(
        stored.filter(~was_changed), changed_ids, ACTION_ID, "left_anti"
    )
    latest_changes = get_latest_changes(stored.filter(was_changed).unionByName(changes))
    return unchanged.unionByName(latest_changes.repartitionByRange(ACTION_ID))


def get_pending_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each action's latest change if it is newer than what :func:`merge_changes` stored."""
    version = F.struct("changed_at", "change_id")
    applied = stored.dropna(subset="change_id").select(
        ACTION_ID, version.alias("applied")
    )
    joined = get_latest_changes(changes).join(applied, ACTION_ID, "left")
    return joined.filter(F.col("applied").isNull() | (version > F.col("applied"))).drop(
        "applied"
    )


def compute_restated_totals(actions: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute totals per fiscal year and pair, before (``old_``) and after (``new_``) changes.

    Both sets of action counts and obligations come from a single pass over the actions.
    """
    changed_ids = (
        changes.select(ACTION_ID).distinct().withColumn("superseded", F.lit(True))
    )
    originals = lookup_join(actions, changed_ids, ACTION_ID, "left").withColumn(
        "is_old", F.lit(True)
    )
    upserts = get_latest_changes(changes).filter(~F.col("is_deleted"))
    is_old = F.col("is_old")
    is_new = F.col("superseded").isNull()
    return (
        originals.unionByName(upserts, allowMissingColumns=True)
        .filter(F.col(DATE_SIGNED).isNotNull() & has_pair())
        .groupBy(fiscal_year().alias(FISCAL_YEAR), *PAIR)
        .agg(
            F.count_if(is_old).alias("old_count"),
            F.count_if(is_new).alias("new_count"),
            total(AMOUNT, is_old).alias("old_obligations"),
            total(AMOUNT, is_new).alias("new_obligations"),
        )
    )


def select_totals(restated: DataFrame, prefix: str) -> DataFrame:
    """Select ``old`` or ``new`` totals from :func:`compute_restated_totals`, dropping zero counts."""
    return restated.filter(F.col(f"{prefix}_count") > 0).select(
        *TOTALS_KEY,
        F.col(f"{prefix}_count").alias("row_count"),
        F.col(f"{prefix}_obligations").alias("obligations"),
    )


def filter_changed_totals(restated: DataFrame) -> DataFrame:
    """Return the rows of :func:`compute_restated_totals` whose count or obligations changed."""
    return restated.filter(
        (F.col("old_count") != F.col("new_count"))
        | (F.col("old_obligations") != F.col("new_obligations"))
    )


def diff_totals(stored: DataFrame, desired: DataFrame) -> DataFrame:
    """Return the updates that make ``stored`` match ``desired``. A null count marks a delete."""
    measures = F.struct("row_count", "obligations")
    joined = desired.join(
        stored.select(*TOTALS_KEY, measures.alias("stored")), TOTALS_KEY, "full"
    )
    return joined.filter(~measures.eqNullSafe(F.col("stored"))).drop("stored")


def upsert_totals(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`diff_totals` to the stored totals."""
    unchanged = stored.join(updates, TOTALS_KEY, "left_anti")
    return unchanged.unionByName(updates.filter(F.col("row_count").isNotNull()))
