"""Version history of actions with validity intervals (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendreach.operators.joins import lookup_join
from spendreach.operators.ranking import top_per_group
from spendreach.schema import ACTION_COLUMNS, ACTION_ID, REPORTED_AT, IS_DELETED

HISTORY_COLUMNS = [ACTION_ID, "change_id", "valid_from", "valid_to", *ACTION_COLUMNS]


def build_version_history(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per version, valid over ``[valid_from, valid_to)``; a null end means current.

    The original version has a null ``change_id`` and is valid from its first delivery until the
    first change to its id. Each change is valid until the next, and the highest ``change_id`` wins
    timestamp ties. A delete closes the previous version without creating a new one.
    """
    first_changes = changes.groupBy(ACTION_ID).agg(
        F.min("changed_at").alias("valid_to")
    )
    grouped_deliveries = deliveries.groupBy(ACTION_ID, *ACTION_COLUMNS)
    originals = lookup_join(
        grouped_deliveries.agg(F.min(REPORTED_AT).alias("valid_from")),
        first_changes,
        ACTION_ID,
        "left",
    )
    valid_originals = originals.filter(
        F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    )
    return valid_originals.unionByName(
        _build_change_versions(changes), allowMissingColumns=True
    ).select(HISTORY_COLUMNS)


def _build_change_versions(changes: DataFrame) -> DataFrame:
    """Build versions from change records, partitioning by id and day to limit skew from hot ids."""
    dated_changes = changes.withColumn("day", F.col("changed_at").cast("date"))
    next_day_change = F.lead(F.min("changed_at")).over(
        Window.partitionBy(ACTION_ID).orderBy("day")
    )
    change_days = dated_changes.groupBy(ACTION_ID, "day").agg(
        next_day_change.alias("next_day")
    )
    same_day_change = F.lead("changed_at").over(
        Window.partitionBy(ACTION_ID, "day").orderBy("changed_at")
    )
    return (
        top_per_group(
            dated_changes, [ACTION_ID, "changed_at"], [F.desc("change_id")], 1
        )
        .join(change_days, [ACTION_ID, "day"])
        .withColumn("valid_to", F.coalesce(same_day_change, "next_day"))
        .withColumnRenamed("changed_at", "valid_from")
        .filter(~F.col(IS_DELETED))
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, which is timezone-naive like the stored timestamps."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_ended = F.coalesce(F.col("valid_to") <= as_of_ts, F.lit(False))
    return history.filter((F.col("valid_from") <= as_of_ts) & ~has_ended)
