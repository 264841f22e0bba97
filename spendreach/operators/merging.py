"""Merge updates into a versioned table, rewriting only the affected files."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.operators.joins import LookupTable, lookup_join
from spendreach.sources import scratch
from spendreach.sources.versioned import VersionedTable

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def find_candidate_files(table: VersionedTable, updates: DataFrame) -> set[str]:
    """Return the table's file names, pruning files whose recorded range contains no update key.

    Keys are bucketed at the file range boundaries, and only each bucket's min and max are
    collected. An outlier key therefore adds only the files that cover it, not those in between.
    """
    if not (table.ranged_by and table.ranges):
        return table.file_names
    bounds = {
        float(bound) for low, high in table.ranges.values() for bound in (low, high + 1)
    }
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(bounds), inf], inputCol="key", outputCol="stretch"
    )
    bucketed_keys = bucketizer.transform(
        updates.select(F.col(table.ranged_by).alias("key"))
    )
    bucket_stats = sorted(
        bucketed_keys.groupBy("stretch").agg(F.min("key"), F.max("key")).collect()
    )
    min_keys = [row[1] for row in bucket_stats] + [inf]
    max_keys = [row[2] for row in bucket_stats]
    pruned = (
        name
        for name, (low, high) in table.ranges.items()
        if min_keys[bisect_left(max_keys, low)] > high
    )
    return table.file_names.difference(pruned)


def _locate_matching_rows(
    table: VersionedTable, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys and ``file`` of existing rows that may match an update.

    Keys are compared by hash, which is null-safe but can produce rare false positives.
    """
    candidate_files = find_candidate_files(table, updates)
    file_name = F.col("_metadata.file_name") if candidate_files else F.lit("")
    key_hash = F.xxhash64(*keys).alias("digest")
    candidate_rows = table.read(candidate_files).select(
        *keys, file_name.alias("file"), key_hash
    )
    update_hashes = updates.select(key_hash).distinct()
    return lookup_join(candidate_rows, update_hashes, "digest", "left_semi").drop(
        "digest"
    )


def _collect_file_names(matches: DataFrame) -> set[str]:
    return {row.file for row in matches.select("file").distinct().collect()}


def merge_into(
    table: VersionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    merge_fn: MergeFunction,
    batch_id: int | None = None,
) -> None:
    """Rewrite the files containing an updated key with ``merge_fn(existing_rows, updates)``.

    Only the key columns are scanned to find those files. The commit is atomic.
    """
    with scratch.scope(table.spark):
        matched_files: set[str] = set()
        if table.files:
            updates = scratch.materialize(updates)
            if updates.isEmpty():
                return
            matched_files = _collect_file_names(
                _locate_matching_rows(table, updates, keys)
            )
        table.commit(
            merge_fn(table.read(matched_files), updates), matched_files, batch_id
        )


def append_new_rows(
    table: VersionedTable, df: DataFrame, batch_id: int | None = None
) -> None:
    """Append the distinct rows not already in the table, which must have a ``ranged_by`` key.

    A row can be a duplicate only if its key repeats in the batch or exists in the table, so only
    those rows get a full null-safe comparison. They and other late-arriving rows go to separate
    files so the rest, written in arrival order, keep narrow key ranges. The input is read once.
    """
    key = table.ranged_by
    with scratch.scope(table.spark):
        df = scratch.materialize(df)
        seen_keys, matched_files = df.select(key), set()
        if table.files:
            matches = scratch.materialize(_locate_matching_rows(table, df, [key]))
            seen_keys, matched_files = seen_keys.union(
                matches.select(key)
            ), _collect_file_names(matches)
        duplicate_keys = LookupTable(
            seen_keys.groupBy(key).count().filter(F.col("count") > 1)
        )
        high_watermark = max(
            (high for _, high in table.ranges.values()), default=-(2**63)
        )
        is_new = F.col("count").isNull() & (F.col(key) > high_watermark)

        flagged_rows = duplicate_keys.join_to(df, key, "left")
        existing_rows = duplicate_keys.join_to(
            table.read(matched_files), key, "left_semi"
        )
        late_rows = flagged_rows.filter(~is_new).drop("count").subtract(existing_rows)
        late_rows = late_rows.repartitionByRange(key, F.xxhash64(*late_rows.columns))
        table.commit(
            flagged_rows.filter(is_new).drop("count").union(late_rows),
            batch_id=batch_id,
        )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no key match in ``right``, using null-safe equality."""
    conditions = [
        F.col(f"mine.{key}").eqNullSafe(F.col(f"theirs.{key}")) for key in keys
    ]
    return left.alias("mine").join(right.alias("theirs"), conditions, "left_anti")
