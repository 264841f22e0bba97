"""Window calculations over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` within each group, and ``group_total``.

    A plain window would sort a whole group in one task. Instead, ``bucket``, which must be
    non-decreasing in ``order_cols``, splits the group into ranges that are summed independently.
    Only one subtotal per bucket is combined across the group. The input is scanned twice.
    """
    bucketed = df.withColumns({"_band": bucket, "_weight": weight})
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Seed each bucket with an offset row that holds the sum of the preceding buckets.
    offsets = (
        bucketed.groupBy(*group_cols, "_band")
        .agg(F.sum("_weight").alias("subtotal"))
        .select(
            *group_cols,
            "_band",
            F.sum("subtotal").over(preceding_window).alias("_weight"),
            F.sum("subtotal").over(group_window).alias("group_total"),
            F.lit(True).alias("_opens"),
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(
        F.desc_nulls_last("_opens"), *order_cols
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggregates = {"running": F.sum("_weight"), "group_total": F.first("group_total")}
    return (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in aggregates.items()}
        )
        .filter(F.col("_opens").isNull())
        .drop("_band", "_weight", "_opens")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
