"""Skew-tolerant joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spendreach.sources.scratch import materialize

BROADCAST_SETTING = "spark.spendreach.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Conservative per-value estimate covering the field slot, padding and hash table overhead.
_BYTES_PER_VALUE = 24

# Fraction of rows sampled to estimate key frequencies.
_ESTIMATE_SAMPLE_FRACTION = 0.01


class LookupTable:
    """A materialized lookup table that chooses a join strategy from its estimated size.

    Tables up to ``spark.spendreach.maxBroadcastBytes`` are broadcast to avoid a shuffle. Larger
    tables use a shuffle join with hot keys salted. Set ``is_stored`` if the table is already
    materialized, to avoid writing a second copy.
    """

    def __init__(self, table: DataFrame, is_stored: bool = False) -> None:
        max_bytes = int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self._table = table if is_stored else materialize(table)
        self._is_small = _estimate_size_bytes(self._table) <= max_bytes

    def join_to(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join without concentrating a hot key in one task."""
        if self._is_small:
            return df.join(F.broadcast(self._table), key, how)
        return salted_join(df, self._table, key, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable`."""
    return LookupTable(lookup).join_to(df, key, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(_size_of(F.struct("*"), df.schema))).first()[0] or 0


def _size_of(value: Column, data_type: DataType) -> Column:
    """Estimate an upper bound on a value's size in bytes, including nested values."""
    slot_size = F.lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(data_type, StructType):
        return reduce(
            add, (_size_of(value[field.name], field.dataType) for field in data_type)
        )
    if isinstance(data_type, MapType):
        keys_size = _size_of(F.map_keys(value), ArrayType(data_type.keyType))
        return keys_size + _size_of(F.map_values(value), ArrayType(data_type.valueType))
    if isinstance(data_type, ArrayType):
        array_size = F.aggregate(
            value, slot_size, lambda acc, x: acc + _size_of(x, data_type.elementType)
        )
        return F.coalesce(array_size, slot_size)
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_size + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_size


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each key in proportion to its frequency.

    Lookup rows are replicated only for hot keys. The salt is derived from the input partition id,
    so it distributes even identical rows and is deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sampling error affects only how rows are partitioned, never the join result.
    key_counts = (
        df.select(key).sample(_ESTIMATE_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    num_salts = F.ceil(
        F.col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = key_counts.select(key, num_salts.alias("_salts")).filter(
        F.col("_salts") > 1
    )
    # Each hot key has over 1/num_partitions of the rows, so there are fewer than `num_partitions`.
    hot_keys = F.broadcast(materialize(hot_keys))

    # Null keys never match, so their rows can go to any partition.
    salt_buckets = F.when(F.col(key).isNull(), num_partitions).otherwise(
        F.coalesce("_salts", F.lit(1))
    )
    left = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.spark_partition_id() % salt_buckets
    )
    right = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
