"""Reshape a key pool into equal-length columns for dashboard tools."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from spendreach.functions.keys import KEY_SEPARATOR
from spendreach.functions.money import null_to_zero, total
from spendreach.functions.suppliers import PROFILES
from spendreach.operators.addressability import market_by_pair
from spendreach.operators.ranking import running_total
from spendreach.schema import ADD_KEY, CONTRACT, PAIR, PROFILE, PSC

PROFILE_COLUMNS = [str(profile).lower() for profile in PROFILES]

_PADDING_RUN = 100_000


def build_key_cells(footprints: DataFrame) -> DataFrame:
    """Add one column per profile containing the addressability key for that pair and profile."""
    keys = {
        name: F.concat_ws(KEY_SEPARATOR, *PAIR, F.lit(name.upper()))
        for name in PROFILE_COLUMNS
    }
    return footprints.withColumns(keys)


def build_value_cells(footprints: DataFrame, market: DataFrame) -> DataFrame:
    """Add one column per profile containing the market obligations for that key, defaulting to 0."""
    profile_aggs = (total("obligations", profile.matches()) for profile in PROFILES)
    pair_totals = market_by_pair(market, *PROFILE).groupBy(*PAIR).agg(*profile_aggs)
    joined = footprints.join(pair_totals.toDF(*PAIR, *PROFILE_COLUMNS), PAIR, "left")
    return joined.withColumns({name: null_to_zero(name) for name in PROFILE_COLUMNS})


def assign_cell_positions(cells: DataFrame) -> DataFrame:
    """Return one row per vehicle and ``pos``, with each profile's cell for the key at that position.

    Keys are numbered in code-point order and bucketed by product code, so large vehicles are
    numbered in parallel. ``cells`` should already be materialized.
    """
    # Sort order can differ between profiles only if a code contains an underscore.
    has_shared_order = cells.filter(F.concat(*PAIR).contains(KEY_SEPARATOR)).isEmpty()
    suffixes = [str(profile) for profile in PROFILES[: 1 if has_shared_order else None]]
    keys = cells.withColumn("ending", F.explode(F.lit(suffixes)))
    keys = keys.withColumn(ADD_KEY, F.concat_ws(KEY_SEPARATOR, *PAIR, "ending"))
    bucket = F.concat(
        F.substring_index(ADD_KEY, KEY_SEPARATOR, 1), F.lit(KEY_SEPARATOR)
    )
    numbered = running_total(
        keys, [CONTRACT, "ending"], bucket, [ADD_KEY, PSC], F.lit(1)
    )
    numbered = numbered.withColumnRenamed("running", "pos")
    if has_shared_order:
        return numbered.select(CONTRACT, "pos", *PROFILE_COLUMNS)
    profile_cells = {
        name: F.when(F.col("ending") == name.upper(), F.col(name))
        for name in PROFILE_COLUMNS
    }
    return numbered.groupBy(CONTRACT, "pos").agg(
        *(F.max(profile_cells[name]).alias(name) for name in profile_cells)
    )


def pad_to_longest(matrix: DataFrame) -> DataFrame:
    """Add rows of nulls until every vehicle has as many positions as the largest one."""
    lengths = matrix.groupBy(CONTRACT).agg(F.max("pos").alias("length"))
    lengths = lengths.withColumn("longest", lengths.agg(F.max("length")).scalar())
    length = F.col("length")
    longest = F.col("longest")
    start = F.col("start")
    # Generate positions in bounded chunks so a large vehicle's padding is not built in one row.
    padding = (
        lengths.filter(length < longest)
        .withColumn(
            "start", F.explode(F.sequence(length + 1, longest, F.lit(_PADDING_RUN)))
        )
        .repartition(
            matrix.sparkSession.sparkContext.defaultParallelism, CONTRACT, "start"
        )
        .withColumn(
            "pos",
            F.explode(F.sequence(start, F.least(start + _PADDING_RUN - 1, longest))),
        )
    )
    return matrix.unionByName(padding.select(CONTRACT, "pos"), allowMissingColumns=True)


def pivot_by_vehicle(matrix: DataFrame) -> DataFrame:
    """Pivot to one row per ``pos`` with ``<vehicle>_<size>_<women>_<veteran>`` columns.

    Each column's metadata records its exact ``contract`` and ``profile`` and is preserved in Parquet.
    """
    labels = matrix.filter(F.col("pos") == 1).select(CONTRACT).collect()
    cell_type = matrix.schema[PROFILE_COLUMNS[0]].dataType
    # Rename all of a vehicle's cells with one struct cast, since building each Column costs JVM calls.
    vehicle_structs = [
        F.col("vehicles")[label]
        .cast(_build_cell_schema(label, prefix, cell_type))
        .alias(f"v{i}")
        for i, (label, prefix) in enumerate(
            _unique_column_prefixes(sorted(row[CONTRACT] for row in labels))
        )
    ]

    # Collect one map entry per vehicle. The built-in pivot would compare every input row against
    # every output column.
    entry = F.struct(CONTRACT, F.struct(*PROFILE_COLUMNS))
    by_position = matrix.groupBy("pos").agg(
        F.map_from_entries(F.collect_list(entry)).alias("vehicles")
    )
    cell_exprs = (f"v{i}.*" for i in range(len(vehicle_structs)))
    return by_position.select("pos", *vehicle_structs).selectExpr("pos", *cell_exprs)


def _build_cell_schema(label: str, prefix: str, cell_type: DataType) -> StructType:
    schema = StructType()
    for profile in map(str, PROFILES):
        schema.add(
            f"{prefix}_{profile}",
            cell_type,
            metadata={CONTRACT: label, "profile": profile},
        )
    return schema


def _unique_column_prefixes(labels: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield (label, prefix). Column names ignore case, so ``oasis`` after ``OASIS`` gets ``oasis~2``."""
    used_prefixes: set[str] = set()
    for label in labels:
        candidates = (
            label if number == 1 else f"{label}~{number}" for number in count(1)
        )
        prefix = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_prefixes
        )
        used_prefixes.add(prefix.casefold())
        yield label, prefix
