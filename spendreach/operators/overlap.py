"""Measure overlap between vehicles by shared pairs and their obligations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.money import safe_divide, total
from spendreach.functions.text import blank_to_null, is_present
from spendreach.operators.addressability import with_market_obligations
from spendreach.operators.footprints import aggregate_by_pair_and_vehicle
from spendreach.operators.tiles import shared_pair_totals
from spendreach.schema import CONTRACT
from spendreach.sources.scratch import materialize


def jaccard_similarities(vehicle_pairs: DataFrame) -> DataFrame:
    """Return :func:`shared_pair_totals` with ``similarity``, the Jaccard index of the pair sets."""
    pair_counts = vehicle_pairs.groupBy(CONTRACT).count()
    union_size = F.col("size") + F.col("other_size") - F.col("shared_pairs")
    return (
        shared_pair_totals(vehicle_pairs)
        .join(pair_counts.toDF(CONTRACT, "size"), CONTRACT)
        .join(pair_counts.toDF("other", "other_size"), "other")
        .withColumn("similarity", safe_divide("shared_pairs", union_size))
    )


def vehicle_overlap(footprints: DataFrame, market: DataFrame) -> DataFrame:
    """Return similarity and shared addressable spend for every two vehicles with a common pair."""
    return (
        jaccard_similarities(materialize(with_market_obligations(footprints, market)))
        .filter(F.col(CONTRACT) < F.col("other"))
        .select(
            F.col(CONTRACT).alias("contract_a"),
            F.col("other").alias("contract_b"),
            "shared_pairs",
            "similarity",
            F.col("obligations").alias("shared_obligations"),
        )
    )


def reconcile_by_contract(actions: DataFrame) -> DataFrame:
    """Derive footprints from the actions and sum each one's obligations by receiving ``holder``.

    A null holder is the open market. The result can validate the footprints: a vehicle's own row
    must equal its total over actions that have a pair.
    """
    vehicle_pairs = materialize(
        aggregate_by_pair_and_vehicle(actions, obligations=total()).fillna(
            {CONTRACT: ""}
        )
    )
    return (
        shared_pair_totals(vehicle_pairs)
        .filter(is_present(CONTRACT))
        .select(CONTRACT, blank_to_null("other").alias("holder"), "obligations")
        .orderBy(CONTRACT, F.asc_nulls_last("holder"))
    )
