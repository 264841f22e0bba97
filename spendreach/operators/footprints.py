"""Footprints: the distinct pairs that each vehicle has sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendreach.functions.dates import Period, fiscal_year
from spendreach.functions.keys import addressability_key, has_pair
from spendreach.functions.money import total
from spendreach.functions.suppliers import Profile
from spendreach.functions.text import blank_to_null, is_present
from spendreach.schema import (
    ADD_KEY,
    AMOUNT,
    CONTRACT,
    FISCAL_YEAR,
    LABEL,
    PAIR,
    DATE_SIGNED,
)

SPAN_KEY = [CONTRACT, FISCAL_YEAR, *PAIR]


def select_vehicle_sales(actions: DataFrame, vehicle_col: str = LABEL) -> DataFrame:
    """Select the actions that have a vehicle and a pair, copying the vehicle to ``contract``."""
    return actions.filter(is_present(vehicle_col) & has_pair()).withColumn(
        CONTRACT, F.col(vehicle_col)
    )


def build_contract_footprints(
    actions: DataFrame, vehicle_col: str = LABEL
) -> DataFrame:
    """Return the distinct pairs for each vehicle in ``vehicle_col``, regardless of amount."""
    return select_vehicle_sales(actions, vehicle_col).select(CONTRACT, *PAIR).distinct()


def build_addressability_matrix(
    footprints: DataFrame, profile: Profile = Profile()
) -> DataFrame:
    """Build addressability keys from footprints and ``profile``, regardless of past suppliers."""
    return footprints.select(CONTRACT, *PAIR, *profile.labels()).withColumn(
        ADD_KEY, addressability_key()
    )


def aggregate_by_pair_and_vehicle(
    actions: DataFrame, /, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by pair and vehicle. A null ``contract`` represents the open market.

    The result has at most one row per pair and vehicle, regardless of the pair's frequency.
    """
    return (
        actions.filter(has_pair())
        .groupBy(blank_to_null(LABEL).alias(CONTRACT), *PAIR)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def sum_over_pair(value: Column | str) -> Column:
    """Return a window sum by pair, for tables already aggregated to one row per pair and vehicle."""
    return F.sum(value).over(Window.partitionBy(*PAIR))


def footprint_drift(actions: DataFrame, training: Period, testing: Period) -> DataFrame:
    """Classify each vehicle's pairs as ``kept``, ``dropped`` or ``new``, with spend per period."""
    in_training = training.contains()
    in_testing = testing.contains()
    status = (
        F.when(~F.bool_or(in_testing), "dropped")
        .when(F.bool_or(in_training), "kept")
        .otherwise("new")
    )
    return (
        select_vehicle_sales(actions.filter(in_training | in_testing))
        .groupBy(CONTRACT, *PAIR)
        .agg(
            status.alias("status"),
            total(AMOUNT, in_training).alias("training_obligations"),
            total(AMOUNT, in_testing).alias("testing_obligations"),
        )
    )


def build_footprint_spans(actions: DataFrame) -> DataFrame:
    """Build footprints per fiscal year, with each pair's first and last signing dates."""
    return (
        select_vehicle_sales(actions.filter(F.col(DATE_SIGNED).isNotNull()))
        .groupBy(CONTRACT, fiscal_year().alias(FISCAL_YEAR), *PAIR)
        .agg(
            F.min(DATE_SIGNED).alias("first_signed"),
            F.max(DATE_SIGNED).alias("last_signed"),
        )
    )


def merge_spans(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two results of :func:`build_footprint_spans`, keeping the earliest and latest dates."""
    return (
        stored.unionByName(incoming)
        .groupBy(*SPAN_KEY)
        .agg(
            F.min("first_signed").alias("first_signed"),
            F.max("last_signed").alias("last_signed"),
        )
    )
