"""Addressable spend: build footprints from one period and measure spend on them in another."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.functions.dates import (
    ARCHIVE_PERIOD,
    TESTING_PERIOD,
    TRAINING_PERIOD,
    Period,
)
from spendreach.functions.keys import pair_key
from spendreach.functions.suppliers import PROFILES, SET_ASIDES, Profile, SetAside
from spendreach.operators import addressability, footprints, overlap, trends
from spendreach.plans.inputs import (
    DEFAULT_VEHICLE,
    load_footprints_and_market,
    load_training_footprints,
)
from spendreach.schema import REPORTED_ACTIONS, FISCAL_YEAR, LABEL
from spendreach.sources.tables import Extract

EXTRACT_DATES = (
    date(2016, 3, 31),
    date(2016, 9, 30),
    date(2016, 12, 31),
    date(2017, 9, 12),
)


def addressable_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    contracts: Sequence[str] | None = None,
    profile: Profile | None = None,
    label: str = LABEL,
    actions: str | None = None,
) -> DataFrame:
    """Sum market-wide testing-period spend on the pairs each vehicle sold in the training period.

    ``contracts`` filters the reported vehicles, not the market. If ``profile`` is given, only spend
    with suppliers that match it exactly is counted. ``label`` is the column that identifies an
    action's vehicle: ``contract_name`` or ``official_bic_contract``. ``actions`` is the path of an
    actions table, such as a corrected one, to read instead of the one in ``data_dir``.
    """
    training_footprints, market = load_footprints_and_market(
        spark, data_dir, training, testing, contracts, label, actions
    )
    if profile is None:
        return addressability.addressable_by_pair(training_footprints, market)
    matrix = footprints.build_addressability_matrix(training_footprints, profile)
    return addressability.addressable_by_key(matrix, market)


def addressable_spend_by_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    contracts: Sequence[str] | None = None,
    profile: Profile | None = None,
) -> DataFrame:
    """Compute each vehicle's addressable spend for one supplier profile or all eight."""
    training_footprints, market = load_footprints_and_market(
        spark, data_dir, training, testing, contracts
    )
    profiles = [profile] if profile else PROFILES
    return addressability.addressable_by_profile(training_footprints, market, profiles)


def addressable_by_set_aside(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    contracts: Sequence[str] | None = None,
    setting: SetAside | None = None,
) -> DataFrame:
    """Compute each vehicle's addressable spend for one set-aside setting or all sixteen."""
    training_footprints, market = load_footprints_and_market(
        spark, data_dir, training, testing, contracts
    )
    settings = [setting] if setting else SET_ASIDES
    return addressability.addressable_by_set_aside(
        training_footprints, market, settings
    )


def addressable_with_missing_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Compute addressable spend with null-safe code matching, and the amount this adds."""
    extract = Extract(spark, data_dir)
    return addressability.addressable_with_missing_codes(
        extract.signed_in(training), extract.signed_in(testing)
    )


def addressable_spend_by_year(
    spark: SparkSession, data_dir: str, *, period: Period = ARCHIVE_PERIOD
) -> DataFrame:
    """Backtest addressable spend on every fiscal year of the period except the first."""
    yearly_spend = trends.addressable_by_year(
        Extract(spark, data_dir).signed_in(period)
    )
    return yearly_spend.filter(F.col(FISCAL_YEAR) <= period.fiscal_years[-1])


def addressable_spend_bridge(
    spark: SparkSession, data_dir: str, *, year: int = 2016
) -> DataFrame:
    """Attribute a fiscal year's addressable spend change to dropped or gained pairs and growth."""
    actions = Extract(spark, data_dir).signed_in(Period.fiscal(year - 2, year))
    return trends.addressable_bridge(actions, year)


def addressable_by_match_level(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Compare addressable spend when matching on the pair, product only or industry only."""
    training_footprints, market = load_footprints_and_market(
        spark, data_dir, training, testing
    )
    return addressability.addressable_by_match_level(training_footprints, market)


def addressable_spend_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    days: Sequence[date] = EXTRACT_DATES,
) -> DataFrame:
    """Compute addressable spend as of each date, to show the effect of late-arriving reports."""
    extract = Extract(spark, data_dir, REPORTED_ACTIONS)
    return addressability.addressable_as_of(
        extract.signed_in(training), extract.signed_in(testing), days
    )


def notebook_report(
    spark: SparkSession,
    data_dir: str,
    *,
    contract: str = DEFAULT_VEHICLE,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Report training-period spend per category and one vehicle's addressable spend."""
    extract = Extract(spark, data_dir)
    training_actions = extract.signed_in(training)
    market = extract.signed_in(testing)
    return addressability.build_briefing(training_actions, market, contract)


def contract_footprint(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    contracts: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct pairs that each vehicle sold in the training period."""
    training_footprints = load_training_footprints(spark, data_dir, training, contracts)
    return training_footprints.withColumn("pair_key", pair_key())


def addressability_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    contracts: Sequence[str] | None = None,
    profile: Profile = Profile(),
) -> DataFrame:
    """Return each vehicle's addressability keys for the given supplier profile."""
    training_footprints = load_training_footprints(spark, data_dir, training, contracts)
    return footprints.build_addressability_matrix(training_footprints, profile)


def reconcile_by_contract(
    spark: SparkSession, data_dir: str, *, training: Period = TRAINING_PERIOD
) -> DataFrame:
    """Reconcile each footprint against training-period obligations, by receiving vehicle."""
    return overlap.reconcile_by_contract(Extract(spark, data_dir).signed_in(training))


def footprint_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Return the pairs that each vehicle retained, gained or dropped between two periods."""
    actions = Extract(spark, data_dir).signed_in(training, testing)
    return footprints.footprint_drift(actions, training, testing)
