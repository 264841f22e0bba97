"""Jobs for best-in-class addressability key pools, dashboard matrices and analyst key lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.functions.dates import TESTING_PERIOD, TRAINING_PERIOD, Period
from spendreach.functions.keys import addressability_key, pair_key
from spendreach.functions.suppliers import PROFILES, SMALL, YES, Profile
from spendreach.operators import key_lists, matrices, pool
from spendreach.operators.footprints import build_contract_footprints
from spendreach.operators.key_lists import KEY_TEXT
from spendreach.operators.prepare import filter_contract
from spendreach.plans.inputs import (
    DEFAULT_VEHICLE,
    load_footprints_and_market,
    load_training_footprints,
)
from spendreach.schema import (
    ACTION_ID,
    ACTION_RECORDS,
    ADD_KEY,
    AMOUNT,
    BIC_LABEL,
    CONTRACT,
    KEY,
    KEY_LISTS,
    PAIR,
    Table,
    build_schema,
)
from spendreach.sources.scratch import materialize
from spendreach.sources.tables import (
    Extract,
    input_path,
    read_table,
    scan_parquet,
    write_table,
)

POOL = Table("key_pool", build_schema([CONTRACT, *KEY, ADD_KEY]))


def addressability_pool(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``key_pool``: best-in-class footprints cross joined with all eight supplier profiles.

    The table is sorted by vehicle, so a query for one vehicle can skip most of the data.
    """
    footprints = load_training_footprints(spark, data_dir, training, label=BIC_LABEL)
    keys = pool.addressability_pool(footprints)
    return write_table(keys, output_dir, POOL.name, sort_by=[CONTRACT, *PAIR])


def pull_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    contract: str = DEFAULT_VEHICLE,
    profile: Profile = Profile(SMALL, YES, YES),
    training: Period = TRAINING_PERIOD,
    pool_dir: str | None = None,
) -> DataFrame:
    """Return the keys for one vehicle and supplier profile.

    Reads the key pool from ``pool_dir`` if given; otherwise builds it from the training period.
    """
    if pool_dir:
        keys = read_table(spark, pool_dir, POOL)
    else:
        footprints = load_training_footprints(
            spark, data_dir, training, label=BIC_LABEL
        )
        keys = pool.addressability_pool(footprints)
    matched_keys = pool.pull_keys(
        keys, contract, profile.size, profile.women, profile.veteran
    )
    return matched_keys.select(CONTRACT, *PAIR, ADD_KEY)


def pull_keys_by_suffix(
    spark: SparkSession,
    data_dir: str,
    *,
    list_id: int | None = None,
    profile: Profile | None = None,
) -> DataFrame:
    """Return key list entries with a supplier profile suffix, optionally for one list or profile.

    Matches on the suffix alone, to support pools that store only the key string.
    """
    entries = read_table(spark, data_dir, KEY_LISTS)
    if list_id is not None:
        entries = entries.filter(F.col("list_id") == list_id)
    matched_keys = pool.pull_keys_by_suffix(
        entries, KEY_TEXT, [profile] if profile else PROFILES
    )
    return matched_keys.select("list_id", "profile", KEY_TEXT)


def price_supplied_pool(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    pool_path: str | None = None,
    actions: str | None = None,
) -> DataFrame:
    """Compute the spend for each entry in an existing key pool, treating null entries as padding.

    ``pool_path`` points to a stored ``key_pool`` or a table with the ``key_lists`` schema, and
    defaults to ``key_lists`` in ``data_dir``. ``actions`` overrides the path of the actions table.
    """
    path = pool_path or input_path(spark, data_dir, KEY_LISTS)
    has_pool_schema = ADD_KEY in spark.read.parquet(path).columns
    table, key_col = (POOL, ADD_KEY) if has_pool_schema else (KEY_LISTS, KEY_TEXT)
    market = Extract(spark, data_dir, path=actions).signed_in(period)
    return key_lists.price_entries(scan_parquet(spark, path, table), key_col, market)


def key_values(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    pool_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``key_values``: total testing-period market spend for each key in the pool.

    Reads the key pool from ``pool_dir`` if given; otherwise builds it from the training period.
    """
    footprints, market = load_footprints_and_market(
        spark, data_dir, training, testing, label=BIC_LABEL
    )
    keys = (
        read_table(spark, pool_dir, POOL)
        if pool_dir
        else pool.addressability_pool(footprints)
    )
    return write_table(pool.key_values(keys, market), output_dir, "key_values")


def key_matrix_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    contracts: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pivot the pool's keys to one column per profile, padding each vehicle to the same row count.

    Also writes ``key_matrix``, with one column per vehicle and profile.
    """
    footprints = load_training_footprints(
        spark, data_dir, training, contracts, BIC_LABEL
    )
    return _write_matrix(
        matrices.build_key_cells(materialize(footprints)), output_dir, "key_matrix"
    )


def value_matrix_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    contracts: Sequence[str] | None = None,
    pool_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each key's testing-period spend, aligned cell by cell with the key matrix.

    Keys without spend are 0 and padding is null. Uses the PSC/NAICS pairs from the pool in
    ``pool_dir``, if given. Also writes ``value_matrix``, with one column per vehicle and profile.
    """
    footprints, market = load_footprints_and_market(
        spark, data_dir, training, testing, contracts, BIC_LABEL
    )
    if pool_dir:
        keys = filter_contract(read_table(spark, pool_dir, POOL), contracts, CONTRACT)
        footprints = build_contract_footprints(keys, CONTRACT)
    cells = materialize(matrices.build_value_cells(footprints, market))
    return _write_matrix(cells, output_dir, "value_matrix")


def _write_matrix(cells: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    matrix = materialize(matrices.assign_cell_positions(cells))
    write_table(matrices.pivot_by_vehicle(matrix), output_dir, name)
    return matrices.pad_to_longest(matrix)


def match_keys(
    spark: SparkSession, data_dir: str, *, period: Period = TESTING_PERIOD
) -> DataFrame:
    """Return the actions in ``period`` that match an entry in any analyst key list."""
    market = Extract(spark, data_dir, ACTION_RECORDS).signed_in(period)
    matched_actions = key_lists.match_keys(
        market, read_table(spark, data_dir, KEY_LISTS)
    )
    return matched_actions.select(ACTION_ID, *PAIR, AMOUNT, "by_pair", "by_key")


def addressable_by_pair(
    spark: SparkSession, data_dir: str, *, period: Period = TESTING_PERIOD
) -> DataFrame:
    """Compute each key list's addressable spend in ``period``, joining on PSC/NAICS pair."""
    market = Extract(spark, data_dir).signed_in(period)
    return key_lists.price_key_lists(
        read_table(spark, data_dir, KEY_LISTS), market, pair_key()
    )


def addressable_by_key(
    spark: SparkSession, data_dir: str, *, period: Period = TESTING_PERIOD
) -> DataFrame:
    """Compute each key list's addressable spend, joining on PSC/NAICS pair and supplier profile."""
    market = Extract(spark, data_dir).signed_in(period)
    return key_lists.price_key_lists(
        read_table(spark, data_dir, KEY_LISTS), market, addressability_key()
    )


def key_list_audit(
    spark: SparkSession, data_dir: str, *, period: Period = TESTING_PERIOD
) -> DataFrame:
    """Report unmatched analyst keys, identifying those that would match once normalized."""
    market = Extract(spark, data_dir).signed_in(period)
    return key_lists.audit_key_lists(read_table(spark, data_dir, KEY_LISTS), market)
