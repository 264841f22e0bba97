"""Build key pools (footprints crossed with supplier profiles) and compute obligations per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.keys import addressability_key
from spendreach.functions.money import null_to_zero
from spendreach.functions.suppliers import PROFILES, Profile
from spendreach.operators.addressability import market_by_pair
from spendreach.operators.prepare import fill_flags
from spendreach.schema import ADD_KEY, CONTRACT, KEY, PROFILE


def expand_profiles(pairs: DataFrame) -> DataFrame:
    """Explode each row into all eight supplier profiles, including those absent from the data."""
    profiles = F.array(*(F.struct(*profile.labels()) for profile in PROFILES))
    return pairs.select("*", F.inline(profiles))


def addressability_pool(footprints: DataFrame) -> DataFrame:
    """Generate each vehicle's candidate keys by crossing its pairs with all eight profiles."""
    return expand_profiles(footprints).withColumn(ADD_KEY, addressability_key())


def pull_keys(
    pool: DataFrame,
    contract: str,
    size: str | None = None,
    women_owned: str | None = None,
    veteran_owned: str | None = None,
) -> DataFrame:
    """Filter the pool by vehicle and profile. Omitted profile fields match any value."""
    for column, value in zip(
        [CONTRACT, *PROFILE], (contract, size, women_owned, veteran_owned)
    ):
        if value is not None:
            pool = pool.filter(F.col(column) == value)
    return pool


def pull_keys_by_suffix(
    pool: DataFrame, key: str = ADD_KEY, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Keep rows whose ``key`` ends with one of the profiles, adding that suffix as ``profile``."""
    suffix_matches = (
        F.when(F.col(key).endswith(suffix), suffix) for suffix in map(str, profiles)
    )
    return pool.withColumn("profile", F.coalesce(*suffix_matches)).dropna(
        subset="profile"
    )


def key_values(pool: DataFrame, market: DataFrame) -> DataFrame:
    """Add ``key_value``, the total market obligations for each key, defaulting to 0."""
    joined = pool.join(market_by_pair(fill_flags(market), *PROFILE), KEY, "left")
    return joined.select(*pool.columns, null_to_zero("obligations").alias("key_value"))
