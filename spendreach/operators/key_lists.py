"""Match analyst-supplied key lists to actions and compute their obligations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.keys import (
    KEY_SEPARATOR,
    addressability_key,
    has_pair,
    pair_key,
)
from spendreach.functions.money import null_to_zero, total
from spendreach.functions.text import blank_to_null, is_present
from spendreach.operators.addressability import ADDRESSABLE, market_by_pair
from spendreach.operators.joins import LookupTable, lookup_join
from spendreach.schema import PROFILE

KEY_TEXT = "key_text"


def match_keys(market: DataFrame, key_lists: DataFrame) -> DataFrame:
    """Return actions whose pair key (``by_pair``) or five-field key (``by_key``) is on any list.

    Each action appears once, even if it matches multiple lists.
    """
    keys = key_lists.filter(is_present(KEY_TEXT)).select(KEY_TEXT).distinct()
    key_lookup = LookupTable(keys.withColumn("listed", F.lit(True)))
    matched = market.filter(has_pair())
    for flag_column, key in (("by_pair", pair_key()), ("by_key", addressability_key())):
        matched = key_lookup.join_to(
            matched.withColumn(KEY_TEXT, key), KEY_TEXT, "left"
        )
        matched = matched.withColumnRenamed("listed", flag_column)
    return (
        matched.filter(F.col("by_pair") | F.col("by_key"))
        .fillna({"by_pair": False, "by_key": False})
        .drop(KEY_TEXT)
    )


def price_key_lists(key_lists: DataFrame, market: DataFrame, key: Column) -> DataFrame:
    """Per list, count distinct keys and those matching an action's ``key``, and sum obligations."""
    entries = key_lists.select(
        "list_id", blank_to_null(KEY_TEXT).alias(KEY_TEXT)
    ).distinct()
    return (
        lookup_join(
            entries, _obligations_by_key(market, key.alias(KEY_TEXT)), KEY_TEXT, "left"
        )
        .groupBy("list_id")
        .agg(
            F.count(KEY_TEXT).alias("key_count"),
            F.count("price").alias("matched_keys"),
            total("price").alias(ADDRESSABLE),
        )
    )


def price_entries(entries: DataFrame, key: str, market: DataFrame) -> DataFrame:
    """Add ``key_value``, the market obligations for the five-field key in column ``key``.

    Unmatched keys get 0. Empty or null entries are padding and get a null key and value.
    """
    key_totals = _obligations_by_key(market, addressability_key().alias(key))
    joined = lookup_join(
        entries.withColumn(key, blank_to_null(key)), key_totals, key, "left"
    )
    value = F.when(F.col(key).isNotNull(), null_to_zero("price"))
    return joined.select(*entries.columns, value.alias("key_value"))


def _obligations_by_key(market: DataFrame, key: Column) -> DataFrame:
    return market.filter(has_pair()).groupBy(key).agg(total().alias("price"))


def audit_key_lists(key_lists: DataFrame, market: DataFrame) -> DataFrame:
    """Return listed keys that match no action, with a ``repaired_key`` if normalizing finds a match.

    Normalization trims spaces, converts to uppercase and replaces dashes with underscores.
    ``missed_obligations`` is the total for the repaired key.
    """
    key_totals = (
        market_by_pair(market, *PROFILE)
        .select(
            F.explode(F.array(pair_key(), addressability_key())).alias("spelling"),
            "obligations",
        )
        .groupBy("spelling")
        .agg(total("obligations").alias("price"))
    )
    normalized_key = F.replace(
        F.upper(F.trim(KEY_TEXT)), F.lit("-"), F.lit(KEY_SEPARATOR)
    )
    entries = (
        key_lists.filter(is_present(KEY_TEXT)).select("list_id", KEY_TEXT).distinct()
    )
    candidates = entries.withColumn(
        "spelling", F.explode(F.array_distinct(F.array(KEY_TEXT, normalized_key)))
    )
    matched_key = F.when(F.col("price").isNotNull(), F.col("spelling"))
    return (
        lookup_join(candidates, key_totals, "spelling", "left")
        .groupBy("list_id", KEY_TEXT)
        .agg(
            F.count_if(matched_key == F.col(KEY_TEXT)).alias("as_written"),
            F.max(matched_key).alias("repaired_key"),
            total("price").alias("missed_obligations"),
        )
        .filter(F.col("as_written") == 0)
        .drop("as_written")
    )
