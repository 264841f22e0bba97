"""Helpers for missing strings, which extracts encode as null, empty or sometimes ``NA``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "NA"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so dots and other punctuation are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_present(text: Column | str) -> Column:
    """Return a predicate for non-null, non-empty strings that supports Parquet filter pushdown."""
    return as_column(text) != ""


def missing(text: Column | str) -> Column:
    """Return true for null or empty strings and false otherwise; never null."""
    text = as_column(text)
    return text.isNull() | (text == "")


def blank_to_null(text: Column | str, *null_values: str) -> Column:
    """Replace empty strings and any of ``null_values`` with null."""
    text = as_column(text)
    return F.when(~text.isin("", *null_values) if null_values else text != "", text)
