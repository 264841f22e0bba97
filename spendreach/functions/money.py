"""Parsing, summing and dividing dollar amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendreach.functions.text import as_column
from spendreach.schema import AMOUNT, MONEY, MONEY_TOTAL

# Only cast values with short exponents, since rescaling 1e-999999999 to cents would stall a task.
# Values that small underflow to 0. Zero with any exponent is also 0, even if the cast rejects it.
_MANTISSA_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^ *+[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})? *+\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"^ *+[+-]?(?:{_MANTISSA_PATTERN}[eE]-0*+[1-9]\d{{4,}}|(?:0++\.?0*+|\.0++)[eE][+-]?\d++) *+\z"


def parse_amounts(text: Column | str) -> Column:
    """Parse a string column as dollar amounts, rounding half away from zero to the nearest cent.

    A sign, an exponent and surrounding spaces are allowed. Other formats, such as ``$5`` or
    ``1,200``, and values that overflow the money type return null.
    """
    text = as_column(text)
    amount = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY))
    return F.coalesce(amount, F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), 0))


def null_to_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``MONEY_TOTAL``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str = AMOUNT, where: Column | None = None) -> Column:
    """Sum dollar amounts, optionally filtered by ``where``; 0 if there is nothing to sum."""
    return null_to_zero(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def sum_counts(count: Column | str, where: Column | None = None) -> Column:
    """Sum a count column, with the same filtering and null handling as :func:`total`."""
    return F.coalesce(
        F.sum(count if where is None else F.when(where, as_column(count))), F.lit(0)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
