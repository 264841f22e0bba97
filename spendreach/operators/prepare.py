"""Clean, filter and split actions. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendreach.functions.dates import (
    TESTING_PERIOD,
    TRAINING_PERIOD,
    Period,
    fiscal_year,
)
from spendreach.functions.keys import addressability_key
from spendreach.functions.suppliers import NO, OTHER, SMALL, YES, filled
from spendreach.functions.text import blank_to_null, quote_identifier
from spendreach.schema import (
    ADD_KEY,
    ANALYSIS_COLUMNS,
    FISCAL_YEAR,
    LABEL,
    PROFILE,
    PSC,
    DATE_SIGNED,
    SIZE,
)


def project_columns(actions: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the vehicle, pair, profile and amount columns."""
    return actions.select(*leading_columns, *ANALYSIS_COLUMNS)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    return df.withColumns(
        {name: blank_to_null(quote_identifier(name)) for name in string_columns}
    )


def fill_flags(actions: DataFrame) -> DataFrame:
    """Default a missing size to ``O``, and missing women- and veteran-owned flags to ``NO``."""
    return actions.withColumns({flag: filled(flag) for flag in PROFILE})


def recode_size(actions: DataFrame) -> DataFrame:
    """Recode size ``S`` as ``YES`` and ``O`` as ``NO``. Build keys before calling this."""
    return actions.replace({SMALL: YES, OTHER: NO}, subset=SIZE)


def with_fiscal_year(actions: DataFrame) -> DataFrame:
    """Add each action's fiscal year, or null if its date is missing."""
    return actions.withColumn(FISCAL_YEAR, fiscal_year())


def filter_date_range(
    actions: DataFrame, period: Period, date_column: str = DATE_SIGNED
) -> DataFrame:
    """Keep the rows whose date falls within the period."""
    return actions.filter(period.contains(date_column))


def filter_psc_list(
    actions: DataFrame, codes: Sequence[str], column: str = PSC
) -> DataFrame:
    """Keep the rows whose product or service code is in ``codes``."""
    return actions.filter(F.col(column).isin(_as_list(codes)))


def filter_contract(
    df: DataFrame, contracts: Sequence[str] | None, label: str = LABEL
) -> DataFrame:
    """Filter to the given vehicles by exact label match. ``None`` keeps every row."""
    return (
        df if contracts is None else df.filter(F.col(label).isin(_as_list(contracts)))
    )


def _as_list(values: Sequence[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)


def split_train_test(
    actions: DataFrame,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Keep actions in either period and set ``split`` to ``training`` or ``testing``."""
    if training.overlaps(testing):
        raise ValueError(f"the periods {training} and {testing} overlap")
    split = F.when(training.contains(), "training").otherwise("testing")
    return actions.filter(training.contains() | testing.contains()).select(
        split.alias("split"), "*"
    )


def prepare_transactions(
    actions: DataFrame,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
) -> DataFrame:
    """Split typed actions by period, clean strings and flags, and add the addressability key."""
    cleaned = fill_flags(blanks_to_null(split_train_test(actions, training, testing)))
    return cleaned.withColumn(ADD_KEY, addressability_key())
