"""Pack input columns into a struct so they cannot collide with an operator's temporary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def pack(input_df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack each row into a struct column and add temporary columns computed from the input."""
    return input_df.select(F.struct("*").alias(ROW), *_alias_columns(temp_cols))


def unpack(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the packed columns and append the result columns, replacing any of the same name."""
    names = (
        name
        for name in packed_df.schema[ROW].dataType.names
        if name.lower() not in result_cols
    )
    return packed_df.select(
        *(F.col(ROW)[name].alias(name) for name in names), *_alias_columns(result_cols)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
