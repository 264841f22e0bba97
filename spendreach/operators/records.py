"""Reassemble multiline CSV records from a file that is split across tasks.

A task that starts mid-file cannot tell whether it is inside a quoted field. In well-formed CSV,
that is the case exactly when the running count of preceding quotes is odd.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.functions.delimiters import is_csv_record, without_carriage_return
from spendreach.operators.ranking import running_total
from spendreach.sources.scratch import materialize


def reassemble_multiline_records(raw_lines: DataFrame) -> DataFrame:
    """Return the text of each ``record``, including headers, from a source split on line feeds.

    A stray or unclosed quote fails the job, since it would merge all later lines into one record.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    # The generated IDs increase within each file block. Materialize them to keep them stable.
    lines = materialize(
        raw_lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("number"),
            quote_count.alias("quotes"),
            "value",
        )
    )
    block, quotes = F.col("block"), F.col("quotes")
    starts_record = (F.col("running") - quotes) % 2 == 0
    ends_record = F.col("running") % 2 == 0
    # Add the quotes opened or closed on other lines, so each line can be validated as a record.
    balanced_line = F.concat(
        F.when(starts_record, "").otherwise('"'),
        without_carriage_return(F.col("value")),
        F.when(ends_record, "").otherwise('"'),
    )
    quote_error = F.raise_error(
        F.concat(F.lit("a stray or unclosed quote in "), "file")
    )
    is_valid = is_csv_record(balanced_line) & (F.col("group_total") % 2 == 0)
    start_flag = F.when(is_valid, starts_record.cast("int")).otherwise(quote_error)
    flagged_lines = running_total(lines, ["file"], block, ["number"], quotes).select(
        "file", block, "number", "value", start_flag.alias("starts")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(block, "number", "value")))
    return (
        running_total(
            materialize(flagged_lines), ["file"], block, ["number"], F.col("starts")
        )
        .groupBy("file", "running")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("record"))
        .select("record")
    )
