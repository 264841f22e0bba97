"""Tests for reading delimited files. All data, including malformed records, is synthetic."""

import csv
import io
import re
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from spendreach.plans import addressable, archive, corrections, shares
from spendreach.schema import ACTION_COLUMNS, AMOUNT, CATEGORY, LEGACY_COLUMNS, PSC
from spendreach.sources import files
from spendreach.streaming import upkeep
from tests.datasets import build_example_tables
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    read_output_table,
    written_plans,
)

SAMPLE_COLUMNS = ["a", "b", "c"]
HEADER = "\t".join(ACTION_COLUMNS)


def write(directory, name, *lines, end="\n"):
    directory.mkdir(exist_ok=True)
    (directory / name).write_text(
        "".join(line + end for line in lines), newline="", encoding="utf-8"
    )
    return str(directory)


def make_action_line(date_signed, amount, **overrides):
    fields = {
        "date_signed": date_signed,
        PSC: "0742",
        "naics_code": "1",
        AMOUNT: amount,
        **overrides,
    }
    return "\t".join(fields.get(name, "") for name in ACTION_COLUMNS)


def to_delimited_lines(records, columns, separator):
    rows = ([record.get(name) for name in columns] for record in records)
    return [
        separator.join("" if v is None else str(v) for v in row)
        for row in (columns, *rows)
    ]


@pytest.fixture
def ragged(tmp_path):
    lines = ['1\t"open\tz', "2\tshort", "", "a\tb\tc", "3\t\tNA", "#4\t x \t\0y\textra"]
    return write(tmp_path, "extract.tsv", "a\tb\tc", *lines, '5\t"x\ty \\"q\\""\t""')


@pytest.mark.parametrize("job", [upkeep.stream_extract_ingest])
def test_header_with_swapped_columns_is_rejected(spark, tmp_path, job):
    swapped_header = HEADER.replace(f"{PSC}\tnaics_code", f"naics_code\t{PSC}")
    input_dir = write(
        tmp_path,
        "joined.tsv",
        HEADER,
        swapped_header,
        make_action_line("2016-01-05", "1"),
    )
    with pytest.raises(Exception, match="another order"):
        job(spark, input_dir).collect()


def generate_random_records(seed, tokens):
    rng = Random(seed)
    random_strings = iter(
        lambda: "".join(rng.choices(tokens, k=rng.randrange(5))), None
    )
    return [
        (str(record_id), next(random_strings), next(random_strings))
        for record_id in range(400)
    ]


def to_csv_record(record, end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(record)
    return buffer.getvalue().removesuffix("\r\n") + end


@pytest.fixture
def export(tmp_path):
    return write(
        tmp_path / "exports",
        "export.csv",
        "," + ",".join(LEGACY_COLUMNS[1:]),
        '1,W1," NA ",\tB ,,"two\nlines",F,0012, 7.125 ,7E12,NA,2016/01/05,S,007',
        'x,W2,A,B,,"say ""hi""",F,0012,$5,7E12,NA,junk,S,007',
        "",
    )


def test_legacy_export_is_trimmed_and_cast(spark, export):
    archive.load_legacy_csv(spark, export)
    columns = [
        "row_index",
        "ag_name",
        "bureau_name",
        "cd_descofcontreq",
        "obligatedamount",
    ]
    assert_rows_equal(
        spark.table("legacy_records").select(*columns, "vend_dunsnumber"),
        [
            (1, None, "B", "two\nlines", Decimal("7.13"), "007"),
            (None, "A", "B", 'say "hi"', None, "007"),
        ],
    )


def test_scan_csv_lines_quarantines_malformed_records(spark, export, output_dir):
    archive.scan_csv_lines(spark, export, output_dir=output_dir)
    accepted_df = spark.table("raw_legacy_records")
    assert_rows_equal(accepted_df.select("row_index", "refidvid_piid"), [("x", "NA")])
    quarantined_df = read_output_table(spark, output_dir, "quarantined_csv_lines")
    assert_rows_equal(
        quarantined_df.select("file_name", quarantined_df.line_text.substr(1, 5)),
        [("export.csv", "1,W1,"), ("export.csv", "lines")],
    )


@pytest.fixture
def worked_text(tmp_path):
    lines = to_delimited_lines(
        build_example_tables()["contract_actions"], ACTION_COLUMNS, "\t"
    )
    return write(tmp_path / "text", "all.tsv", *lines)


def test_report_from_text_equals_report_from_tables(spark, worked_dir, tmp_path):
    tables = build_example_tables()
    market_lines = to_delimited_lines(
        tables["contract_actions"][5:13], ACTION_COLUMNS, "\t"
    )
    columns = [
        "tier",
        "notes",
        "contract_name",
        "managing_agency",
        "unique_contract_id",
    ]
    inventory_lines = to_delimited_lines(tables["contract_inventory"], columns, ",")
    assert_rows_equal(
        shares.small_business_report_from_tsv(
            spark,
            write(tmp_path / "market", "fy16.tsv", *market_lines),
            write(
                tmp_path / "inventory", "inventory.csv", *inventory_lines, end="\r\n"
            ),
        ),
        shares.small_business_report(spark, worked_dir),
    )


MIXED_LINES = {
    HEADER: "header",
    "": "empty",
    " ": "bad_field_count",
    make_action_line("2016-01-05", "1") + "\tsurplus": "bad_field_count",
    make_action_line("2016-02-30", "junk"): "bad_date",
    make_action_line("2016-01-05", "$5"): "bad_amount",
    make_action_line("2016-01-05", "NA", level_1_category="NA"): "loaded",
    make_action_line("2015/01/05", "1.5e1", level_1_category='19" racks'): "loaded",
}
BAD_LINES = [
    (text, status) for text, status in MIXED_LINES.items() if status.startswith("bad")
]


@pytest.mark.parametrize("job", [upkeep.stream_extract_ingest])
def test_ingest_scans_input_once(spark, tmp_path, job):
    input_dir = write(tmp_path / "text", "fy16.tsv", *MIXED_LINES)
    with written_plans() as plans:
        result_df = job(spark, input_dir)
    assert (
        len(
            re.findall(
                "FileScan text|ExistingRDD",
                "".join([*plans, get_physical_plan(result_df)]),
            )
        )
        == 1
    )


def test_ingest_recovers_partially_committed_batch(
    spark, tmp_path, output_dir, monkeypatch
):
    input_dir = write(tmp_path / "inbox", "first.tsv", *MIXED_LINES)
    original_move_into = files.move_into

    def move_one_partition_then_fail(session, source_dir, _, target_dir):
        original_move_into(
            session, source_dir, "fiscal_year=2015/*.parquet", target_dir
        )
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="by the test"):
        patch.setattr(files, "move_into", move_one_partition_then_fail)
        upkeep.stream_extract_ingest(spark, input_dir, output_dir=output_dir)
    recovered_df = upkeep.stream_extract_ingest(spark, input_dir, output_dir=output_dir)
    assert_rows_equal(recovered_df, [(2015, 1, 15), (2016, 1, 0)])


def test_ingest_processes_each_file_exactly_once_across_restarts(
    spark, tmp_path, output_dir
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest():
        return upkeep.stream_extract_ingest(
            spark, str(input_dir), output_dir=output_dir, files_per_batch=1
        )

    assert ingest().isEmpty()
    write(input_dir, "first.tsv", *MIXED_LINES)
    assert_rows_equal(ingest(), [(2015, 1, 15), (2016, 1, 0)])
    write(input_dir, "second.tsv", HEADER, make_action_line("2016-03-01", "2"))
    write(input_dir, "third.tsv", HEADER, make_action_line("2016-03-01", "2"))
    assert_rows_equal(ingest(), [(2015, 1, 15), (2016, 3, 4)])

    # Delete the last batch's checkpoint commit files to simulate a crash right after its write.
    commit_files = list(Path(output_dir).glob("*/_checkpoint/commits/*2*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert_rows_equal(ingest(), [(2015, 1, 15), (2016, 3, 4)])
    assert_rows_equal(
        read_output_table(spark, output_dir, "quarantined_lines").drop("file_name"),
        BAD_LINES,
    )


def test_ingested_actions_feed_downstream_streams_and_reports(
    spark, worked_text, output_dir
):
    upkeep.stream_extract_ingest(spark, worked_text, output_dir=output_dir)
    assert_rows_equal(
        addressable.addressable_spend(spark, output_dir), [("A", 2, 305), ("B", 1, 65)]
    )
    monthly_df = upkeep.stream_addressable_spend(spark, output_dir)
    assert_rows_equal(
        monthly_df.groupBy("contract").sum("addressable_obligations"),
        [("A", 305), ("B", 65)],
    )
    with pytest.raises(ValueError, match="action_id"):
        upkeep.stream_deduplicated_totals(spark, output_dir)


def test_refresh_overwrites_only_target_year_partition(spark, worked_dir, tmp_path):
    def refresh(name, *lines):
        updates_dir = write(tmp_path / name, "newer.tsv", HEADER, *lines)
        result_df = corrections.refresh_fiscal_year(
            spark, worked_dir, updates_dir, output_dir=str(tmp_path)
        )
        return result_df.filter("fiscal_year IN (2015, 2016)")

    def get_other_partition_mtimes():
        paths = tmp_path.glob("contract_actions.parquet/fiscal_year=201[457]/*.parquet")
        return {path: path.stat().st_mtime_ns for path in paths}

    assert_rows_equal(
        refresh("none", make_action_line("2015-01-05", "9")),
        [(2015, 4, 320), (2016, 8, 1265)],
    )
    original_mtimes = get_other_partition_mtimes()
    for _ in range(2):
        refreshed_df = refresh(
            "some",
            make_action_line("2015-01-05", "9"),
            make_action_line("2016-01-05", "7"),
            "2016-01-06",
        )
        assert_rows_equal(refreshed_df, [(2015, 4, 320), (2016, 2, 7)])
    assert len(original_mtimes) == 3 and get_other_partition_mtimes() == original_mtimes


def test_refresh_rebuilds_table_after_incomplete_initial_load(
    spark, worked_dir, tmp_path
):
    updates_dir = write(
        tmp_path / "text", "newer.tsv", HEADER, make_action_line("2016-01-05", "7")
    )

    def refresh():
        return corrections.refresh_fiscal_year(
            spark, worked_dir, updates_dir, output_dir=str(tmp_path)
        )

    expected = refresh().collect()
    table_path = tmp_path / "contract_actions.parquet"
    for file in [
        table_path / "_SUCCESS",
        *table_path.glob("fiscal_year=2015/*.parquet"),
    ]:
        file.unlink()
    assert_rows_equal(refresh(), expected)
