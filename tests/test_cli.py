"""Tests for the command-line interface."""

from datetime import date

import pytest

from spendreach import Period, SetAside, cli
from tests.support import assert_rows_equal, read_output_table


def test_runs_job_with_options_and_writes_result(spark, worked_dir, output_dir, capsys):
    options = ["--training", "FY2015", "--contracts", "A", "--profile", "O_NO_NO"]
    cli.main(["addressable_spend", worked_dir, *options, "--result-dir", output_dir])
    assert "140.00" in capsys.readouterr().out
    assert_rows_equal(
        read_output_table(spark, output_dir, "addressable_spend_result"),
        [("A", 2, 140)],
    )


def test_logs_reported_metrics(spark, worked_dir, caplog):
    cli.main(["small_business_report", worked_dir, "--agency", ""])
    assert "'contract': 'A', 'threshold': 0.275" in caplog.text


def test_parses_options_by_type():
    def parse(command):
        return cli.build_parser().parse_args(command.split())

    options = parse("addressable_spend_as_of in --days 2016-01-05 --testing FY2017")
    assert (options.days, options.testing) == ([date(2016, 1, 5)], Period.fiscal(2017))
    assert parse("set_aside_breakdown in --setting sb+vo").setting == SetAside(
        sb=True, vo=True
    )
    assert parse("trim_sensitivity in --percents 1 2").percents == [1, 2]
    assert parse("prepare_transactions in --cache").cache is True


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_rejects_invalid_option_before_running_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["addressable_spend", "in", "--profile", "large"])
    assert "--profile" in capsys.readouterr().err
