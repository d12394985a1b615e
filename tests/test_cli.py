"""Test the CLI end to end, from CSV input to printed reports."""

import pytest

from runrate.catalog import JOBS
from runrate.cli import main
from tests.builders import csv_text, collect_sorted, subscription, write_tables

VALID_ROW = subscription(1, "2025-01-01", "2025-03-31", 1200)
INVERTED_DATES_ROW = subscription(2, "2025-05-01", "2025-04-01", 7)


@pytest.fixture
def runrate(spark, capsys):
    """Run a command in the test SparkSession and return its exit code and output without spaces."""

    def run(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr()).replace(" ", "")

    return run


@pytest.fixture
def folders(tmp_path):
    def prepare_path_args(content):
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "export.csv").write_text(content)
        return ("--input", tmp_path / "in"), ("--warehouse", tmp_path / "out")

    return prepare_path_args


def test_build_then_report_and_query(runrate, folders):
    input_args, warehouse_args = folders(csv_text([VALID_ROW, INVERTED_DATES_ROW]))
    exit_code, output = runrate(
        "build", *input_args, *warehouse_args, "--include-end-month"
    )
    assert exit_code == 0
    assert "|pass|37|" in output and "|warn|1|" in output

    _, output = runrate("report", *warehouse_args)
    assert (
        "|2025-03-01|1200.0|1|" in output
        and "|assert_valid_subscription_dates|1|" in output
    )

    _, output = runrate(
        "sql", *warehouse_args, "SELECT sum(monthly_arr) FROM fct_monthly_arr"
    )
    assert "|3600.0|" in output


def test_build_fails_when_loaded_rows_fail_quality_check(runrate, folders):
    input_args, warehouse_args = folders(csv_text([VALID_ROW, VALID_ROW]))
    runrate("load", *input_args, *warehouse_args)
    exit_code, output = runrate("build", *warehouse_args, "--stop-on-error")
    assert exit_code == 1 and "unique_subscription_id" in output
    exit_code, output = runrate("report", *warehouse_args)
    assert exit_code == 1 and "fct_monthly_arr" in output


def test_load_and_ingest_report_rejected_input(runrate, folders):
    # The last line is deliberately malformed.
    input_args, warehouse_args = folders(csv_text([VALID_ROW]) + "broken\n")
    assert (
        "|export.csv|1|3|structure|" in runrate("load", *input_args, *warehouse_args)[1]
    )
    assert (
        "Loaded1rows" in runrate("load", *input_args, *warehouse_args, "--by-line")[1]
    )
    assert (
        runrate("tables", *warehouse_args)[1]
        == "raw_subscriptions\nrefused_files\nrejected_lines\n"
    )
    assert (
        runrate("tables", *warehouse_args, "--superseded")[1].count(
            "/raw_subscriptions/"
        )
        == 1
    )
    assert "|export.csv|1|1|0|0|" in runrate("ingest", *input_args, *warehouse_args)[1]


def test_job_accepts_options_and_writes_output(spark, runrate, tmp_path):
    data_dir = write_tables(tmp_path, raw_subscriptions=[VALID_ROW])
    output_dir = tmp_path / "result"
    runrate(
        "run",
        "renewals_at_risk",
        "--data",
        data_dir,
        "--as-of=2025-03-01",
        "--output",
        output_dir,
    )
    assert collect_sorted(
        spark.read.parquet(str(output_dir)), "account_id", "days_left"
    ) == [(1, 30)]


def test_missing_input_is_reported(runrate, tmp_path):
    exit_code, output = runrate("run", "arr_bridge", "--data", tmp_path)
    assert exit_code == 1 and "raw_subscriptions.parquet" in output


@pytest.mark.parametrize("name", JOBS)
def test_job_help_includes_docstring(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main(["run", name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out
