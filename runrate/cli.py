"""Build, check and query monthly ARR tables with Apache Spark.

The exit status is 1 if an error-level check fails or a table is missing, and 2 for wrong usage.
"""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from runrate.catalog import JOBS
from runrate.models import reports
from runrate.models.monthly import FACT_TABLE
from runrate.models.staging import RAW_TABLE
from runrate.plans import csv_intake, full_build
from runrate.quality.checks import PASS, ChecksFailed, raise_on_errors
from runrate.quality.quarantine import ALL_RULES, SOURCE_RULES, read_quarantine
from runrate.session import get_session
from runrate.sources import deliveries
from runrate.sources.warehouse import Warehouse
from runrate.streaming.intake import CsvFolderIngest

# The flag for each optional parameter that a job may have.
_JOB_OPTIONS = {
    "warehouse_dir": (
        "--warehouse",
        {"help": "folder of stored tables (default: temporary)"},
    ),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "day of the report (%(default)s)"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail if an error-level check does"},
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("runrate").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.command(get_session(dict(args.conf)), args)
    except (AnalysisException, ChecksFailed, FileNotFoundError) as error:
        print(f"runrate: {error}", file=sys.stderr)
        return 1
    return 0


def build(spark: SparkSession, args: Namespace) -> None:
    """Build staging, quarantine, audit tables and the fact, and run all checks."""
    options = full_build.BuildOptions(
        rules=ALL_RULES if args.late_close_rule else SOURCE_RULES,
        include_end_month=args.include_end_month,
        stop_before=args.stop_before,
        stop_on_error=args.stop_on_error,
    )
    warehouse = Warehouse(spark, args.warehouse)
    raw = warehouse.table(RAW_TABLE)
    if args.input:
        raw.replace(deliveries.read_csv(spark, args.input, args.multi_line))
    results = full_build.build(warehouse, raw.read(), options).check_results
    _show("Checks by status", results.groupBy("status").count().orderBy("status"), args)
    _show("Checks with failures", results.filter(results.status != PASS), args)
    raise_on_errors(results)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV files into the raw table, turning away malformed files or lines."""
    loader = csv_intake.load_good_lines if args.by_line else csv_intake.load_whole_files
    loaded = loader(
        Warehouse(spark, args.warehouse), deliveries.read_lines(spark, args.input)
    )
    print(f"Loaded {loaded.accepted.count()} rows")
    _show("Turned away", loaded.turned_away, args)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Take in the CSV files that have landed in a folder since the last run."""
    job = CsvFolderIngest(Warehouse(spark, args.warehouse))
    lines = deliveries.stream_lines(spark, args.input)
    if args.every:
        job.start(lines, args.every).awaitTermination()
    else:
        _show("Lines per file", job.catch_up(lines).orderBy("file_name"), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Print the headline figures, the quarantine and the monthly ARR of a built warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    fact = warehouse.table(FACT_TABLE).read()
    _show("Latest month", reports.headline_kpis(fact), args)
    _show(
        "Quarantine by reason",
        reports.quarantine_counts(read_quarantine(warehouse)),
        args,
    )
    _show("Total ARR by month", reports.arr_series(fact), args)
    _show("Account months", reports.monthly_report(fact), args)


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the tables of a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.table_names():
        for line in (
            warehouse.table(name).superseded_folders() if args.superseded else [name]
        ):
            print(line)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the tables of a warehouse."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.query), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one job over a folder of Parquet tables; "run --help" lists them."""
    options = {
        name: getattr(args, name) for name in _JOB_OPTIONS if hasattr(args, name)
    }
    _write_or_show(JOBS[args.job](spark, args.data, **options), args)


def _show(title: str, rows: DataFrame, args: Namespace) -> None:
    print(title)
    rows.show(args.rows, truncate=False)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.option("header", True).save(args.output, args.format)
    else:
        rows.show(args.rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="Spark setting, as KEY=VALUE",
    )
    common.add_argument(
        "--rows", type=int, default=50, help="rows to print (%(default)s)"
    )
    common.add_argument("--verbose", action="store_true", help="log every write")
    stored = ArgumentParser(add_help=False, parents=[common])
    stored.add_argument("--warehouse", required=True, help="folder of stored tables")
    from_csv = ArgumentParser(add_help=False, parents=[stored])
    from_csv.add_argument(
        "--input", required=True, help="folder of CSV files with a header"
    )
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new folder for the whole result, instead of printing"
    )
    output.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )

    parser = ArgumentParser(prog="runrate", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function: Callable[..., None], *parents: ArgumentParser) -> ArgumentParser:
        command = commands.add_parser(
            function.__name__, parents=parents, **_help_from_docstring(function)
        )
        command.set_defaults(command=function)
        return command

    _add_build_options(add(build, stored))
    add(load, from_csv).add_argument(
        "--by-line",
        action="store_true",
        help="turn away single lines instead of whole files",
    )
    add(ingest, from_csv).add_argument(
        "--every", help="keep running, for example '5 minutes'"
    )
    add(report, stored)
    add(tables, stored).add_argument(
        "--superseded",
        action="store_true",
        help="list their folders that are no longer current",
    )
    add(sql, stored, output).add_argument("query")
    _add_job_subparsers(add(run), [common, output])
    return parser


def _add_build_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--input", help='folder of CSV files (default: what "load" has stored)'
    )
    switches = {
        "--stop-on-error": "leave the fact as it is if a staging check fails",
        "--late-close-rule": "also quarantine deals that were signed after their start",
        "--include-end-month": "keep the month of the latest end date in the calendar",
        "--multi-line": "allow line breaks in quoted values",
    }
    for flag, meaning in switches.items():
        command.add_argument(flag, action="store_true", help=meaning)
    command.add_argument(
        "--stop-before",
        type=date.fromisoformat,
        help="end the calendar before this day's month",
    )


def _add_job_subparsers(command: ArgumentParser, parents: list[ArgumentParser]) -> None:
    jobs = command.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, function in JOBS.items():
        job = jobs.add_parser(name, parents=parents, **_help_from_docstring(function))
        job.add_argument("--data", required=True, help="folder of input tables")
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in _JOB_OPTIONS:
                flag, details = _JOB_OPTIONS[parameter.name]
                job.add_argument(
                    flag, dest=parameter.name, default=parameter.default, **details
                )


def _help_from_docstring(function: Callable[..., object]) -> dict[str, str]:
    """A function's docstring as the summary and description of a command."""
    text = inspect.getdoc(function).replace("``", "")
    return {"help": text.splitlines()[0].replace("%", "%%"), "description": text}
