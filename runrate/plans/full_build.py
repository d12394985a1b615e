"""Full build of the staging, quarantine, audit and fact tables from delivered CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.models.calendar import calendar_months
from runrate.models.monthly import FACT_TABLE
from runrate.models.staging import RAW_TABLE, STAGED_TABLE
from runrate.operators.actions import run_concurrently
from runrate.operators.relational import union_all
from runrate.quality.checks import Check, raise_on_errors
from runrate.quality.quarantine import (
    QUARANTINE_TABLE,
    SOURCE_RULES,
    combine_audits,
    fetch_rule_violations,
)
from runrate.quality.remediation import (
    quarantine_after_fixes,
    store_fix_outcomes,
    staged_after_fixes,
)
from runrate.quality.suites import audit_models, audit_source, monthly_models
from runrate.schemas import RAW_COLUMNS
from runrate.sources.deliveries import read_csv
from runrate.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a build.

    Attributes:
        rules: The source rules whose failing rows are quarantined.
        include_end_month: Keep the month of the latest end date in the calendar.
        stop_before: End the calendar before this date's month at the latest.
        stop_on_error: Raise ``ChecksFailed``, and leave the fact table unchanged, if an error-level
            staging check fails. Otherwise failures are recorded without blocking the build.
    """

    rules: Sequence[Check] = SOURCE_RULES
    include_end_month: bool = False
    stop_before: date | None = None
    stop_on_error: bool = False


@dataclass(frozen=True)
class BuildResult:
    """A completed build's stored tables, check results (one per check) and calendar months."""

    staged: DataFrame
    quarantine: DataFrame
    fact: DataFrame
    check_results: DataFrame
    months: range


def build_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: BuildOptions = BuildOptions(),
    multi_line: bool = False,
) -> BuildResult:
    """Load the CSV files (with headers) from ``input_dir`` and build every table in ``output_dir``."""
    warehouse = Warehouse(spark, output_dir)
    raw = warehouse.table(RAW_TABLE).replace(read_csv(spark, input_dir, multi_line))
    return build(warehouse, raw, options)


def build(
    warehouse: Warehouse,
    raw: DataFrame,
    options: BuildOptions = BuildOptions(),
    *,
    broken: DataFrame | None = None,
    outcomes: DataFrame | None = None,
) -> BuildResult:
    """Overwrite the staging, quarantine, audit and fact tables.

    Every table is derived from ``raw`` and the fixes stored in the warehouse, so an interrupted
    build is safe to rerun. The checks run against the stored tables.

    To avoid recomputation, pass the export's ``fetch_rule_violations`` result as ``broken``, and
    the ``outcomes`` of a ``remediate`` call that has just restaged the export.
    """
    spark = warehouse.spark
    raw = raw.select(*RAW_COLUMNS)
    broken = fetch_rule_violations(raw, options.rules) if broken is None else broken
    if outcomes is None:
        outcomes = store_fix_outcomes(warehouse, broken)
        staged = warehouse.table(STAGED_TABLE).replace(
            staged_after_fixes(outcomes, raw)
        )
    else:
        staged = warehouse.table(STAGED_TABLE).read()
    months = calendar_months(staged, options.include_end_month, options.stop_before)

    def publish_quarantine() -> DataFrame:
        results = audit_source(warehouse, broken, options.rules)
        quarantine = quarantine_after_fixes(
            outcomes, combine_audits(warehouse, options.rules), options.rules
        )
        warehouse.table(QUARANTINE_TABLE).replace(quarantine)
        return results

    def check_staging() -> DataFrame:
        return audit_models(warehouse, {"staging": staged}, count_rows=False)

    def publish_fact() -> DataFrame:
        return _build_models(warehouse, staged, months)

    if options.stop_on_error:
        results = run_concurrently(spark, publish_quarantine, check_staging)
        raise_on_errors(union_all(results))
        results.append(publish_fact())
    else:
        results = run_concurrently(
            spark, publish_quarantine, check_staging, publish_fact
        )
    return BuildResult(
        staged=staged,
        quarantine=warehouse.table(QUARANTINE_TABLE).read(),
        fact=warehouse.table(FACT_TABLE).read(),
        check_results=union_all(results).drop("rows_checked"),
        months=months,
    )


def _build_models(warehouse: Warehouse, staged: DataFrame, months: range) -> DataFrame:
    """Publish the fact table and return the check results for the monthly models."""
    models = monthly_models(staged, months)
    fact = models.pop("fact")
    results = run_concurrently(
        warehouse.spark,
        lambda: audit_models(warehouse, models),
        lambda: audit_models(
            warehouse, {"fact": warehouse.table(FACT_TABLE).replace(fact)}
        ),
    )
    return union_all(results)
