"""Data quality check suites for each model, and runners that write failures to audit tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_replace, when

from runrate.functions.dates import date_month
from runrate.models import calendar, monthly
from runrate.models.staging import stage_subscriptions
from runrate.operators.actions import run_concurrently, compact_partitions
from runrate.operators.relational import union_all
from runrate.quality.checks import (
    PASS,
    Check,
    accepted_values,
    check_results,
    failing_rows,
    non_negative,
    not_null,
    screen_table,
    unique,
    unique_per_month,
)
from runrate.quality.quarantine import SOURCE_RULES, audit_rules, audit_table
from runrate.schemas import CHANGE_CATEGORIES, PRODUCT_LINES, STAGED_COLUMNS, STATUSES
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Warehouse

NOT_NULL_CHECKS = tuple(
    not_null(name) for name in STAGED_COLUMNS if name != "deal_close_date"
)
ACCEPTED_VALUES_CHECKS = (
    accepted_values("product_line", PRODUCT_LINES),
    accepted_values("status", STATUSES),
)
UNIQUE_ID_CHECK = unique("subscription_id")

SUITES: Mapping[str, Sequence[Check]] = {
    "staging": (
        *NOT_NULL_CHECKS,
        UNIQUE_ID_CHECK,
        *ACCEPTED_VALUES_CHECKS,
        non_negative("arr_usd"),
    ),
    "spine": (not_null("date_month"), unique("date_month")),
    "subscription_months": (
        *map(
            not_null,
            ("account_id", "subscription_id", "product_line", "arr_usd", "date_month"),
        ),
        unique_per_month("subscription_id"),
    ),
    "account_months": (
        *map(not_null, monthly.SERIES_COLUMNS),
        unique_per_month("account_id"),
    ),
    "fact": (
        *map(not_null, monthly.FACT_COLUMNS),
        unique_per_month("account_id"),
        non_negative("monthly_arr"),
        accepted_values("change_category", CHANGE_CATEGORIES),
    ),
}


def monthly_models(staged: DataFrame, months: range) -> dict[str, DataFrame]:
    """Build the four monthly models, keyed by suite name. Account steps are computed only once."""
    horizon = lit(months.stop)
    steps = materialize(monthly.account_steps(staged, horizon))
    month_numbers = staged.sparkSession.range(
        months.start, months.stop, numPartitions=1
    )
    return {
        "spine": month_numbers.select(date_month(col("id").cast("int"))),
        "subscription_months": calendar.subscription_months(staged, horizon),
        "account_months": monthly.series_from_steps(steps),
        "fact": monthly.fact_from_steps(steps),
    }


def audit_models(
    warehouse: Warehouse, models: Mapping[str, DataFrame], count_rows: bool = True
) -> DataFrame:
    """Run each model's suite and overwrite its audit table.

    Returns one result per check, with the model's row count as ``rows_checked``. If ``count_rows``
    is false, the count is null wherever it would require an extra scan.
    """
    row_counts = {}

    def audit_model(name: str) -> DataFrame:
        row_counts[name], model_failures = screen_table(
            models[name], SUITES[name], count_rows
        )
        stored_failures = audit_table(warehouse, name).replace(
            compact_partitions(model_failures)
        )
        return stored_failures.select(lit(name).alias("model_name"), "check_name")

    failures = run_concurrently(
        warehouse.spark, *(partial(audit_model, name) for name in models)
    )
    results = check_results(
        union_all(failures), {name: SUITES[name] for name in models}
    )
    count_exprs = (
        when(col("model_name") == name, count) for name, count in row_counts.items()
    )
    return results.withColumn("rows_checked", coalesce(*count_exprs).cast("bigint"))


def audit_source(
    warehouse: Warehouse, raw: DataFrame, rules: Sequence[Check] = SOURCE_RULES
) -> DataFrame:
    """Run the source rules, overwrite their audit tables and return one result per rule."""
    failures = audit_rules(warehouse, raw, rules).selectExpr(
        "'source' AS model_name", "quarantine_reason AS check_name"
    )
    return check_results(failures, {"source": rules})


def audit_staging(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Run the source rules and the staging suite, and return one result per check."""
    results = run_concurrently(
        warehouse.spark,
        lambda: audit_source(warehouse, raw),
        lambda: audit_models(warehouse, {"staging": stage_subscriptions(raw)}),
    )
    return union_all(results).drop("rows_checked")


def results_by_kind(results: DataFrame) -> DataFrame:
    """Aggregate the results of ``audit_models`` by model and check kind."""
    # "error" sorts before "warn".
    worst_status = coalesce(F.min(nullif("status", lit(PASS))), lit(PASS))
    return results.groupBy("model_name", "check_kind", "rows_checked").agg(
        F.sum("failures").alias("failures"), worst_status.alias("status")
    )


def missing_values(staged: DataFrame) -> DataFrame:
    """Return staged rows with nulls in required columns, once per null ``column_name``."""
    failures = failing_rows(staged, NOT_NULL_CHECKS)
    column_name = regexp_replace("check_name", "^not_null_", "")
    return failures.select(column_name.alias("column_name"), *staged.columns)


def unexpected_values(staged: DataFrame) -> DataFrame:
    """Count rows that fail an accepted-values check, by ``column_name`` and ``found_value``."""
    return union_all(
        check.failures(staged).select(
            lit(check.column).alias("column_name"),
            col(check.column).alias("found_value"),
            "n_records",
        )
        for check in ACCEPTED_VALUES_CHECKS
    )
