"""ARR per account over time.

All monthly models and metrics are built on account *steps*: one row for each month in which an
account's ARR or active subscription count changes. There are far fewer steps than account months,
so steps are exploded into months only at the end, after the last shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from runrate.functions.dates import month_start
from runrate.functions.money import to_rounded_amount
from runrate.functions.movements import change_category
from runrate.models.calendar import calendar_horizon, with_active_month_spans
from runrate.models.staging import filter_paid, read_staged
from runrate.operators.intervals import (
    clip_spans,
    explode_periods,
    spans_to_steps,
    extend_closing_steps,
)
from runrate.operators.relational import cumulative_window
from runrate.schemas import ACCOUNT_KEY, ACCOUNT_LINE_KEY
from runrate.sources.warehouse import Warehouse

FACT_TABLE = "fct_monthly_arr"

SERIES_COLUMNS = (
    "account_id",
    "date_month",
    "monthly_arr",
    "first_active_month",
    "previous_month_arr",
)
FACT_COLUMNS = (
    "account_id",
    "date_month",
    "monthly_arr",
    "previous_month_arr",
    "arr_change",
    "is_active",
    "change_category",
)

_MOVEMENT_COLUMNS = (
    "date_month",
    "monthly_arr",
    "previous_month_arr",
    "change_category",
)


def account_steps(
    staged_df: DataFrame,
    horizon: Column | None = None,
    keys: Sequence[str] = ACCOUNT_KEY,
) -> DataFrame:
    """Build the monthly steps for each account, dropping rows with a null ``account_id``.

    Each step has ``arr``, ``previous_arr``, ``arr_change``, ``category`` and the account's first
    active month (``first_live``). Free subscriptions count as active, so they extend the steps.
    """
    spans_df = with_active_month_spans(staged_df, horizon).filter(
        "account_id IS NOT NULL"
    )
    return (
        spans_to_steps(spans_df, keys, arr=to_rounded_amount("arr_usd"), live=lit(1))
        .select(*keys, "since", "until", "arr", "previous_arr", "arr_change")
        .withColumn("first_live", F.min("since").over(cumulative_window(keys, "since")))
        .withColumn("category", change_category(is_first=expr("since = first_live")))
    )


def paying_steps(
    staged_df: DataFrame,
    horizon: Column | None = None,
    keys: Sequence[str] = ACCOUNT_KEY,
) -> DataFrame:
    """Build account steps that track only ``arr``, for metrics that ignore free plans."""
    return spans_to_steps(
        filter_paid(with_active_month_spans(staged_df, horizon)),
        keys,
        arr=to_rounded_amount("arr_usd"),
    )


def with_first_paid(steps_df: DataFrame) -> DataFrame:
    """Add ``first_paid``, the account's first paid period, to paid subscription steps."""
    return steps_df.withColumn(
        "first_paid", F.min("since").over(cumulative_window(ACCOUNT_KEY, "since"))
    )


def series_from_steps(steps_df: DataFrame) -> DataFrame:
    """Return each account's ARR from its first to its last active month, zero-filling gaps."""
    return _explode_steps_to_months(steps_df).select(*SERIES_COLUMNS)


def fact_from_steps(steps_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the account series with each month's change and category, plus ``extra_columns``."""
    return _explode_steps_to_months(steps_df).select(*FACT_COLUMNS, *extra_columns)


def monthly_fact(staged_df: DataFrame, horizon: Column | None = None) -> DataFrame:
    """Build the monthly ARR fact up to each account's last active month, with no final churn."""
    return fact_from_steps(account_steps(staged_df, horizon))


def load_or_build_fact(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read the stored fact table, building it from ``data_dir`` only if it doesn't exist."""
    fact_table = warehouse.table(FACT_TABLE)
    if not fact_table.exists():
        fact_table.replace(monthly_fact(read_staged(warehouse.spark, data_dir)))
    return fact_table.read()


def fact_with_final_churn(staged_df: DataFrame) -> DataFrame:
    """Build the fact with a final churn month for customers who leave before the calendar ends."""
    horizon = calendar_horizon(staged_df)
    steps_df = (
        account_steps(staged_df, horizon)
        .withColumn("is_synthetic", isnull("until"))
        .filter("NOT is_synthetic OR previous_arr > 0")
    )
    monthly_df = _explode_steps_to_months(
        clip_spans(extend_closing_steps(steps_df), horizon)
    )
    return monthly_df.select(*ACCOUNT_KEY, *_MOVEMENT_COLUMNS, "is_synthetic")


def product_line_fact(staged_df: DataFrame) -> DataFrame:
    """Build the monthly ARR fact at account and product line grain."""
    return _explode_steps_to_months(
        account_steps(staged_df, keys=ACCOUNT_LINE_KEY)
    ).select(*ACCOUNT_LINE_KEY, *_MOVEMENT_COLUMNS)


def _explode_steps_to_months(steps_df: DataFrame) -> DataFrame:
    """Explode steps into one row per month. Only the first month of a step records a change."""
    monthly_df = explode_periods(
        steps_df.withColumn("first_active_month", month_start("first_live"))
    )
    return monthly_df.withColumns(
        {
            "date_month": month_start("period"),
            "monthly_arr": col("arr"),
            "previous_month_arr": expr("if(period = since, previous_arr, arr)"),
            "arr_change": expr("if(period = since, arr_change, 0)"),
            "is_active": expr("arr > 0"),
            "change_category": expr("if(period = since, category, 'no_change')"),
        }
    )
