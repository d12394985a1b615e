"""The reporting calendar and each subscription's active periods.

A subscription is *active* in a month if its term includes the month's last day. The calendar runs
from the earliest start month up to, but excluding, the *horizon*: the month of the latest end date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, unix_date

from runrate.functions.dates import (
    date_month,
    first_open_month,
    month_number,
    date_to_month_number,
)
from runrate.operators.intervals import clip_spans, explode_periods

# Date of the billing export, and the default as-of date for point-in-time reports.
REPORT_DATE = date(2025, 12, 31)


def calendar_horizon(
    staged_df: DataFrame,
    include_end_month: bool = False,
    cutoff_date: date | None = None,
) -> Column:
    """Return the number of the first month after the calendar, as a scalar subquery.

    ``include_end_month`` includes the month of the latest end date. ``cutoff_date`` excludes that
    date's month and later ones, for exports that give open-ended terms a far-future end date.
    """
    return staged_df.select(_horizon_expr(include_end_month, cutoff_date)).scalar()


def calendar_months(
    staged_df: DataFrame,
    include_end_month: bool = False,
    cutoff_date: date | None = None,
) -> range:
    """Return the calendar's month numbers, computed in one pass for reuse across query plans."""
    bounds = month_number(F.min("start_date")), _horizon_expr(
        include_end_month, cutoff_date
    )
    first_month, horizon = staged_df.select(*bounds).first()
    return range(0) if first_month is None else range(first_month, horizon)


def with_month_spans(df: DataFrame) -> DataFrame:
    """Add the span of months whose last day falls within each row's term, which may be empty."""
    return df.withColumns(
        {"since": month_number("start_date"), "until": first_open_month("end_date")}
    )


def with_day_spans(df: DataFrame) -> DataFrame:
    """Add the span of days covered by each row's term."""
    return df.withColumns(
        {"since": unix_date("start_date"), "until": unix_date("end_date") + 1}
    )


def with_active_month_spans(
    staged_df: DataFrame, horizon: Column | None = None
) -> DataFrame:
    """Add each row's span of active months, clipped to ``horizon`` (by default, the input's)."""
    return clip_spans(
        with_month_spans(staged_df),
        calendar_horizon(staged_df) if horizon is None else horizon,
    )


def month_spine(staged_df: DataFrame, horizon: Column | None = None) -> DataFrame:
    """Return one row per calendar month, including months with no active subscriptions."""
    calendar_span_df = staged_df.select(
        month_number(F.min("start_date")).alias("since"),
        month_number(F.max("end_date")).alias("until"),
    )
    if horizon is not None:
        calendar_span_df = calendar_span_df.withColumn("until", horizon)
    return explode_periods(calendar_span_df).select(date_month())


def subscription_months(
    staged_df: DataFrame, horizon: Column | None = None
) -> DataFrame:
    """Explode each staged row into one row per active month, each with the full ARR."""
    return explode_periods(with_active_month_spans(staged_df, horizon)).select(
        "account_id", "subscription_id", "product_line", "arr_usd", date_month()
    )


def _horizon_expr(include_end_month: bool, cutoff_date: date | None) -> Column:
    horizon = month_number(F.max("end_date")) + int(include_end_month)
    return (
        least(horizon, lit(date_to_month_number(cutoff_date)))
        if cutoff_date
        else horizon
    )
