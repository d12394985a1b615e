"""Account-level metrics: lifetime, coverage, seats, earned revenue and ownership hierarchy."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    dayofmonth,
    expr,
    last_day,
    lit,
    nullif,
    when,
)

from runrate.functions.dates import date_month, month_number, month_start, is_active_on
from runrate.functions.money import to_precise_amount
from runrate.models.calendar import with_day_spans
from runrate.models.monthly import account_steps
from runrate.models.staging import filter_paid
from runrate.operators.forest import find_roots
from runrate.operators.intervals import events_to_steps, explode_periods, spans_to_steps
from runrate.operators.relational import (
    preceding_window,
    lookup_join,
    cumulative_window,
)
from runrate.schemas import ACCOUNT_KEY, ACCOUNT_LINE_KEY
from runrate.sources.scratch import materialize

DAYS_PER_YEAR = 365


def lifetime_summary(staged: DataFrame) -> DataFrame:
    """Return the active range, paid periods, peak ARR and revenue of each account ever active."""
    steps = account_steps(staged).filter("until IS NOT NULL")
    arr = col("arr")
    since = col("since")
    months = expr("until - since")
    is_paying = arr > 0
    return (
        steps.withColumn(
            "at_peak", arr == F.max(arr).over(Window.partitionBy(*ACCOUNT_KEY))
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            month_start(F.min(since)).alias("first_active_month"),
            month_start(F.max("until") - 1).alias("last_active_month"),
            month_start(F.min(when(is_paying, since))).alias("first_paid_month"),
            F.sum(when(is_paying, months).otherwise(0))
            .cast("int")
            .alias("paid_months"),
            count_if(is_paying & (col("previous_arr") == 0))
            .cast("int")
            .alias("paid_spells"),
            F.max(arr).alias("peak_arr"),
            month_start(F.min(when(col("at_peak"), since))).alias("peak_month"),
            (F.sum(arr * months) / 12).alias("lifetime_revenue"),
        )
    )


def merge_coverage_periods(staged: DataFrame) -> DataFrame:
    """Merge each account's overlapping or adjacent paid terms and measure the gaps between them."""
    # Pre-aggregate by start date so each window partition has at most one row per calendar day.
    terms_by_start = (
        filter_paid(staged)
        .groupBy(*ACCOUNT_KEY, "start_date")
        .agg(F.max("end_date").alias("end_date"), count("*").alias("terms"))
    )
    previous_max_end = F.max("end_date").over(
        preceding_window(ACCOUNT_KEY, "start_date")
    )
    gap = col("gap")
    return (
        terms_by_start.withColumn("gap", datediff("start_date", previous_max_end) - 1)
        .withColumn(
            "period_no",
            count_if(gap > 0).over(cumulative_window(ACCOUNT_KEY, "start_date")),
        )
        .groupBy(*ACCOUNT_KEY, "period_no")
        .agg(
            F.min("start_date").alias("period_start"),
            F.max("end_date").alias("period_end"),
            F.sum("terms").alias("subscriptions"),
            F.max(when(gap > 0, gap)).alias("gap_days"),
        )
        .drop("period_no")
    )


def peak_seats(staged: DataFrame) -> DataFrame:
    """Return peak daily seats, first peak date and days at peak per account and product line."""
    seat_spans = with_day_spans(
        staged.filter("account_id IS NOT NULL AND subscription_quantity > 0")
    )
    return (
        spans_to_steps(seat_spans, ACCOUNT_LINE_KEY, seats=col("subscription_quantity"))
        .withColumn(
            "peak_seats", F.max("seats").over(Window.partitionBy(*ACCOUNT_LINE_KEY))
        )
        .filter("seats = peak_seats")
        .groupBy(*ACCOUNT_LINE_KEY, "peak_seats")
        .agg(
            date_from_unix_date(F.min("since")).alias("peak_date"),
            F.sum(expr("until - since")).cast("int").alias("days_at_peak"),
        )
    )


def earned_revenue(staged: DataFrame) -> DataFrame:
    """Compute revenue per account and calendar month, accruing ARR / 365 per subscription day.

    Each month accrues its closing ARR for every day, then subtracts each mid-month ARR change for
    the days before it took effect. This prorates by day with at most one row per account and month.
    """
    events = filter_paid(staged).selectExpr(
        "*", "stack(2, start_date, 1, date_add(end_date, 1), -1) AS (edge, sign)"
    )
    arr_change = to_precise_amount("arr_usd") * col("sign")
    steps = events_to_steps(
        events.withColumn("since", month_number("edge")),
        ACCOUNT_KEY,
        arr=arr_change,
        premature=arr_change * (dayofmonth("edge") - 1),
    )
    account_months = explode_periods(
        steps.withColumn("until", expr("if(arr > 0, until, since + 1)"))
    )
    proration_adjustment = expr("if(period = since, premature_change, 0)")
    revenue = (
        col("arr") * _days_in_month("period") - proration_adjustment
    ) / DAYS_PER_YEAR
    return (
        account_months.withColumn("revenue", revenue)
        .filter("revenue > 0")
        .select(
            "account_id",
            date_month(),
            "revenue",
            F.sum("revenue")
            .over(cumulative_window(ACCOUNT_KEY, "period"))
            .alias("cumulative_revenue"),
        )
    )


def account_hierarchy_arr(
    staged: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return each account's root account, and its own and subtree ARR on ``as_of``.

    An account is a root if its parent is null, absent from ``accounts`` or the account itself.
    Accounts in an ownership cycle, and their descendants, have a null root, depth and subtree ARR.
    """
    active_subscriptions = filter_paid(staged).filter(is_active_on(as_of))
    own_arr = active_subscriptions.groupBy(*ACCOUNT_KEY).agg(
        F.sum("arr_usd").alias("arr")
    )
    # Most accounts have no parent. Use their own ID as the join key to avoid skew on null.
    parent_keys = accounts.selectExpr(
        "account_id", "coalesce(parent_account_id, account_id) AS named"
    )
    parent_lookup = accounts.selectExpr("account_id AS named", "account_id AS owner")
    nodes = (
        lookup_join(parent_keys, parent_lookup, ["named"], "left")
        .join(own_arr, "account_id", "left")
        .select(
            col("account_id").alias("node"),
            nullif("owner", "account_id").alias("parent"),
            coalesce("arr", lit(0)).alias("weight"),
        )
    )
    return find_roots(materialize(nodes)).selectExpr(
        "node AS account_id",
        "root AS root_account_id",
        "depth",
        "weight AS own_arr",
        "subtree AS subtree_arr",
    )


def _days_in_month(month_col: str) -> Column:
    return dayofmonth(last_day(month_start(month_col)))
