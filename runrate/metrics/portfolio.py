"""Portfolio-level metrics over time: growth, breakdowns, daily totals and bookings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    date_from_unix_date,
    explode,
    expr,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    try_divide,
    when,
)

from runrate.functions.dates import date_month, month_number
from runrate.functions.money import to_rounded_amount, to_precise_amount
from runrate.functions.movements import customer_count_delta
from runrate.metrics.accounts import merge_coverage_periods
from runrate.models.calendar import with_day_spans, with_active_month_spans
from runrate.models.monthly import account_steps
from runrate.models.staging import filter_paid
from runrate.operators.intervals import period_totals, roll_forward, spans_to_steps
from runrate.operators.relational import ordered_window, union_all
from runrate.schemas import ACCOUNT_KEY, PRODUCT_LINES


def growth_trend(staged: DataFrame) -> DataFrame:
    """Return total ARR per month with MRR, growth rates and a trailing 12-month average."""
    monthly_totals = roll_forward(
        account_steps(staged),
        flows={},
        balances={
            "total_arr": to_rounded_amount("arr") - to_rounded_amount("previous_arr"),
            "customers": customer_count_delta(),
        },
    )
    total_arr = col("total_arr")
    period_window = ordered_window([], "period")

    def growth_rate(lag_months: int) -> Column:
        return try_divide(total_arr, lag(total_arr, lag_months).over(period_window)) - 1

    return monthly_totals.select(
        date_month(),
        total_arr,
        (total_arr / 12).alias("mrr"),
        try_divide(total_arr, "customers").alias("arr_per_customer"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
        avg(total_arr)
        .over(period_window.rowsBetween(-11, Window.currentRow))
        .alias("trailing_mean_arr"),
    )


def segment_rollup(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return monthly ARR and paying accounts by product line, segment and region, with subtotals.

    An account has one segment and one region, so account counts are additive across those
    dimensions. Only the total across product lines is computed separately, and no distinct count
    is needed. ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for product line,
    2 for segment and 1 for region.
    """
    product_keys = ["all_lines", "product_line"]
    product_spans = (
        filter_paid(with_active_month_spans(staged))
        .withColumn("all_lines", explode(lit([False, True])))
        .withColumn("product_line", expr("if(all_lines, NULL, product_line)"))
    )
    steps = spans_to_steps(
        product_spans, [*ACCOUNT_KEY, *product_keys], arr=to_precise_amount("arr_usd")
    ).filter("arr > 0")
    base_totals = period_totals(
        steps.join(accounts, "account_id", "left"),
        [*product_keys, "segment", "sales_region"],
        arr=to_precise_amount("arr"),
        accounts=lit(1),
    ).filter("accounts > 0")

    common_keys = ["period", *product_keys]
    dimension_sets = (["segment", "sales_region"], ["segment"], ["sales_region"], [])
    totals = base_totals.groupingSets(
        [common_keys + dims for dims in dimension_sets],
        *common_keys,
        *dimension_sets[0],
    ).agg(
        (grouping("segment") * 2 + grouping("sales_region")).alias("account_level"),
        to_precise_amount("arr").sum().alias("total_arr"),
        F.sum("accounts").alias("paying_accounts"),
    )
    return totals.select(
        date_month(),
        expr("4 * int(all_lines) + account_level AS grouping_level"),
        "product_line",
        "segment",
        "sales_region",
        "total_arr",
        "paying_accounts",
    )


def product_mix(staged: DataFrame) -> DataFrame:
    """Return monthly account counts and ARR for each combination of product lines."""
    is_known_line = col("product_line").isin(*PRODUCT_LINES)
    product_line = when(is_known_line, col("product_line")).otherwise("other")
    line_names = (*PRODUCT_LINES, "other")
    counters = {
        f"line_{index}": product_line == name for index, name in enumerate(line_names)
    }
    steps = spans_to_steps(
        filter_paid(with_active_month_spans(staged)),
        ACCOUNT_KEY,
        arr=to_precise_amount("arr_usd"),
        **counters,
    )

    active_lines = (
        when(col(counter) > 0, name) for counter, name in zip(counters, line_names)
    )
    mixes = steps.filter("arr > 0").withColumn("mix", concat_ws("+", *active_lines))
    monthly_totals = period_totals(
        mixes, ["mix"], accounts=lit(1), total_arr=to_precise_amount("arr")
    )
    share = col("accounts") / F.sum("accounts").over(Window.partitionBy("period"))
    return monthly_totals.filter("accounts > 0").select(
        date_month(), "mix", "accounts", "total_arr", share.alias("account_share")
    )


def daily_arr(staged: DataFrame) -> DataFrame:
    """Return total ARR, active subscriptions and paying accounts per day.

    An account's coverage periods never overlap, so counting them gives a distinct account count.
    """
    subscriptions = staged.filter("account_id IS NOT NULL")
    coverage_periods = merge_coverage_periods(staged).selectExpr(
        "period_start AS start_date", "period_end AS end_date", "true AS is_customer"
    )
    daily_totals = period_totals(
        with_day_spans(union_all([subscriptions, coverage_periods])),
        [],
        total_arr=to_rounded_amount("arr_usd"),
        subscriptions=isnull("is_customer"),
        paying_accounts=col("is_customer"),
    )
    return daily_totals.select(
        date_from_unix_date("period").alias("arr_date"),
        "total_arr",
        "subscriptions",
        "paying_accounts",
        expr("if(period = since, total_arr_change, 0) AS arr_change"),
    )


def bookings_and_backlog(staged: DataFrame) -> DataFrame:
    """Return booked ARR by deal close month, and month-end backlog (signed but not yet started)."""
    bookings = filter_paid(staged).filter("deal_close_date IS NOT NULL")
    deals = bookings.select(
        "account_id", col("deal_close_date").alias("day")
    ).distinct()
    # A subscription enters the backlog when signed and leaves once it is both signed and started.
    backlog_events = bookings.selectExpr(
        "arr_usd",
        "deal_close_date > start_date AS is_backdated",
        "stack(2, deal_close_date, 1, greatest(start_date, deal_close_date), -1) AS (day, sign)",
    )
    amount = to_precise_amount("arr_usd")
    monthly_totals = roll_forward(
        union_all([deals, backlog_events]).withColumn("since", month_number("day")),
        flows={
            "deals": isnotnull("account_id"),
            "booked_arr": amount * expr("int(sign = 1)"),
            "backdated_arr": amount * expr("int(sign = 1 AND is_backdated)"),
        },
        balances={"backlog_arr": amount * col("sign")},
        keep_last=True,
    )
    return monthly_totals.select(
        date_month(), "deals", "booked_arr", "backdated_arr", "backlog_arr"
    )
