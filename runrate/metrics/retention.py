"""Customer and revenue retention, churn, cohort, survival and conversion metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    median,
    product,
    trunc,
    try_divide,
)

from runrate.functions.dates import date_month, date_to_month_number, month_start
from runrate.functions.money import to_rounded_amount
from runrate.functions.movements import customer_count_delta
from runrate.models.calendar import calendar_horizon, with_active_month_spans
from runrate.models.monthly import paying_steps, with_first_paid
from runrate.models.staging import filter_paid
from runrate.operators.intervals import (
    events_to_steps,
    clip_spans,
    explode_periods,
    period_totals,
    roll_forward,
    spans_to_steps,
)
from runrate.operators.relational import cumulative_window
from runrate.schemas import ACCOUNT_KEY


def revenue_retention(staged_df: DataFrame, lookback_months: int = 12) -> DataFrame:
    """Compute monthly retention for the accounts that were paying ``lookback_months`` earlier.

    Each subscription is duplicated and the copy is shifted forward by the lookback, so an account's
    steps hold both current ARR (``arr``) and baseline ARR (``base``) without a self-join.
    """
    horizon = calendar_horizon(staged_df)
    amount = to_rounded_amount("arr_usd")
    shift_flag = col("shifted")
    spans_df = (
        with_active_month_spans(filter_paid(staged_df), horizon)
        .withColumn("shifted", explode(lit([0, 1])))
        .withColumns(
            {
                bound: col(bound) + shift_flag * lookback_months
                for bound in ("since", "until")
            }
        )
    )
    steps_df = spans_to_steps(
        spans_df, ACCOUNT_KEY, arr=amount * (1 - shift_flag), base=amount * shift_flag
    )
    totals_df = period_totals(
        clip_spans(steps_df.filter("base > 0"), horizon),
        [],
        base_accounts=lit(1),
        base_arr=to_rounded_amount("base"),
        net_arr=to_rounded_amount("arr"),
        gross_arr=to_rounded_amount(least("arr", "base")),
        stayers=col("arr") > 0,
    )
    return totals_df.filter("base_accounts > 0").select(
        date_month(),
        "base_accounts",
        "base_arr",
        try_divide("net_arr", "base_arr").alias("net_retention"),
        try_divide("gross_arr", "base_arr").alias("gross_retention"),
        try_divide("stayers", "base_accounts").alias("customer_retention"),
    )


def customer_churn_rates(staged_df: DataFrame) -> DataFrame:
    """Compute the monthly roll-forward of paying accounts and the customer churn rate."""
    monthly_df = roll_forward(
        with_first_paid(paying_steps(staged_df)).filter("arr = 0 OR previous_arr = 0"),
        flows={
            "first_time": expr("since = first_paid"),
            "returned": expr("arr > 0 AND since > first_paid"),
            "lost": expr("arr = 0"),
        },
        balances={"closing_customers": customer_count_delta()},
    )
    opening_customers = expr("closing_customers - first_time - returned + lost")
    return monthly_df.select(
        date_month(),
        opening_customers.alias("opening_customers"),
        "first_time",
        "returned",
        "lost",
        "closing_customers",
        try_divide("lost", opening_customers).alias("churn_rate"),
    )


def cohort_retention(staged_df: DataFrame) -> DataFrame:
    """Compute monthly retention per first-paid-month cohort through the end of the calendar."""
    horizon = calendar_horizon(staged_df)
    new_account_flag = expr("int(since = first_paid)")
    arr_change = to_rounded_amount("arr") - to_rounded_amount("previous_arr")
    cohorts_df = events_to_steps(
        with_first_paid(paying_steps(staged_df, horizon)),
        ["first_paid"],
        cohort_accounts=new_account_flag,
        initial_arr=arr_change * new_account_flag,
        paying_accounts=customer_count_delta(),
        cohort_arr=arr_change,
    )
    return explode_periods(clip_spans(cohorts_df, horizon)).select(
        month_start("first_paid").alias("cohort_month"),
        expr("period - first_paid AS age_months"),
        "cohort_accounts",
        "paying_accounts",
        "cohort_arr",
        try_divide("cohort_arr", "initial_arr").alias("arr_ratio"),
    )


def survival_curve(
    staged_df: DataFrame, accounts_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of time to first churn for each segment.

    Accounts still paying in the month of ``as_of`` are right-censored at that month.
    """
    as_of_month = lit(date_to_month_number(as_of))
    first_paid_spans_df = (
        paying_steps(staged_df)
        .filter(col("since") <= as_of_month)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.min("since").alias("began"),
            expr("min(if(arr = 0, since, NULL)) AS ended"),
        )
    )
    duration = coalesce("ended", as_of_month) - col("began")
    event_counts_df = (
        first_paid_spans_df.join(accounts_df, "account_id", "left")
        .groupBy("segment", duration.alias("duration_months"))
        .agg(
            count("ended").alias("churned"), count_if(isnull("ended")).alias("censored")
        )
    )
    at_risk_window = cumulative_window(["segment"], desc("duration_months"))
    survival_window = cumulative_window(["segment"], "duration_months")
    return event_counts_df.select(
        "segment",
        "duration_months",
        F.sum(expr("churned + censored")).over(at_risk_window).alias("at_risk"),
        "churned",
        "censored",
    ).withColumn(
        "survival", product(expr("1 - churned / at_risk")).over(survival_window)
    )


def free_to_paid_conversion(staged_df: DataFrame) -> DataFrame:
    """Compute conversion rate and time to convert by start month for accounts that start free."""
    first_start_date = F.min("start_date")
    first_paid_date = expr("min(if(arr_usd > 0, start_date, NULL))")
    trials_df = (
        staged_df.filter("account_id IS NOT NULL")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            first_start_date.alias("entered"),
            datediff(first_paid_date, first_start_date).alias("days_to_pay"),
        )
        .filter("days_to_pay IS NULL OR days_to_pay > 0")
    )
    # The median stores one counter per distinct day count, regardless of the number of accounts.
    return trials_df.groupBy(trunc("entered", "month").alias("trial_month")).agg(
        count("*").alias("accounts"),
        count("days_to_pay").alias("converted"),
        count_if(col("days_to_pay") <= 90).alias("converted_in_90_days"),
        (count("days_to_pay") / count("*")).alias("conversion_rate"),
        median("days_to_pay").alias("median_days"),
    )
