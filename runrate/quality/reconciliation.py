"""Row count and ARR reconciliation for an export, and consistency checks against other sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    when,
)

from runrate.functions.dates import date_month, month_number
from runrate.functions.money import to_rounded_amount
from runrate.functions.validity import (
    INVERTED_DATES,
    NEGATIVE_ARR,
    row_destination,
    is_valid_subscription,
    is_paid,
)
from runrate.models.calendar import (
    calendar_horizon,
    with_active_month_spans,
    with_month_spans,
)
from runrate.models.staging import stage_subscriptions, with_staged_names
from runrate.operators.intervals import period_totals
from runrate.operators.relational import union_all

UNACCOUNTED_TABLE = "unaccounted_subscriptions"


def classify_raw_rows(raw: DataFrame) -> DataFrame:
    """Label each raw row with its ``destination`` and its detailed disposition (``fate``)."""
    has_inverted_dates = expr(INVERTED_DATES)
    has_negative_arr = expr(NEGATIVE_ARR)
    disposition = (
        when(has_inverted_dates & has_negative_arr, "both_rules")
        .when(has_inverted_dates, "inverted_dates")
        .when(has_negative_arr, "negative_arr")
        .when(is_paid(), "paid")
        .when(is_valid_subscription(), "free")
        .when(isnull("start_date") | isnull("end_date"), "missing_date")
        .otherwise("unusable_arr")
    )
    return with_staged_names(raw).withColumns(
        {"fate": disposition, "destination": row_destination()}
    )


def unaccounted_rows(raw: DataFrame) -> DataFrame:
    """Return rows that staging drops even though they violate no quarantine rule."""
    return (
        classify_raw_rows(raw).filter("destination = 'unaccounted'").drop("destination")
    )


def count_by_disposition(raw: DataFrame) -> DataFrame:
    """Count rows and distinct accounts per disposition. Row counts sum to the export's total."""
    return (
        classify_raw_rows(raw)
        .groupBy("fate", "destination")
        .agg(
            count("*").alias("row_count"),
            count_distinct("account_id").alias("accounts"),
        )
    )


def reconcile_monthly_arr(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare fact table ARR with staged ARR for each month in which either is nonzero."""
    month = month_number("date_month")
    fact_spans = fact.select(
        month.alias("since"), (month + 1).alias("until"), "monthly_arr"
    )
    staged_arr = to_rounded_amount("arr_usd")
    fact_arr = to_rounded_amount("monthly_arr")
    unassigned_arr = staged_arr * isnull("account_id").cast("int")
    monthly_totals = period_totals(
        union_all([with_active_month_spans(staged), fact_spans]).fillna(
            0, ["arr_usd", "monthly_arr"]
        ),
        [],
        staged_arr=staged_arr,
        unassigned_arr=unassigned_arr,
        fact_arr=fact_arr,
        difference=fact_arr - (staged_arr - unassigned_arr),
    )
    return monthly_totals.filter("staged_arr != 0 OR fact_arr != 0").select(
        date_month(), "staged_arr", "unassigned_arr", "fact_arr", "difference"
    )


def uncounted_subscriptions(staged: DataFrame) -> DataFrame:
    """Return valid paid rows whose ARR is excluded from the monthly fact table, with the reason."""
    start_month = col("since")
    reason = (
        when(isnull("account_id"), "no_account")
        .when(start_month == col("until"), "no_month_end")
        .when(start_month == calendar_horizon(staged), "last_month_only")
    )
    return (
        with_month_spans(staged.filter("arr_usd > 0"))
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "account_id",
            "subscription_id",
            "start_date",
            "end_date",
            "arr_usd",
            "reason",
        )
    )


def unknown_accounts(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts that have subscriptions but are missing from the accounts table."""
    is_valid = is_valid_subscription()
    billing_accounts = (
        with_staged_names(raw)
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_valid).alias("clean_rows"),
            F.min(when(is_valid, col("start_date"))).alias("first_start"),
            F.max(when(is_valid, col("end_date"))).alias("last_end"),
        )
    )
    return billing_accounts.join(accounts, "account_id", "left_anti")


def status_date_conflicts(extracts: DataFrame) -> DataFrame:
    """Return valid rows whose status conflicts with their end date as of the extract date."""
    active_but_ended = expr("status = 'active' AND end_date < extract_date")
    expired_but_running = expr("status = 'expired' AND end_date >= extract_date")
    conflict_kind = when(active_but_ended, "active_but_ended").otherwise(
        "expired_but_running"
    )
    return (
        stage_subscriptions(extracts)
        .filter(active_but_ended | expired_but_running)
        .select(
            "extract_date",
            "account_id",
            "subscription_id",
            "end_date",
            "arr_usd",
            conflict_kind.alias("conflict_kind"),
            F.abs(datediff("end_date", "extract_date")).alias("days_off"),
        )
    )
