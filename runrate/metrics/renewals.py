"""Renewal metrics. Renewals get a new id, so they are matched by account, product line and dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from runrate.functions.dates import is_active_on
from runrate.functions.money import to_precise_amount
from runrate.models.staging import filter_paid
from runrate.operators.forest import find_roots_per_key
from runrate.operators.relational import lookup_join, cumulative_window
from runrate.schemas import ACCOUNT_KEY, ACCOUNT_LINE_KEY
from runrate.sources.scratch import materialize

# Maximum number of days a renewal can start before or after the end of the term it renews.
EARLY_DAYS, LATE_DAYS = 30, 60


def renewal_rates(staged_df: DataFrame) -> DataFrame:
    """Compute renewal counts and the ARR renewal rate per expiry month and product line."""
    return (
        _aggregate_expiries(_filter_renewable(staged_df), is_due=lit(True))
        .groupBy(trunc("end_date", "month").alias("end_month"), "product_line")
        .agg(
            count("*").alias("expiries"),
            count_if("is_renewed").alias("renewed"),
            F.sum("arr").alias("arr_due"),
            F.sum(expr("if(is_renewed, arr, 0)")).alias("arr_renewed"),
        )
        .withColumn("renewal_rate", try_divide("arr_renewed", "arr_due"))
    )


def renewals_at_risk(
    staged_df: DataFrame, as_of: date, within_days: int = 90
) -> DataFrame:
    """Return ARR active on ``as_of`` that expires within ``within_days`` with no renewal booked."""
    renewable_df = _filter_renewable(staged_df)
    days_left = datediff("end_date", lit(as_of))
    is_due = is_active_on(as_of) & (days_left <= within_days)
    unrenewed_df = _aggregate_expiries(
        renewable_df.filter(col("end_date") > as_of), is_due
    ).filter("NOT is_renewed")
    active_arr_df = (
        renewable_df.filter(is_active_on(as_of))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.sum("arr_usd").alias("all_arr"))
    )
    return unrenewed_df.join(active_arr_df, "account_id").select(
        *ACCOUNT_LINE_KEY,
        "end_date",
        "subscriptions",
        col("arr").alias("expiring_arr"),
        days_left.alias("days_left"),
        try_divide("arr", "all_arr").alias("share_of_account"),
    )


def renewal_chains(staged_df: DataFrame) -> DataFrame:
    """Trace each term back to the original term in its renewal chain.

    A term groups the rows with the same account, product line, start date and end date. Among terms
    with the same end date, only the longest can be a predecessor. Chains are resolved over these
    candidates only, which limits each account and product line to one node per calendar day.
    """
    terms_df = materialize(_link_predecessor_terms(_filter_renewable(staged_df)))
    longest_term = F.min(
        struct("start_date", "end_date", "term_arr", "predecessor_end")
    )
    nodes_df = terms_df.groupBy(*ACCOUNT_LINE_KEY, col("end_date").alias("node")).agg(
        longest_term.alias("value"), longest_term.predecessor_end.alias("parent")
    )
    chains_df = find_roots_per_key(nodes_df, ACCOUNT_LINE_KEY).selectExpr(
        *ACCOUNT_LINE_KEY,
        "node AS predecessor_end",
        "depth + 1 AS renewals",
        "root_value AS origin",
    )
    return lookup_join(
        terms_df, chains_df, [*ACCOUNT_LINE_KEY, "predecessor_end"], "left"
    ).select(
        *ACCOUNT_LINE_KEY,
        "start_date",
        "end_date",
        "term_arr",
        coalesce("origin.start_date", "start_date").alias("origin_start"),
        coalesce("origin.end_date", "end_date").alias("origin_end"),
        coalesce("renewals", lit(0)).alias("renewals"),
        try_divide("term_arr", coalesce("origin.term_arr", "term_arr")).alias(
            "arr_ratio"
        ),
    )


def _filter_renewable(staged_df: DataFrame) -> DataFrame:
    return filter_paid(staged_df).filter("product_line IS NOT NULL")


def _aggregate_expiries(df: DataFrame, is_due: Column) -> DataFrame:
    """Aggregate due rows by account, product line and end date, and flag the renewed expiries.

    Each row renews a range of end dates beginning ``LATE_DAYS`` before its start; the ``reach``
    column holds the upper bound. On a timeline with one row per day, an expiry is renewed if the
    running maximum of ``reach`` is on or after its end date.
    """
    is_expiry = col("expires")
    event_date = when(is_expiry, col("end_date")).otherwise(
        date_sub("start_date", LATE_DAYS)
    )
    max_renewed_end = least(date_add("start_date", EARLY_DAYS), date_sub("end_date", 1))
    timeline_df = (
        df.withColumn("expires", explode(lit([True, False])))
        .filter(~is_expiry | is_due)
        .groupBy(*ACCOUNT_LINE_KEY, event_date.alias("day"))
        .agg(
            count_if(is_expiry).alias("subscriptions"),
            F.sum(when(is_expiry, col("arr_usd"))).alias("arr"),
            F.max(when(~is_expiry, max_renewed_end)).alias("reach"),
        )
    )
    is_renewed = F.max("reach").over(cumulative_window(ACCOUNT_LINE_KEY, "day")) >= col(
        "day"
    )
    return (
        timeline_df.withColumn("is_renewed", is_renewed.eqNullSafe(True))
        .filter("subscriptions > 0")
        .withColumnRenamed("day", "end_date")
    )


def _link_predecessor_terms(df: DataFrame) -> DataFrame:
    """Return terms with ``predecessor_end``, the latest end of an earlier term in renewal range.

    Uses a bucketed range join: each end date is assigned to the (at most two) date buckets in which
    its renewal could start. A term joins only its own bucket, at most one candidate per nearby day.
    """

    def date_bucket(date_col: str, offset_days: int = 0) -> Column:
        return floor((unix_date(date_col) + offset_days) / (EARLY_DAYS + LATE_DAYS + 1))

    terms_df = (
        df.groupBy(*ACCOUNT_LINE_KEY, "start_date", "end_date")
        .agg(to_precise_amount("arr_usd").sum().alias("term_arr"))
        .withColumn("stretch", date_bucket("start_date"))
    )
    renewal_buckets = sequence(
        date_bucket("old_end", -EARLY_DAYS), date_bucket("old_end", LATE_DAYS)
    )
    candidates_df = (
        df.groupBy(*ACCOUNT_LINE_KEY, col("end_date").alias("old_end"))
        .agg(F.min("start_date").alias("old_start"))
        .withColumn("stretch", explode(renewal_buckets))
    )
    is_earlier_term = expr("old_start < start_date AND old_end < end_date")
    is_in_renewal_range = datediff("start_date", "old_end").between(
        -EARLY_DAYS, LATE_DAYS
    )
    return (
        terms_df.join(candidates_df, [*ACCOUNT_LINE_KEY, "stretch"], "left")
        .groupBy(*terms_df.columns)
        .agg(
            F.max(when(is_earlier_term & is_in_renewal_range, col("old_end"))).alias(
                "predecessor_end"
            )
        )
        .drop("stretch")
    )
