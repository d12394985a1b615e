"""Business report and dashboard queries over stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit

from runrate.functions.dates import date_month, month_number
from runrate.functions.money import to_rounded_amount
from runrate.operators.intervals import roll_forward


def quarantine_counts(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined records per reason, most frequent first."""
    counts_df = quarantine_df.groupBy("quarantine_reason").agg(
        count("*").alias("records")
    )
    return counts_df.orderBy(desc("records"), "quarantine_reason")


def monthly_report(fact_df: DataFrame) -> DataFrame:
    """Return the month, ARR and change category of each fact row, ordered by month.

    Including the account in the range partitioning spreads a large month over many partitions.
    """
    sorted_df = fact_df.repartitionByRange(
        "date_month", "account_id"
    ).sortWithinPartitions("date_month")
    return sorted_df.select("date_month", "monthly_arr", "change_category")


def headline_kpis(fact_df: DataFrame) -> DataFrame:
    """Return total ARR and paying customers for the latest month, or no rows for empty input."""
    monthly_df = fact_df.groupBy(col("date_month").alias("latest_month")).agg(
        to_rounded_amount("monthly_arr").sum().alias("current_arr"),
        count_if("is_active").alias("current_customers"),
    )
    return monthly_df.orderBy(desc("latest_month")).limit(1)


def arr_series(fact_df: DataFrame) -> DataFrame:
    """Return total ARR and row count per month in date order, zero-filling missing months."""
    monthly_df = roll_forward(
        fact_df.withColumn("since", month_number("date_month")),
        flows={"monthly_arr": to_rounded_amount("monthly_arr"), "accounts": lit(1)},
        balances={},
        keep_last=True,
    )
    return monthly_df.select(date_month(), "monthly_arr", "accounts").orderBy(
        "date_month"
    )
