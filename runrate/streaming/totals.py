"""Incremental aggregates over the change stream: ARR, bookings and data quality metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, window

from runrate.functions.dates import date_month, seconds_interval, utc_date
from runrate.functions.money import (
    MICROS_PER_DOLLAR,
    to_rounded_amount,
    to_precise_amount,
)
from runrate.functions.validity import should_quarantine
from runrate.models.calendar import with_month_spans
from runrate.models.staging import clean_subscriptions, stage_subscriptions
from runrate.operators.actions import compact_partitions
from runrate.operators.intervals import explode_periods
from runrate.operators.relational import lookup_join
from runrate.plans.change_merge import INITIAL_STATE, SubscriptionStore
from runrate.schemas import SUBSCRIPTION_KEY
from runrate.sources.warehouse import Warehouse
from runrate.streaming.job import ChangeJob, StreamJob, min_timestamp_literal

LATENESS_THRESHOLD = timedelta(hours=24)
ALERT_PERCENT = 5


class PortfolioArr(StreamJob):
    """Maintains monthly ARR per product line, starting from a full export.

    Each micro-batch subtracts the amounts of the rows it replaces and adds those of the new rows.
    Totals are stored as integer microdollars, so retracting a row leaves no rounding error.
    """

    name = "portfolio_arr"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        name = f"{self.name}/subscriptions"
        self._subscriptions = SubscriptionStore(
            warehouse, name, located_by=SUBSCRIPTION_KEY
        )

    def start_from(self, raw: DataFrame) -> None:
        """Load the initial state from a full export, unless an earlier run already did."""
        self._subscriptions.start_from(raw)
        snapshot = self._subscriptions.read().withColumn("delta", lit(1))
        self.table("totals").replace(
            _monthly_totals(_contributions(snapshot)), INITIAL_STATE
        )

    def process(self, batch: DataFrame, label: str) -> None:
        totals = self.table("totals")
        self._subscriptions.merge(batch, label)
        diff = self._subscriptions.compare_with(totals.last_label(), changed_only=True)
        totals.replace(
            _monthly_totals(totals.read().unionByName(_contributions(diff))), label
        )

    def result(self) -> DataFrame:
        dollars = col("micros").cast("double") / MICROS_PER_DOLLAR
        return (
            self.table("totals").read().withColumn("total_arr", dollars).drop("micros")
        )


class DailyBookings(ChangeJob):
    """Aggregates newly booked ARR per day and product line. Late changes go only to ``late``."""

    name = "daily_bookings"

    def select(self, changes: DataFrame) -> DataFrame:
        return clean_subscriptions(changes.filter("op = 'insert'")).select(
            "change_id",
            "changed_at",
            "received_at",
            utc_date("changed_at").alias("booking_date"),
            "account_id",
            "subscription_id",
            "product_line",
            "arr_usd",
        )

    def update(self, new_changes: DataFrame, label: str) -> None:
        is_late, date_key = _is_late(), ["booking_date"]
        self.table("late").append(
            compact_partitions(new_changes.filter(is_late)), label
        )
        # Distinct account counts are not additive across batches, so recompute the affected days.
        new_bookings = new_changes.filter(~is_late)
        lookback_start = col("changed_at") - seconds_interval(timedelta(days=1))
        recent_bookings = self.seen_since(
            min_timestamp_literal(new_bookings, lookback_start)
        ).filter(~is_late)
        totals = (
            lookup_join(
                recent_bookings,
                new_bookings.select(*date_key).distinct(),
                date_key,
                "left_semi",
            )
            .groupBy(*date_key, "product_line")
            .agg(
                count("*").alias("subscriptions"),
                count_distinct("account_id").alias("accounts"),
                to_precise_amount("arr_usd").sum().alias("booked_arr"),
            )
        )
        self.table("totals").patch(totals, date_key, label)

    def result(self) -> DataFrame:
        return self.table("totals").read()


class QualityWindows(ChangeJob):
    """Tracks and alerts on the rule failure rate in 24-hour windows sliding every six hours."""

    name = "quality_windows"

    def select(self, changes: DataFrame) -> DataFrame:
        is_faulty = (col("op") != "delete") & should_quarantine()
        return changes.select(
            "change_id",
            "changed_at",
            is_faulty.alias("is_faulty"),
            _is_late().alias("is_late"),
        )

    def update(self, new_changes: DataFrame, label: str) -> None:
        windows = self.table("windows")
        counts = new_changes.select(
            window("changed_at", "24 hours", "6 hours").start.alias("window_start"),
            lit(1).alias("changes"),
            col("is_faulty").eqNullSafe(True).cast("int").alias("rule_breaks"),
            col("is_late").cast("int").alias("late_changes"),
        )
        if windows.exists():
            counts = counts.unionByName(windows.read().drop("alert"))
        totals = counts.groupBy("window_start").agg(
            *(
                F.sum(column).alias(column)
                for column in ("changes", "rule_breaks", "late_changes")
            )
        )
        should_alert = col("rule_breaks") * 100 > col("changes") * ALERT_PERCENT
        # There are only four windows per day, so rewriting the whole table each batch is cheap.
        windows.replace(totals.withColumn("alert", should_alert), label)

    def result(self) -> DataFrame:
        return self.table("windows").read()


def _is_late() -> Column:
    return col("received_at") > col("changed_at") + seconds_interval(LATENESS_THRESHOLD)


def _contributions(raw: DataFrame) -> DataFrame:
    """Compute the contributions of raw rows to monthly totals, signed by their ``delta``.

    Rows with the same active month range are pre-aggregated before the range is exploded.
    """
    signed_arr = to_rounded_amount("arr_usd") * col("delta")
    spans = (
        with_month_spans(stage_subscriptions(raw))
        .groupBy("since", "until", "product_line")
        .agg(
            F.sum("delta").alias("subscriptions"),
            signed_arr.sum_in_micros().alias("micros"),
        )
    )
    return explode_periods(spans).select(
        date_month(), "product_line", "subscriptions", "micros"
    )


def _monthly_totals(contributions: DataFrame) -> DataFrame:
    return (
        contributions.groupBy("date_month", "product_line")
        .agg(
            F.sum("subscriptions").alias("subscriptions"),
            F.sum("micros").alias("micros"),
        )
        .filter("subscriptions > 0")
    )
