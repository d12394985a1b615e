"""Streaming jobs for sessionization, ARR drop alerts and renewal matching.

A late change can invalidate earlier results, and one account may have more changes than fit in a
single task. Each micro-batch therefore identifies the stored results it could affect and recomputes
only those from the change history, as a distributed query.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, least, when

from runrate.functions.dates import seconds_interval
from runrate.functions.money import to_precise_amount
from runrate.functions.validity import FREE_ARR_THRESHOLD, is_finite, is_paid
from runrate.operators.locators import (
    build_pruning_filter,
    build_since_filter,
    with_locators,
    drop_locators,
)
from runrate.operators.relational import lookup_join, union_all
from runrate.operators.sequences import find_next_higher, with_previous, with_session
from runrate.schemas import ACCOUNT_KEY, ACCOUNT_LINE_KEY, SUBSCRIPTION_KEY
from runrate.sources.scratch import materialize
from runrate.streaming.job import ChangeJob, min_timestamp_literal

SESSION_GAP = timedelta(minutes=30)
RENEWAL_WINDOW = timedelta(days=30)


class AccountSessions(ChangeJob):
    """Groups each account's changes into sessions, split on gaps longer than ``SESSION_GAP``."""

    name = "account_sessions"
    located_by = ("changed_at", *ACCOUNT_KEY)

    def select(self, changes: DataFrame) -> DataFrame:
        is_paid_insert = (col("op") == "insert") & is_paid()
        return changes.filter("account_id IS NOT NULL").select(
            "change_id",
            "changed_at",
            "account_id",
            "subscription_id",
            when(is_paid_insert, col("arr_usd")).otherwise(0).alias("inserted_arr"),
        )

    def update(self, new_changes: DataFrame, label: str) -> None:
        sessions = self.table("sessions")
        if not sessions.exists():
            sessions.replace(_sessionize(new_changes), label)
            return
        # Sessions ending more than SESSION_GAP before an account's first new change are unaffected.
        affected_accounts = new_changes.groupBy(*ACCOUNT_KEY).agg(
            F.min("changed_at").alias("redo_from")
        )
        session_end = col("session_end")
        cutoff = col("redo_from") - seconds_interval(SESSION_GAP)
        pruning_filter = build_pruning_filter(new_changes, *ACCOUNT_KEY)
        candidates = sessions.read().filter(
            pruning_filter
            & build_since_filter(
                "session_end", min_timestamp_literal(affected_accounts, cutoff)
            )
        )
        reopened = materialize(
            lookup_join(candidates, affected_accounts, ACCOUNT_KEY).filter(
                session_end >= cutoff
            )
        )
        lower_bounds = (
            union_all([affected_accounts, reopened])
            .groupBy(*ACCOUNT_KEY)
            .agg(F.min(least("redo_from", "session_start")).alias("redo_from"))
        )
        recent_changes = self.seen_since(
            min_timestamp_literal(lower_bounds, "redo_from")
        ).filter(pruning_filter)
        recomputed = _sessionize(
            lookup_join(recent_changes, lower_bounds, ACCOUNT_KEY).filter(
                "changed_at >= redo_from"
            )
        )
        sessions.patch(
            recomputed, [*ACCOUNT_KEY, "session_start"], label, vacate=reopened
        )

    def result(self) -> DataFrame:
        return drop_locators(self.table("sessions").read())


class ArrDropAlerts(ChangeJob):
    """Alerts on changes that delete a paid subscription or reduce its ARR by at least 50%."""

    name = "arr_drop_alerts"
    located_by = SUBSCRIPTION_KEY

    def select(self, changes: DataFrame) -> DataFrame:
        is_delete = col("op") == "delete"
        return changes.select(
            "change_id",
            "changed_at",
            "account_id",
            "subscription_id",
            is_delete.alias("is_delete"),
            when(~is_delete & is_finite("arr_usd"), col("arr_usd")).alias("arr"),
        )

    def update(self, new_changes: DataFrame, label: str) -> None:
        alerts = self.table("alerts")
        if not alerts.exists():
            alerts.replace(_detect_arr_drops(new_changes), label)
            return
        # The previous change can be arbitrarily old, so reprocess each affected ID's full history.
        affected_keys = new_changes.select(*SUBSCRIPTION_KEY).distinct()
        pruning_filter = build_pruning_filter(new_changes, *SUBSCRIPTION_KEY)
        affected_changes, stale_alerts = (
            lookup_join(
                table.read().filter(pruning_filter),
                affected_keys,
                SUBSCRIPTION_KEY,
                "left_semi",
            )
            for table in (self.table("seen"), alerts)
        )
        alerts.patch(
            _detect_arr_drops(affected_changes),
            ["change_id"],
            label,
            vacate=stale_alerts,
        )

    def result(self) -> DataFrame:
        return drop_locators(self.table("alerts").read())


class RenewalMatching(ChangeJob):
    """Matches each expiry to the first insert in ``RENEWAL_WINDOW`` extending its product line."""

    name = "renewal_matching"
    located_by = ("changed_at", *ACCOUNT_KEY)

    def select(self, changes: DataFrame) -> DataFrame:
        is_expiry = expr("op = 'update' AND status = 'expired'")
        return (
            changes.dropna(subset=[*ACCOUNT_LINE_KEY, "end_date"])
            .filter(is_expiry | (col("op") == "insert"))
            .select(
                "change_id",
                "changed_at",
                *ACCOUNT_LINE_KEY,
                "subscription_id",
                "end_date",
                is_expiry.alias("is_expiry"),
            )
        )

    def update(self, new_changes: DataFrame, label: str) -> None:
        expiries = self.table("expiries")
        if not expiries.exists():
            expiries.replace(_match_renewals(new_changes), label)
            return
        # A new insert can affect expiries one window back; rematching those needs a second window.
        lookback = seconds_interval(RENEWAL_WINDOW)
        cutoff = min_timestamp_literal(new_changes) - lookback
        pruning_filter = build_pruning_filter(new_changes, *ACCOUNT_KEY)
        recent_changes = self.seen_since(cutoff - lookback).filter(pruning_filter)
        affected_changes = lookup_join(
            recent_changes,
            new_changes.select(*ACCOUNT_LINE_KEY).distinct(),
            ACCOUNT_LINE_KEY,
            "left_semi",
        )
        recomputed = _match_renewals(affected_changes).filter(
            col("expired_at") >= cutoff
        )
        existing = expiries.read().filter(
            pruning_filter & build_since_filter("expired_at", cutoff)
        )
        upserts = lookup_join(
            recomputed, existing, ["change_id", "renewed_at"], "left_anti"
        )
        expiries.patch(upserts, ["change_id"], label)

    def result(self) -> DataFrame:
        return drop_locators(self.table("expiries").read())


def _sessionize(changes: DataFrame) -> DataFrame:
    sessions = (
        with_session(changes, ACCOUNT_KEY, "changed_at", SESSION_GAP)
        .groupBy(*ACCOUNT_KEY, "session_no")
        .agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            count("*").alias("changes"),
            count_distinct("subscription_id").alias("subscriptions"),
            to_precise_amount("inserted_arr").sum().alias("inserted_arr"),
        )
        .drop("session_no")
    )
    return with_locators(sessions, "session_end", *ACCOUNT_KEY)


def _detect_arr_drops(changes: DataFrame) -> DataFrame:
    drops = (
        with_previous(
            changes,
            SUBSCRIPTION_KEY,
            ["changed_at", "change_id"],
            ["account_id", "arr"],
        )
        .filter(col("previous.arr") >= FREE_ARR_THRESHOLD)
        .filter("is_delete OR arr <= previous.arr / 2")
        .selectExpr(
            "change_id",
            "subscription_id",
            "previous.account_id",
            "changed_at",
            "if(is_delete, 'deleted', 'cut') AS alert_kind",
            "previous.arr AS old_arr",
            "arr AS new_arr",
        )
    )
    return with_locators(drops, *SUBSCRIPTION_KEY)


def _match_renewals(changes: DataFrame) -> DataFrame:
    changed_at = col("changed_at")
    tolerance = seconds_interval(RENEWAL_WINDOW)
    events = changes.withColumnRenamed("end_date", "level")
    expiries = events.filter("is_expiry").withColumn("at", changed_at - tolerance)
    inserts = events.filter("NOT is_expiry").withColumn("at", changed_at)
    found_at = col("found_at")
    matched = find_next_higher(expiries, inserts, ACCOUNT_LINE_KEY).select(
        "change_id",
        "subscription_id",
        "account_id",
        changed_at.alias("expired_at"),
        when(found_at <= changed_at + tolerance, found_at).alias("renewed_at"),
    )
    return with_locators(matched, "expired_at", *ACCOUNT_KEY)
