"""Merge the change log (CDC) into the raw subscriptions and incrementally refresh the fact table.

For each id, the change with the latest ``changed_at`` is applied, with ties broken by the highest
``change_id``. It replaces all rows of that id, or removes them if it is a delete.
"""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_xor,
    col,
    count,
    desc,
    last_day,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    xxhash64,
)

from runrate.functions.dates import month_number, month_start, utc_date
from runrate.models.monthly import FACT_TABLE, monthly_fact
from runrate.models.staging import stage_subscriptions
from runrate.operators.locators import (
    build_pruning_filter,
    with_locators,
    drop_locators,
)
from runrate.operators.relational import (
    first_per_group,
    lookup_join,
    split_by_bloom_filter,
    union_all,
)
from runrate.schemas import ACCOUNT_KEY, RAW_COLUMNS, SUBSCRIPTION_KEY
from runrate.sources.scratch import materialize
from runrate.sources.tables import literal_table
from runrate.sources.warehouse import Table, Warehouse

CURRENT_TABLE = "current_subscriptions"
MERGED_DAYS_TABLE = "merged_arrival_days"
END_MONTHS_TABLE = "subscription_end_months"
INITIAL_STATE = "export"

BATCH_PERIODS = ("week", "month", "quarter", "year")


def latest_first_order() -> list[Column]:
    """Return the sort order that puts a subscription's latest change first."""
    return [desc("changed_at"), desc("change_id")]


class SubscriptionStore:
    """Raw subscriptions with changes merged in. Each state is identified by its batch label.

    The latest applied change is recorded for every changed id, including deleted ones. This
    prevents a late-arriving or duplicate change from overwriting a newer one.
    ``located_by`` lists the pruning keys: the subscription id, and the account for ``read_accounts``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = CURRENT_TABLE,
        located_by: Sequence[str] = (*SUBSCRIPTION_KEY, *ACCOUNT_KEY),
    ):
        self._table = warehouse.table(name)
        self._located_by = located_by

    def start_from(self, raw: DataFrame) -> None:
        """Load a full export as the initial state, unless one already exists."""
        snapshot = raw.selectExpr(
            *RAW_COLUMNS,
            "timestamp(NULL) AS last_changed_at",
            "bigint(NULL) AS last_change_id",
            "false AS is_deleted",
        )
        self._table.replace(with_locators(snapshot, *self._located_by), INITIAL_STATE)

    def merge(self, changes: DataFrame, label: str) -> None:
        """Upsert the latest change for each id if it is newer than the stored version."""
        if self.states() != [INITIAL_STATE]:
            changes = union_all([changes, self._applied_to_ids_of(changes)])
        # Already applied changes have a null ``op``, so they sort ahead of redelivered duplicates.
        latest = first_per_group(
            changes, SUBSCRIPTION_KEY, [*latest_first_order(), asc_nulls_first("op")]
        )
        upserts = latest.filter("op IS NOT NULL").selectExpr(
            *RAW_COLUMNS,
            "changed_at AS last_changed_at",
            "change_id AS last_change_id",
            "op = 'delete' AS is_deleted",
        )
        self._table.patch(
            with_locators(upserts, *self._located_by), SUBSCRIPTION_KEY, label
        )

    def states(self) -> list[str]:
        """Return the labels of all states, ending with the current one."""
        return self._table.labels()

    def read(self) -> DataFrame:
        """Return the current raw rows, each with its ``last_change_id``."""
        return _drop_tombstones(self._table.read())

    def read_accounts(self, accounts: DataFrame) -> DataFrame:
        """Return the current raw rows for the given distinct accounts."""
        pruned = _drop_tombstones(
            self._table.read().filter(build_pruning_filter(accounts, *ACCOUNT_KEY))
        )
        return lookup_join(pruned, accounts, ACCOUNT_KEY, "left_semi")

    def compare_with(self, state: str, changed_only: bool = False) -> DataFrame:
        """Return the rows of an earlier state and of the current one; see ``Table.compare_with``."""
        return _drop_tombstones(self._table.compare_with(state, changed_only))

    def _applied_to_ids_of(self, changes: DataFrame) -> DataFrame:
        pruned = self._table.read_with_superseded().filter(
            build_pruning_filter(changes, *SUBSCRIPTION_KEY)
        )
        changed_rows = pruned.filter("last_change_id IS NOT NULL")
        applied_changes, _ = split_by_bloom_filter(
            changed_rows, SUBSCRIPTION_KEY, changes
        )
        return applied_changes.selectExpr(
            *SUBSCRIPTION_KEY,
            "last_changed_at AS changed_at",
            "last_change_id AS change_id",
        )


class _ArrivalBatch(NamedTuple):
    """The changes received in one period, from ``first`` to ``last`` in epoch microseconds.

    The label includes a digest of the changes, so a period that has received more since it was
    merged is merged again instead of being skipped.
    """

    first_day: date
    first: int
    last: int
    digest: str

    @property
    def label(self) -> str:
        return f"{self.first_day}.{self.digest}"


def merge_change_log(
    store: SubscriptionStore, changes: DataFrame, period: str = "month"
) -> None:
    """Merge pending changes in order, one batch per arrival week, month, quarter or year."""
    if period not in BATCH_PERIODS:
        raise ValueError(f"period is one of {', '.join(BATCH_PERIODS)}, not {period!r}")
    merged_labels = set(store.states())
    for batch in _list_arrival_batches(changes, trunc(utc_date("received_at"), period)):
        if batch.label not in merged_labels:
            store.merge(
                changes.filter(_received_between(batch.first, batch.last)), batch.label
            )


def merge_new_days(
    warehouse: Warehouse, store: SubscriptionStore, changes: DataFrame
) -> None:
    """Merge, as one batch, all arrival days that have new changes since the last call."""
    checkpoint = warehouse.table(MERGED_DAYS_TABLE)
    schema = "label string"
    merged_labels = {row.label for row in checkpoint.read_or_empty(schema).collect()}
    days = _list_arrival_batches(changes, utc_date("received_at"))
    if pending := [day for day in days if day.label not in merged_labels]:
        is_pending = utc_date("received_at").isin([day.first_day for day in pending])
        batch = changes.filter(
            _received_between(pending[0].first, pending[-1].last) & is_pending
        )
        digest = hashlib.sha256(
            " ".join(day.label for day in pending).encode()
        ).hexdigest()
        store.merge(batch, f"{pending[0].first_day}.{digest[:16]}")
        checkpoint.replace(
            literal_table(warehouse.spark, schema, ([d.label] for d in days)).coalesce(
                1
            )
        )


def refresh_fact(warehouse: Warehouse, store: SubscriptionStore) -> DataFrame:
    """Refresh the fact table to the store's current state and return it.

    The first call builds the whole table. Later calls read and rebuild only the accounts with added
    or removed rows. The calendar horizon is tracked through row counts by end month; if it changes,
    the accounts that extend into the added or removed months are rebuilt too.
    """
    fact = warehouse.table(FACT_TABLE)
    end_months = warehouse.table(END_MONTHS_TABLE)
    states = store.states()
    previous, current = fact.last_label(), states[-1]
    end_month = month_number("end_date").alias("end_month")
    if previous not in states:
        staged = stage_subscriptions(store.read())
        counts = staged.select(
            lit(current).alias("state"), end_month, lit(1).alias("delta")
        )
        horizon = _store_end_months(end_months, counts, current)[current]
        return fact.replace(monthly_fact(staged, lit(horizon)), current)
    if previous != current:
        staged_diff = stage_subscriptions(
            store.compare_with(previous, changed_only=True)
        )
        deltas = materialize(staged_diff.select(*ACCOUNT_KEY, end_month, "delta"))
        # Retain the previous state's counts until the fact is updated, in case the job is interrupted.
        old_counts = end_months.read().filter(col("state") == previous)
        new_counts = union_all([old_counts, deltas]).withColumn("state", lit(current))
        horizons = _store_end_months(
            end_months, union_all([old_counts, new_counts]), current
        )
        accounts = _affected_accounts(
            store, deltas, horizons[previous], horizons[current]
        )
        rebuilt = monthly_fact(
            stage_subscriptions(store.read_accounts(accounts)), lit(horizons[current])
        )
        fact.patch(rebuilt, ACCOUNT_KEY, current, vacate=accounts, all_vacated=True)
    return fact.read()


def _list_arrival_batches(
    changes: DataFrame, period_start: Column
) -> list[_ArrivalBatch]:
    periods = changes.groupBy(period_start).agg(
        unix_micros(F.min("received_at")),
        unix_micros(F.max("received_at")),
        F.hex(xxhash64(count("*"), bit_xor(xxhash64("change_id")))),
    )
    return sorted(_ArrivalBatch(*row) for row in periods.collect())


def _received_between(start: int, end: int) -> Column:
    return col("received_at").between(
        *(timestamp_micros(lit(micros)) for micros in (start, end))
    )


def _store_end_months(table: Table, counts: DataFrame, label: str) -> dict[str, int]:
    """Store the sum of ``delta`` by ``state`` and ``end_month``; return each state's horizon."""
    totals = counts.groupBy("state", "end_month").agg(F.sum("delta").alias("delta"))
    horizons: dict[str, int] = defaultdict(int)
    for state, end_month, _ in sorted(
        table.replace(totals.filter("delta > 0"), label).collect()
    ):
        horizons[state] = end_month
    return horizons


def _affected_accounts(
    store: SubscriptionStore,
    affected_rows: DataFrame,
    old_horizon: int,
    new_horizon: int,
) -> DataFrame:
    if new_horizon != old_horizon:
        first_affected_day = last_day(month_start(lit(min(new_horizon, old_horizon))))
        overlapping_rows = stage_subscriptions(store.read()).filter(
            col("end_date") >= first_affected_day
        )
        affected_rows = union_all([affected_rows, overlapping_rows])
    return materialize(affected_rows.select(*ACCOUNT_KEY).dropna().distinct())


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        drop_locators(df).filter("NOT is_deleted").drop("last_changed_at", "is_deleted")
    )
