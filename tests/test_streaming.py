"""Tests for late and duplicate data in streaming jobs, using hand-computed expected results."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from runrate.sources import warehouse as warehouse_module
from runrate.sources.deliveries import stream_lines
from runrate.sources.tables import stream_table
from runrate.streaming.activity import AccountSessions, ArrDropAlerts, RenewalMatching
from runrate.streaming.intake import CsvFolderIngest
from runrate.streaming.queries import stream_portfolio_arr
from runrate.streaming.totals import DailyBookings
from tests.builders import (
    HEADER,
    change,
    csv_text,
    collect_sorted,
    subscription,
    collect_values,
    write_tables,
)
from tests.outages import run_with_outages

A = subscription(1, "2025-01-01", "2025-12-31", 100, id="a")
RENEWAL_SUBSCRIPTION = subscription(1, "2026-01-01", "2026-12-31", 120, id="renewal")
OLD_TIMESTAMP = datetime(2001, 1, 1).timestamp()


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append a file to the change log, run a job on the pending changes and return its result."""

    def append_and_run(job_class, *changes):
        data_dir = write_tables(tmp_path / "data", subscription_changes=changes)
        return job_class(warehouse).catch_up(
            stream_table(spark, data_dir, "subscription_changes")
        )

    return append_and_run


def test_late_change_merges_two_sessions(deliver):
    sessions_df = deliver(
        AccountSessions, change(1, "insert", 0, A), change(2, "update", 1, A)
    )
    assert collect_values(sessions_df, "changes") == [1, 1]

    (merged_session,) = deliver(
        AccountSessions, change(3, "insert", 0.5, RENEWAL_SUBSCRIPTION, 500)
    ).collect()
    assert merged_session.session_end - merged_session.session_start == timedelta(
        hours=1
    )
    assert (
        merged_session.changes,
        merged_session.subscriptions,
        merged_session.inserted_arr,
    ) == (3, 2, 220)


def test_late_change_retracts_alert(deliver):
    def make_arr_update(change_id, hours, arr):
        return change(change_id, "update", hours, {**A, "subscription_arr_usd": arr})

    alerts_df = deliver(
        ArrDropAlerts, make_arr_update(1, 0, 100), make_arr_update(2, 2, 50)
    )
    assert collect_sorted(
        alerts_df, "change_id", "alert_kind", "old_arr", "new_arr"
    ) == [(2, "cut", 100, 50)]
    assert deliver(ArrDropAlerts, make_arr_update(3, 1, 70)).isEmpty()


def test_renewal_lookback_is_exactly_thirty_days(deliver):
    expired = {**A, "subscription_status": "expired"}
    deliver(
        RenewalMatching,
        change(1, "update", 0, expired),
        change(2, "update", 1, expired),
    )
    expiries_df = deliver(
        RenewalMatching, change(3, "insert", 721, RENEWAL_SUBSCRIPTION)
    )
    assert collect_values(expiries_df, "change_id") == [1, 2]
    assert collect_values(
        expiries_df.filter("renewed_at IS NOT NULL"), "change_id"
    ) == [2]


def test_late_bookings_are_routed_to_side_output(deliver, warehouse):
    totals_df = deliver(
        DailyBookings, change(1, "insert", 0, A, 24), change(2, "insert", 0, A, 24.01)
    )
    assert collect_sorted(totals_df) == [("2026-01-01", "Desktop", 1, 1, 100)]
    assert collect_values(
        DailyBookings(warehouse).table("late").read(), "change_id"
    ) == [2]


def test_backlog_is_split_into_micro_batches(spark, warehouse, tmp_path):
    for i in range(3):
        write_tables(tmp_path, subscription_changes=[change(i // 2, "insert", 0, A)])
    job = DailyBookings(warehouse)
    totals_df = job.catch_up(
        stream_table(spark, str(tmp_path), "subscription_changes", batch_bytes=1)
    )
    assert job.table("seen").labels() == ["batch-0", "batch-1", "batch-2"]
    assert collect_values(totals_df, "subscriptions") == [2]


def test_stream_resumes_after_superseded_files_are_deleted(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 0)
    initial_tables = {
        "raw_subscriptions": [A],
        "subscription_changes": [change(1, "insert", 0, RENEWAL_SUBSCRIPTION)],
    }
    data_dir = write_tables(tmp_path / "data", **initial_tables)
    stream_portfolio_arr(spark, data_dir, warehouse.root)

    tables = map(warehouse.table, warehouse.table_names())
    superseded_folders = [
        Path(f.removeprefix("file:")) for t in tables for f in t.superseded_folders()
    ]
    assert len(superseded_folders) == 3
    for file in [
        file for folder in superseded_folders for file in folder.glob("*.parquet")
    ]:
        file.unlink()

    write_tables(tmp_path / "data", subscription_changes=[change(2, "delete", 1, A)])
    totals_df = stream_portfolio_arr(spark, data_dir, warehouse.root)
    assert collect_values(totals_df, "total_arr") == [120] * 12


def test_landing_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CsvFolderIngest(warehouse)

    def run_ingest():
        return collect_sorted(job.catch_up(stream_lines(spark, str(landing_dir))))

    assert run_ingest() == []
    invalid_dates_and_arr_row = subscription(1, "2025-02-01", "2025-01-01", -1)
    null_arr_row = subscription(1, "2025-01-01", "2025-02-01", None)
    # The last line is intentionally malformed.
    (landing_dir / "first.csv").write_text(
        csv_text([A, invalid_dates_and_arr_row, null_arr_row]) + "broken\n"
    )
    (landing_dir / "second.csv").write_text(HEADER)
    counts = run_with_outages(warehouse, run_ingest, writes_per_attempt=2)
    assert counts == [("first.csv", 1, 1, 1, 1), ("second.csv", 0, 0, 0, 0)]

    (landing_dir / "third.csv").write_text(csv_text([RENEWAL_SUBSCRIPTION]))
    os.utime(landing_dir / "third.csv", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    assert run_ingest()[2:] == [("third.csv", 0, 1, 0, 0)]
    assert collect_values(job.table("staged").read(), "subscription_id") == [
        "a",
        "renewal",
    ]
    assert collect_values(job.table("quarantine").read(), "line_no") == [3, 3]
    assert collect_sorted(job.table("rejects").read(), "line_no", "line_text") == [
        (5, "broken")
    ]
