"""Tests that bound the rows read, shuffled and written by incremental jobs and quality checks."""

import json
from functools import partial

import pytest

from runrate import plain_sql
from runrate.catalog import JOBS
from runrate.models.monthly import FACT_TABLE
from runrate.models.staging import read_raw
from runrate.operators.actions import run_concurrently
from runrate.operators.locators import MAX_RANGES, build_pruning_filter, with_locators
from runrate.operators.relational import split_by_bloom_filter
from runrate.plans import change_merge
from runrate.plans.full_build import build_from_csv
from runrate.sources import filesystem
from runrate.sources.warehouse import Warehouse
from tests.builders import (
    change,
    csv_text,
    settings,
    subscription,
    table,
    collect_values,
    write_tables,
)
from tests.comparison import assert_matches_sql

HISTORY_ROW_COUNT = 40_000
CDC_STREAM_JOBS = [
    name for name in JOBS if name.startswith("stream_") and "csv" not in name
]


def sale(number: int) -> dict:
    status = "expired" if number % 2 else "active"
    return subscription(
        number // 4, "2025-01-01", "2026-06-30", 9, id=f"id{number}", status=status
    )


def logged(number: int) -> dict:
    """Build the event at index `number` of a change log with five events per hour."""
    return change(
        number, "update" if number % 2 else "insert", number / 5, sale(number)
    )


def make_price_update(number: int, hour: float, change_id: int) -> dict:
    return change(
        change_id, "update", hour, {**sale(number), "subscription_arr_usd": 10.0 + hour}
    )


def run_and_check(spark, name: str, data_dir: str, root: str) -> None:
    assert_matches_sql(
        JOBS[name](spark, data_dir, root), plain_sql.load_statements()[name], data_dir
    )


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Collect an action's Spark task metrics using a dedicated event log."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()

    def measure(action):
        log_dir = tmp_path_factory.mktemp("events")
        conf = spark_context.getConf()
        conf.set("spark.eventLog.compress", "false").set(
            "spark.eventLog.rolling.enabled", "false"
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return measure


@pytest.fixture
def rows_moved(task_metrics):
    """Count the rows that an action reads from and writes to files."""

    def measure(action):
        tasks = task_metrics(action)
        return (
            sum(task["Input Metrics"]["Records Read"] for task in tasks),
            sum(task["Output Metrics"]["Records Written"] for task in tasks),
        )

    return measure


@pytest.fixture
def cost_at_size(spark, task_metrics, monkeypatch):
    """Count rows shuffled and written, scaling file sizes from KB to GB to simulate large data."""
    original_size_in_bytes = filesystem.size_in_bytes
    monkeypatch.setattr(
        filesystem, "size_in_bytes", lambda *args: original_size_in_bytes(*args) * 2**20
    )

    def measure(action):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            tasks = task_metrics(action)
        return (
            sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in tasks
            ),
            sum(task["Output Metrics"]["Records Written"] for task in tasks),
        )

    return measure


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory):
    """Return a data directory and warehouse root where each CDC stream has one pending change."""
    history_dir = tmp_path_factory.mktemp("history")
    row_ids = range(HISTORY_ROW_COUNT)
    data_dir = write_tables(
        history_dir,
        raw_subscriptions=map(sale, row_ids),
        subscription_changes=map(logged, row_ids),
    )
    root = Warehouse(spark).root
    run_concurrently(
        spark, *(partial(JOBS[name], spark, data_dir, root) for name in CDC_STREAM_JOBS)
    )
    write_tables(history_dir, subscription_changes=[logged(HISTORY_ROW_COUNT)])
    return data_dir, root


@pytest.mark.parametrize("name", CDC_STREAM_JOBS)
def test_small_batch_reads_fraction_of_history(spark, caught_up, rows_moved, name):
    rows_read, rows_written = rows_moved(lambda: JOBS[name](spark, *caught_up))
    assert 0 < rows_read < HISTORY_ROW_COUNT / 8
    assert 0 < rows_written < HISTORY_ROW_COUNT / 20


def test_single_change_refresh_avoids_full_table_rewrite(
    spark, warehouse, caught_up, rows_moved
):
    store = change_merge.SubscriptionStore(warehouse)
    store.start_from(read_raw(spark, caught_up[0]))
    change_merge.refresh_fact(warehouse, store)
    store.merge(
        table(spark, "subscription_changes", [change(1, "delete", 0, sale(7))]), "one"
    )
    rows_read, rows_written = rows_moved(
        lambda: change_merge.refresh_fact(warehouse, store)
    )
    assert 0 < rows_read < HISTORY_ROW_COUNT / 2
    assert 0 < rows_written < 50


def test_refreshed_fact_table_is_read_in_single_scan(
    spark, warehouse, tmp_path, rows_moved
):
    def make_ten_year_row(account_id, arr):
        return subscription(
            account_id, "2016-01-01", "2026-01-31", arr, id=f"id{account_id}"
        )

    rows = [make_ten_year_row(account_id, 1) for account_id in (*range(100), 7, None)]
    changes = [change(n, "update", n, make_ten_year_row(n, 2)) for n in range(98)]
    null_account_update = change(
        98, "update", 0, {**make_ten_year_row(98, 2), "account_id": None}
    )
    changes += [
        changes[0],
        null_account_update,
        change(99, "delete", 0, make_ten_year_row(99, 1)),
    ]
    data_dir = write_tables(
        tmp_path, raw_subscriptions=rows, subscription_changes=changes
    )
    run_and_check(spark, "incremental_fact_refresh", data_dir, warehouse.root)

    rows_read, _ = rows_moved(
        Warehouse(spark, warehouse.root).table(FACT_TABLE).read().collect
    )
    stored_row_count = 120 * (100 + 98)
    assert stored_row_count <= rows_read < 1.05 * stored_row_count


def test_model_checks_scan_export_at_most_four_times(spark, tmp_path, rows_moved):
    rows = [subscription(n % 10, "2025-01-01", "2025-12-31", 9) for n in range(10_000)]
    invalid_rows = [rows[0], {**rows[1], "account_id": None}]
    data_dir = write_tables(tmp_path, raw_subscriptions=rows + invalid_rows)
    rows_read, _ = rows_moved(
        lambda: JOBS["model_check_run"](spark, data_dir).collect()
    )
    assert len(rows) < rows_read < 4.1 * len(rows)


def make_export_with_invalid_rows() -> list[dict]:
    rows = [subscription(n % 10, "2025-01-01", "2025-12-31", 9) for n in range(10_000)]
    negative_arr_row = subscription(1, "2025-01-01", "2025-06-30", -5, id="negative")
    inverted_dates_row = subscription(2, "2025-06-30", "2025-01-01", 5)
    return [
        *rows,
        rows[0],
        {**rows[1], "account_id": None},
        negative_arr_row,
        inverted_dates_row,
    ]


def test_build_checks_share_scans(spark, warehouse, tmp_path, rows_moved):
    rows = make_export_with_invalid_rows()
    deliveries_dir = tmp_path / "deliveries"
    deliveries_dir.mkdir()
    (deliveries_dir / "export.csv").write_text(csv_text(rows))
    rows_read, _ = rows_moved(
        lambda: build_from_csv(spark, str(deliveries_dir), warehouse.root)
    )
    assert len(rows) < rows_read < 9.5 * len(rows)


def test_remediated_rebuild_reuses_intermediate_results(
    spark, warehouse, tmp_path, rows_moved
):
    rows = make_export_with_invalid_rows()
    fix = {
        "fix_id": 1,
        "subscription_id": "negative",
        "decision": "correct",
        "new_arr_usd": 5,
    }
    data_dir = write_tables(tmp_path, raw_subscriptions=rows, subscription_fixes=[fix])
    job = partial(
        run_and_check, spark, "remediated_fact_rebuild", data_dir, warehouse.root
    )
    rows_read, _ = rows_moved(job)
    assert len(rows) < rows_read < 16.5 * len(rows)


@pytest.mark.parametrize("count", [0, 3, 5 * MAX_RANGES])
def test_pruning_filter_has_no_false_negatives(spark, warehouse, count):
    stored_df = warehouse.table("t").replace(with_locators(spark.range(5000), "id"))
    candidate_ids = collect_values(
        stored_df.filter(build_pruning_filter(spark.range(count), "id")), "id"
    )
    assert candidate_ids[:count] == list(range(count))
    assert len(candidate_ids) <= 12 * count


@pytest.mark.parametrize(("n_masks", "most_passing"), [(1, 5000), (2**21, 1010)])
def test_bloom_filter_split_has_no_false_negatives(
    spark, monkeypatch, n_masks, most_passing
):
    monkeypatch.setattr("runrate.operators.relational.KEY_MASKS", n_masks)
    df = spark.range(5000).selectExpr("id", "nullif(id DIV 2, 0) AS key")
    keys_df = spark.range(500).selectExpr("int(nullif(id, 0)) AS key")
    candidate_ids, unmatched_ids = (
        collect_values(split_df, "id")
        for split_df in split_by_bloom_filter(df, ["key"], keys_df)
    )
    assert candidate_ids[:1000] == list(range(1000))
    assert len(candidate_ids) <= most_passing
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))


def test_large_upsert_batches_do_not_shuffle_or_rewrite_base_table(
    spark, warehouse, tmp_path, cost_at_size
):
    changes = [make_price_update(n % 150, 4 * n, n) for n in range(300)]
    data_dir = write_tables(
        tmp_path,
        raw_subscriptions=map(sale, range(HISTORY_ROW_COUNT)),
        subscription_changes=changes,
    )
    job = partial(run_and_check, spark, "subscription_upsert", data_dir, warehouse.root)
    rows_shuffled, rows_written = cost_at_size(job)
    assert 0 < rows_shuffled < HISTORY_ROW_COUNT / 8
    assert HISTORY_ROW_COUNT < rows_written <= HISTORY_ROW_COUNT + len(changes)


def test_large_refresh_does_not_shuffle_rebuilt_fact_rows(
    spark, warehouse, tmp_path, cost_at_size
):
    def make_ten_year_row(account_id):
        return subscription(
            account_id, "2016-01-01", "2026-01-31", 1 + account_id, id=f"id{account_id}"
        )

    inserts = [change(n, "insert", n, make_ten_year_row(2000 + n)) for n in range(200)]
    changes = [*inserts, change(200, "delete", 0, make_ten_year_row(7))]
    data_dir = write_tables(
        tmp_path,
        raw_subscriptions=map(make_ten_year_row, range(2000)),
        subscription_changes=changes,
    )
    job = partial(
        run_and_check, spark, "incremental_fact_refresh", data_dir, warehouse.root
    )
    rows_shuffled, rows_written = cost_at_size(job)
    assert 0 < rows_shuffled < 120 * len(inserts)
    assert 120 * 2200 < rows_written < 120 * 2300


def test_subsequent_large_micro_batches_shuffle_only_changed_subscriptions(
    spark, warehouse, tmp_path, cost_at_size
):
    data_dir = write_tables(
        tmp_path, raw_subscriptions=map(sale, range(HISTORY_ROW_COUNT))
    )
    job = partial(
        run_and_check, spark, "stream_portfolio_arr", data_dir, warehouse.root
    )
    for batch_id in range(2):
        changes = [
            make_price_update(50 * batch_id + n, batch_id, 100 * batch_id + n)
            for n in range(100)
        ]
        deletion = change(1000 + batch_id, "delete", 5, sale(batch_id))
        write_tables(tmp_path, subscription_changes=[*changes, deletion])
        rows_shuffled, rows_written = cost_at_size(job)
        assert 0 < rows_shuffled < HISTORY_ROW_COUNT / 8
    assert 0 < rows_written < HISTORY_ROW_COUNT / 20
