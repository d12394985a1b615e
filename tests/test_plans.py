"""Tests for the tables written by the build, month-end close and merge jobs."""

from functools import partial

import pytest

from runrate import plain_sql
from runrate.models.monthly import FACT_TABLE, monthly_fact
from runrate.models.staging import STAGED_TABLE, stage_subscriptions
from runrate.plans import change_merge, gated_build, history
from runrate.plans.corrections import rebuild_with_fixes
from runrate.plans.full_build import BuildOptions, build, build_from_csv
from runrate.plans.queries import remediated_fact_rebuild
from runrate.quality.checks import ChecksFailed
from runrate.quality.quarantine import (
    SOURCE_RULES,
    audit_table,
    read_quarantine,
    source_rule,
)
from tests.builders import (
    change,
    csv_text,
    extract,
    raw,
    collect_sorted,
    staged,
    subscription,
    table,
    collect_values,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.outages import Outage, outage_after

A = subscription(1, "2025-01-01", "2025-12-31", 100, id="a")
ROW_B = subscription(2, "2025-03-01", "2025-06-30", 20, id="b")
ROW_C = subscription(3, "2025-01-01", "2025-02-28", 3, id="c")
INVERTED_DATES_ROW = subscription(1, "2025-05-01", "2025-04-01", 7, id="inverted")


def with_arr(row: dict, arr: float) -> dict:
    return {**row, "subscription_arr_usd": arr}


class TestFullBuild:
    def test_interrupted_build_recovers_on_rerun(self, spark, warehouse, tmp_path):
        input_dir = tmp_path / "deliveries"
        input_dir.mkdir()
        (input_dir / "first.csv").write_text(csv_text([A, INVERTED_DATES_ROW]))
        (input_dir / "second.csv").write_text(csv_text([ROW_B, ROW_B]))

        with outage_after(warehouse, writes=4), pytest.raises(Outage):
            build_from_csv(spark, str(input_dir), warehouse.root)
        build_result = build_from_csv(spark, str(input_dir), warehouse.root)

        assert collect_values(build_result.staged, "subscription_id") == ["a", "b", "b"]
        assert collect_values(build_result.quarantine, "subscription_id") == [
            "inverted"
        ]
        assert collect_sorted(build_result.fact) == collect_sorted(
            monthly_fact(staged(spark, A, ROW_B, ROW_B))
        )
        results = collect_sorted(
            build_result.check_results, "model_name", "check_name", "failures", "status"
        )
        assert len(results) == 38
        assert [result for result in results if result[-1] != "pass"] == [
            ("source", "assert_valid_subscription_dates", 1, "warn"),
            ("staging", "unique_subscription_id", 1, "error"),
            ("subscription_months", "unique_subscription_id_date_month", 4, "error"),
        ]
        assert audit_table(warehouse, "subscription_months").read().count() == 4

    def test_stop_on_error_allows_warnings_and_preserves_fact_on_errors(
        self, spark, warehouse
    ):
        min_deal_rule = source_rule("assert_minimum_deal", "arr_usd < 5")
        options = BuildOptions(rules=[*SOURCE_RULES, min_deal_rule], stop_on_error=True)
        build_result = build(
            warehouse, raw(spark, A, ROW_C, INVERTED_DATES_ROW), options
        )
        assert collect_values(build_result.quarantine, "subscription_id") == [
            "c",
            "inverted",
        ]

        with pytest.raises(ChecksFailed):
            build(warehouse, raw(spark, ROW_B, ROW_B), options)
        assert collect_sorted(warehouse.table(FACT_TABLE).read()) == collect_sorted(
            build_result.fact
        )


def test_rebuild_with_fixes_updates_stored_fact_on_retry(spark, warehouse):
    zero_arr_row = subscription(3, "2025-04-01", "2025-04-30", 0)
    negative_arr_row = subscription(3, "2025-02-01", "2025-05-31", -5, id="negative")
    raw_df = raw(spark, A, ROW_C, zero_arr_row, negative_arr_row, INVERTED_DATES_ROW)
    fix = {
        "fix_id": 1,
        "subscription_id": "negative",
        "decision": "correct",
        "new_arr_usd": 5,
    }
    job = partial(
        rebuild_with_fixes, warehouse, raw_df, table(spark, "subscription_fixes", [fix])
    )

    with outage_after(warehouse, writes=12), pytest.raises(Outage):
        job()
    assert collect_sorted(job()) == [
        (3, "2025-02-01", 3, 8, "raised"),
        (3, "2025-03-01", 0, 5, "zero_lifted"),
        (3, "2025-04-01", 0, 5, "zero_lifted"),
        (3, "2025-05-01", 0, 5, "month_added"),
    ]
    fact_df = warehouse.table(FACT_TABLE).read()
    assert collect_values(fact_df.filter("account_id = 3"), "monthly_arr") == [
        3,
        5,
        5,
        5,
        8,
    ]
    assert collect_values(read_quarantine(warehouse), "subscription_id") == ["inverted"]


@pytest.mark.parametrize(
    ("valid", "start", "end"),
    [
        (
            [
                A,
                ROW_B,
                ROW_B,
                subscription(2, "2025-12-01", "2025-12-31", 4, id=None),
                subscription(3, "2025-01-01", "2025-12-31", 0, id="held"),
                subscription(None, "2025-01-01", "2025-12-31", 6),
            ],
            "2025-10-01",
            "2026-03-15",
        ),
        ([], "1969-01-01", "1969-03-31"),
    ],
    ids=["a fix extends the calendar", "nothing was staged before"],
)
def test_fixes_handle_nulls_duplicates_and_calendar_changes(
    spark, warehouse, tmp_path, valid, start, end
):
    quarantined_rows = [
        subscription(account, start, end, -5, id="held") for account in (2, 2, None)
    ]
    null_id_row = subscription(1, start, end, -1, id=None)
    fix = {
        "fix_id": 1,
        "subscription_id": "held",
        "decision": "correct",
        "new_arr_usd": 5,
    }
    data_dir = write_tables(
        tmp_path,
        raw_subscriptions=[*valid, *quarantined_rows, null_id_row],
        subscription_fixes=[fix],
    )
    corrected_df = staged(
        spark, *valid, *(with_arr(row, 5) for row in quarantined_rows)
    )

    for _ in range(2):
        months_df = remediated_fact_rebuild(spark, data_dir, warehouse.root)
        assert_matches_sql(
            months_df, plain_sql.load_statements()["remediated_fact_rebuild"], data_dir
        )
        assert collect_sorted(warehouse.table(STAGED_TABLE).read()) == collect_sorted(
            corrected_df
        )
        assert collect_sorted(warehouse.table(FACT_TABLE).read()) == collect_sorted(
            monthly_fact(corrected_df)
        )
        assert collect_values(read_quarantine(warehouse), "subscription_id") == [None]


class TestExtracts:
    @staticmethod
    def extracts(spark, *snapshots):
        return table(
            spark, "subscription_extracts", [row for rows in snapshots for row in rows]
        )

    def test_blocked_extract_is_audited_and_preserves_published_fact(
        self, spark, warehouse
    ):
        july = extract("2025-07-31", A, INVERTED_DATES_ROW)
        august = extract("2025-08-31", ROW_B, ROW_B)
        gated_build.build_new_extracts(warehouse, self.extracts(spark, july))
        log_df = gated_build.build_new_extracts(
            warehouse, self.extracts(spark, july, august)
        )

        assert collect_sorted(log_df) == [
            ("2025-07-31", 1, 0, True, "2025-07-31", 11),
            ("2025-08-31", 0, 1, False, "2025-07-31", None),
        ]
        published_df = warehouse.table(FACT_TABLE).read()
        assert collect_sorted(published_df) == collect_sorted(
            monthly_fact(staged(spark, A))
        )
        assert collect_sorted(
            audit_table(warehouse, "extracts").read(), "extract_date", "check_name"
        ) == [
            ("2025-07-31", "assert_valid_subscription_dates"),
            ("2025-08-31", "unique_subscription_id"),
        ]

    def test_reappearing_subscription_starts_new_version(self, spark, warehouse):
        snapshots = (
            extract("2025-07-31", A, ROW_B),
            extract("2025-08-31", ROW_B),
            extract("2025-09-30", A, ROW_B),
        )
        versions_df = history.update_history(
            warehouse, self.extracts(spark, *snapshots)
        )
        assert collect_sorted(
            versions_df, "subscription_id", "version_no", "valid_from", "valid_to"
        ) == [
            ("a", 1, "2025-07-31", "2025-08-31"),
            ("a", 2, "2025-09-30", None),
            ("b", 1, "2025-07-31", None),
        ]

    def test_correcting_closed_extract_does_not_rewrite_ledger(self, spark, warehouse):
        history.close_months(warehouse, self.extracts(spark, extract("2025-07-31", A)))
        corrected = extract("2025-07-31", with_arr(A, 60)), extract(
            "2025-08-31", with_arr(A, 60)
        )
        assert collect_sorted(
            history.close_months(warehouse, self.extracts(spark, *corrected))
        ) == [
            ("2025-07-31", 1, 100, 0, "opening"),
            ("2025-08-31", 1, 60, 100, "downgrade"),
        ]

    def test_out_of_order_extract_is_rejected(self, spark, warehouse):
        history.close_months(warehouse, self.extracts(spark, extract("2025-08-31", A)))
        with pytest.raises(ValueError, match="2025-07-31 is older"):
            history.close_months(
                warehouse, self.extracts(spark, extract("2025-07-31", A))
            )


class TestChangeMerge:
    @pytest.fixture
    def store(self, spark, warehouse):
        store = change_merge.SubscriptionStore(warehouse)
        store.start_from(raw(spark, A, ROW_B, ROW_B, ROW_C))
        return store

    @staticmethod
    def changes(spark, *rows):
        return table(spark, "subscription_changes", rows)

    def test_late_changes_do_not_override_newer_updates_or_deletes(self, spark, store):
        newer = change(5, "update", 2, with_arr(A, 150)), change(6, "delete", 2, ROW_B)
        older = change(4, "update", 2, with_arr(A, 1)), change(
            9, "update", 1, ROW_B, delay_hours=48
        )
        store.merge(self.changes(spark, *newer), "first")
        store.merge(self.changes(spark, *older), "second")
        merged = collect_sorted(
            store.read(), "subscription_id", "subscription_arr_usd", "last_change_id"
        )
        assert merged == [("a", 150, 5), ("c", 3, None)]

    def test_merged_month_is_reprocessed_when_new_changes_arrive(self, spark, store):
        log = [change(1, "delete", 1, A), change(2, "delete", 2, ROW_B)]
        change_merge.merge_change_log(store, self.changes(spark, log[0]))
        change_merge.merge_change_log(store, self.changes(spark, *log))
        assert collect_values(store.read(), "subscription_id") == ["c"]

    def test_new_days_are_merged_incrementally(
        self, spark, warehouse, store, monkeypatch
    ):
        log = [
            change(1, "delete", 1, A),
            change(2, "delete", 30, ROW_B),
            change(3, "delete", 31, ROW_C),
        ]
        batches = []
        monkeypatch.setattr(
            store, "merge", lambda batch_df, _: batches.append(batch_df)
        )
        for available_changes in (log[:2], log, log):
            change_merge.merge_new_days(
                warehouse, store, self.changes(spark, *available_changes)
            )
        assert [collect_values(batch_df, "change_id") for batch_df in batches] == [
            [1, 2],
            [2, 3],
        ]

    @pytest.mark.parametrize(
        ("op", "row", "rewritten"),
        [
            ("update", {**ROW_B, "account_id": 3}, {3}),
            ("insert", subscription(4, "2026-01-01", "2026-06-15", 1), {1, 4}),
            ("delete", A, {2}),
        ],
        ids=["moves between accounts", "extends the calendar", "shortens the calendar"],
    )
    def test_refresh_rewrites_only_affected_accounts_and_matches_full_rebuild(
        self, spark, warehouse, store, op, row, rewritten
    ):
        old_files = set(change_merge.refresh_fact(warehouse, store).inputFiles())
        store.merge(self.changes(spark, change(1, op, 0, row)), "first")
        fact_df = change_merge.refresh_fact(warehouse, store)

        assert collect_sorted(fact_df) == collect_sorted(
            monthly_fact(stage_subscriptions(store.read()))
        )
        written_df = spark.read.parquet(*set(fact_df.inputFiles()) - old_files)
        assert (
            set(
                collect_values(
                    written_df.filter("date_month IS NOT NULL"), "account_id"
                )
            )
            == rewritten
        )
