"""Tests for data quality checks, the quarantine, and the tables written by quality jobs."""

import math
import random
from collections import Counter

import pytest

from runrate.models.monthly import monthly_fact
from runrate.models.staging import STAGED_TABLE, read_raw, read_staged
from runrate.plans.full_build import build
from runrate.quality import (
    checks,
    duplicates,
    quarantine,
    queries,
    reconciliation,
    remediation,
)
from runrate.quality.checks import ChecksFailed
from runrate.sources.tables import literal_table
from tests.builders import (
    BASE_TIME,
    day,
    raw,
    collect_sorted,
    staged,
    subscription,
    table,
    collect_values,
    write_tables,
)

VALID_ROW = subscription(1, "2024-01-01", "2024-12-31", 100, id="sound")
INVERTED_DATES_ROW = subscription(1, "2024-05-01", "2024-04-01", 1e-9, id="inverted")
NEGATIVE_ARR_ROW = subscription(1, "2024-01-01", "2024-12-31", -5, id="negative")
INVERTED_AND_NEGATIVE_ROW = subscription(
    1, "2024-05-01", "2024-04-01", -math.inf, id="both"
)
LATE_CLOSE_ROW = subscription(
    1, "2024-02-01", "2024-12-31", 9, id="late", deal_close_date=day("2024-02-10")
)

DATES = quarantine.DATE_RULE.name
AMOUNT = quarantine.ARR_RULE.name


class TestChecks:
    ROWS = [
        ("a", 1, day("2024-01")),
        ("a", -1, day("2024-01")),
        ("A", 0, day("2024-12")),
        (None, None, day("2025-01")),
        (None, 2, day("2025-01")),
    ]

    @pytest.fixture
    def rows(self, spark):
        return literal_table(spark, "code string, n int, date_month date", self.ROWS)

    @pytest.mark.parametrize(
        ("check", "failures"),
        [
            (checks.not_null("n"), [(None, None, "2025-01-01")]),
            (checks.not_null("date_month"), []),
            (checks.non_negative("n"), [("a", -1, "2024-01-01")]),
            (checks.expression_is_true("small", "n < 2"), [(None, 2, "2025-01-01")]),
            (checks.accepted_values("code", ["A"]), [("a", 2)]),
            (checks.accepted_values("code", ["A", "a"]), []),
            (checks.unique("code"), [("a", 2)]),
            (checks.unique("n"), []),
            (checks.unique_combination("code", "n"), []),
            (
                checks.unique_combination("code", "date_month"),
                [(None, "2025-01-01", 2), ("a", "2024-01-01", 2)],
            ),
            (
                checks.unique_per_month("code"),
                [(None, "2025-01-01", 2), ("a", "2024-01-01", 2)],
            ),
            (checks.unique_per_month("n"), []),
        ],
        ids=lambda value: getattr(value, "name", None),
    )
    def test_failing_rows(self, rows, check, failures):
        assert collect_sorted(check.failures(rows)) == failures

    def test_scoped_check_is_evaluated_per_group(self, rows):
        assert checks.unique("code").failures(rows, scope=["n"]).isEmpty()

    @pytest.mark.parametrize(
        "key", [checks.unique("code"), checks.unique_per_month("code")]
    )
    @pytest.mark.parametrize("condition", ["true", "code = 'A'"])
    def test_screen_table_matches_failing_rows_and_returns_row_count(
        self, rows, key, condition
    ):
        suite = [checks.not_null("n"), checks.accepted_values("code", ["A"]), key]
        rows = rows.filter(condition)
        row_count, failures_df = checks.screen_table(rows, suite)
        assert row_count == rows.count()
        assert collect_sorted(failures_df) == collect_sorted(
            checks.failing_rows(rows, suite)
        )

    @pytest.mark.parametrize(
        "key", [checks.unique("code"), checks.unique_per_month("code")]
    )
    @pytest.mark.parametrize("condition", ["true", "code = 'A'", "false"])
    def test_screen_table_without_row_count_matches_failing_rows(
        self, rows, key, condition
    ):
        suite = [checks.not_null("n"), checks.accepted_values("code", ["a"]), key]
        rows = rows.filter(condition)
        failures_df = checks.screen_table(rows, suite, count_rows=False).failures
        assert collect_sorted(failures_df) == collect_sorted(
            checks.failing_rows(rows, suite)
        )

    def test_only_error_severity_failures_raise(self, rows):
        suite = [
            checks.not_null("code", checks.WARN),
            checks.unique("code"),
            checks.unique("n"),
        ]
        failures_df = checks.failing_rows(rows, suite).selectExpr(
            "*", "'codes' AS model_name"
        )
        results_df = checks.check_results(failures_df, {"codes": suite})
        assert collect_sorted(results_df, "check_name", "failures", "status") == [
            ("not_null_code", 2, "warn"),
            ("unique_code", 1, "error"),
            ("unique_n", 0, "pass"),
        ]
        checks.raise_on_errors(results_df.filter("check_name != 'unique_code'"))
        with pytest.raises(ChecksFailed, match=r"codes.unique_code \(1\)$"):
            checks.raise_on_errors(results_df)

    def test_severity_is_validated(self):
        with pytest.raises(ValueError):
            checks.not_null("code", "fatal")

    def test_strict_run_writes_failures_before_raising(
        self, spark, warehouse, tmp_path
    ):
        warning_dir = write_tables(
            tmp_path / "warned", raw_subscriptions=[VALID_ROW, INVERTED_DATES_ROW]
        )
        error_dir = write_tables(
            tmp_path / "failed", raw_subscriptions=[VALID_ROW, VALID_ROW]
        )
        audit = quarantine.audit_table(warehouse, "staging")

        with pytest.raises(ChecksFailed):
            queries.staging_check_run(spark, error_dir, warehouse.root, strict=True)
        assert collect_sorted(
            audit.read(), "check_name", "subscription_id", "n_records"
        ) == [("unique_subscription_id", "sound", 2)]
        queries.staging_check_run(spark, warning_dir, warehouse.root, strict=True)
        assert audit.read().isEmpty()


class TestQuarantine:
    def test_stores_unmodified_row_once_per_violated_rule(self, spark, warehouse):
        incomplete_row = subscription(1, None, "2024-01-01", math.nan)
        quarantine.audit_rules(
            warehouse,
            raw(
                spark,
                VALID_ROW,
                INVERTED_DATES_ROW,
                INVERTED_AND_NEGATIVE_ROW,
                LATE_CLOSE_ROW,
                incomplete_row,
            ),
        )
        quarantine_df = quarantine.combine_audits(warehouse)
        assert collect_sorted(
            quarantine_df, "quarantine_reason", "subscription_id", "arr_usd"
        ) == [
            (AMOUNT, "both", -math.inf),
            (DATES, "both", -math.inf),
            (DATES, "inverted", 1e-9),
        ]

    @pytest.mark.parametrize(
        ("rules", "ids"),
        [
            ([], [None, "both", "both"]),
            (quarantine.ALL_RULES, [None, "both", "both", "late"]),
            (
                [checks.unique("subscription_id")],
                [None, "blank", "both", "both", "late", "sound"],
            ),
        ],
        ids=["for fixes alone", "for a further rule", "for a rule across rows"],
    )
    def test_fetch_rule_violations_returns_rows_needed_for_audits_and_fixes(
        self, spark, rules, ids
    ):
        blank_row = subscription(None, None, None, None, id="blank")
        raw_df = raw(
            spark,
            VALID_ROW,
            INVERTED_AND_NEGATIVE_ROW,
            INVERTED_AND_NEGATIVE_ROW,
            LATE_CLOSE_ROW,
            blank_row,
            {**NEGATIVE_ARR_ROW, "subscription_id": None},
        )
        violations_df = quarantine.fetch_rule_violations(raw_df, rules)
        assert collect_values(violations_df, "subscription_id") == ids
        assert set(collect_sorted(violations_df, *raw_df.columns)) <= set(
            collect_sorted(raw_df)
        )

    def test_schema_is_available_before_first_audit(self, spark, warehouse):
        initial_df = quarantine.read_quarantine(warehouse)
        assert initial_df.isEmpty()
        assert (
            initial_df.dtypes
            == quarantine.audit_rules(
                warehouse, raw(spark, INVERTED_AND_NEGATIVE_ROW)
            ).dtypes
        )

    def test_failures_from_many_partitions_are_written_to_one_file(
        self, spark, warehouse
    ):
        raw_df = raw(spark, *[NEGATIVE_ARR_ROW] * 50).repartition(10)
        audit_df = quarantine.audit_rules(warehouse, raw_df, [quarantine.ARR_RULE])
        assert len(audit_df.inputFiles()) == 1

    def test_audit_overwrites_results_only_for_its_own_rule(self, spark, warehouse):
        quarantine.audit_rules(warehouse, raw(spark, INVERTED_AND_NEGATIVE_ROW))
        quarantine.audit_rules(warehouse, raw(spark, VALID_ROW), [quarantine.DATE_RULE])
        assert collect_values(
            quarantine.combine_audits(warehouse), "quarantine_reason"
        ) == [AMOUNT]

    def test_late_close_rule_adds_to_existing_quarantine(
        self, spark, warehouse, tmp_path
    ):
        data_dir = write_tables(
            tmp_path / "data", raw_subscriptions=[NEGATIVE_ARR_ROW, LATE_CLOSE_ROW]
        )
        build(warehouse, read_raw(spark, data_dir))
        queries.late_close_quarantine(spark, data_dir, warehouse.root)

        counts_df = queries.bi_quarantine_counts(
            spark, "no such folder", warehouse.root
        )
        assert collect_sorted(counts_df) == [
            (quarantine.LATE_CLOSE_RULE.name, 1),
            (AMOUNT, 1),
        ]
        assert collect_values(
            warehouse.table(STAGED_TABLE).read(), "subscription_id"
        ) == ["late"]


class TestRemediation:
    @staticmethod
    def fix(fix_id, subscription_id, decision="correct", **new_values):
        metadata = {
            "fix_id": fix_id,
            "subscription_id": subscription_id,
            "submitted_at": BASE_TIME,
        }
        return {**metadata, "decision": decision, **new_values}

    def remediate(self, spark, warehouse, *fixes):
        raw_df = raw(
            spark,
            VALID_ROW,
            INVERTED_DATES_ROW,
            NEGATIVE_ARR_ROW,
            INVERTED_AND_NEGATIVE_ROW,
        )
        remediation.remediate(
            warehouse, raw_df, table(spark, "subscription_fixes", fixes)
        )
        return self.published(warehouse)

    @staticmethod
    def published(warehouse):
        return (
            collect_sorted(
                warehouse.table(STAGED_TABLE).read(), "subscription_id", "arr_usd"
            ),
            collect_sorted(
                quarantine.read_quarantine(warehouse),
                "subscription_id",
                "quarantine_reason",
            ),
        )

    def test_remediation_is_idempotent(self, spark, warehouse):
        fixes = (
            self.fix(1, "inverted", new_end_date=day("2024-06-01")),
            self.fix(2, "both", new_arr_usd=50),
        )
        expected = [("inverted", 0), ("sound", 100)], [
            ("both", DATES),
            ("negative", AMOUNT),
        ]
        assert self.remediate(spark, warehouse, *fixes) == expected
        assert self.remediate(spark, warehouse, *fixes) == expected

    def test_audits_and_rebuilds_preserve_applied_fixes(self, spark, warehouse):
        raw_df = raw(
            spark,
            VALID_ROW,
            INVERTED_DATES_ROW,
            NEGATIVE_ARR_ROW,
            INVERTED_AND_NEGATIVE_ROW,
        )
        build(warehouse, raw_df)
        fixes = self.fix(1, "negative", new_arr_usd=5), self.fix(2, "inverted", "void")
        expected = [("negative", 5), ("sound", 100)], [
            ("both", AMOUNT),
            ("both", DATES),
        ]
        assert self.remediate(spark, warehouse, *fixes) == expected
        assert remediation.refresh_quarantine(warehouse, raw_df).count() == 4
        assert self.published(warehouse) == expected
        rebuild_result = build(warehouse, raw_df)
        assert self.published(warehouse) == expected
        assert collect_values(rebuild_result.fact, "monthly_arr") == [105] * 11

    def test_later_void_removes_previously_released_row(self, spark, warehouse):
        correction = self.fix(1, "negative", new_arr_usd=5)
        assert self.remediate(spark, warehouse, correction)[0] == [
            ("negative", 5),
            ("sound", 100),
        ]
        staged_rows, quarantined_rows = self.remediate(
            spark, warehouse, correction, self.fix(2, "negative", "void")
        )
        assert staged_rows == [("sound", 100)]
        assert "negative" not in dict(quarantined_rows)

    def test_row_stays_quarantined_if_incomplete_after_fix(self, spark, warehouse):
        _, quarantined_rows = self.remediate(
            spark, warehouse, self.fix(1, "negative", new_arr_usd=math.nan)
        )
        assert dict(quarantined_rows)["negative"] == "incomplete_after_fix"


def test_deduplicated_and_discarded_rows_reconcile_with_staging(
    spark, warehouse, odd_dir
):
    deduplicated_df = queries.subscription_dedup(spark, odd_dir, warehouse.root)
    row_counts = Counter(collect_sorted(deduplicated_df.drop("copies")))
    for *row, copies in collect_sorted(
        warehouse.table(duplicates.DISCARDED_TABLE).read()
    ):
        row_counts[tuple(row)] += copies
    assert row_counts == Counter(collect_sorted(read_staged(spark, odd_dir)))


def test_every_raw_row_is_accounted_for(spark, warehouse, odd_dir):
    reconciliation_df = queries.row_reconciliation(spark, odd_dir, warehouse.root)
    counts = dict(
        collect_sorted(reconciliation_df.groupBy("destination").sum("row_count"))
    )
    assert sum(counts.values()) == read_raw(spark, odd_dir).count()
    assert counts["staged"] == read_staged(spark, odd_dir).count()
    assert (
        counts["unaccounted"]
        == warehouse.table(reconciliation.UNACCOUNTED_TABLE).read().count()
    )


def test_arr_reconciliation_detects_stale_fact(spark):
    existing_row = subscription(1, "2024-01-01", "2024-03-15", 100)
    new_row = subscription(2, "2024-02-01", "2024-03-15", 20)
    unassigned_row = subscription(None, "2024-01-01", "2024-02-15", 3)
    stale_fact_df = monthly_fact(staged(spark, existing_row))
    assert collect_sorted(
        reconciliation.reconcile_monthly_arr(
            stale_fact_df, staged(spark, existing_row, new_row, unassigned_row)
        )
    ) == [
        ("2024-01-01", 103, 3, 100, 0),
        ("2024-02-01", 120, 0, 100, -20),
    ]


def test_masked_id_matches_all_candidates_in_same_account(spark):
    # Synthetic IDs that differ only in their last digits.
    ids = [
        (1, "a1"),
        (1, "b1"),
        (1, "b2"),
        (2, "c1"),
        (1, "x1"),
        (1, "x9"),
        (1, "xxxx"),
    ]
    rows = (
        subscription(account, None, None, 1, id=suffix.rjust(32, "0"))
        for account, suffix in ids
    )
    matches_df = duplicates.masked_id_matches(raw(spark, *rows))
    assert collect_sorted(
        matches_df.selectExpr("right(masked_id, 2)", "right(candidate_id, 2)")
    ) == [
        ("x1", "a1"),
        ("x1", "b1"),
        ("x9", None),
    ]


@pytest.mark.parametrize("random_digits", [32, 24, 8])
def test_candidate_pattern_count_stays_bounded_for_zero_padded_ids(
    spark, random_digits
):
    rng = random.Random(0)
    unmasked_ids = [f"{rng.getrandbits(4 * random_digits):032x}" for _ in range(2000)]
    masked_ids = [
        "".join(
            "x" if i in masked_positions else digit
            for i, digit in enumerate(subscription_id)
        )
        for subscription_id in unmasked_ids[:200]
        for masked_positions in [rng.sample(range(32), 3)]
    ]
    raw_df = raw(
        spark,
        *(
            subscription(1, None, None, 1, id=subscription_id)
            for subscription_id in unmasked_ids + masked_ids
        ),
    )
    assert duplicates.candidate_mask_patterns(
        *duplicates.split_ids(raw_df)
    ).count() <= 10 * len(masked_ids)
