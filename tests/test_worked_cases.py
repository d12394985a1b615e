"""End-to-end job tests on small inputs with hand-computed results. Each covers an edge case."""

import math
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import unix_seconds

from runrate.catalog import JOBS
from tests.builders import BASE_TIME, change, day, extract, collect_sorted, write_tables
from tests.builders import subscription as row
from tests.side_by_side import run_selected_cases

DATES = "assert_valid_subscription_dates"
AMOUNT = "assert_no_negative_arr"
JAN, FEB, MAR, APR, MAY = (f"2025-0{month}-01" for month in range(1, 6))
JULY = "2025-07-31"
AUGUST = "2025-08-31"
SEPTEMBER = "2025-09-30"

CASES = {}


def register_case(name, expected, columns=(), **tables):
    CASES[name] = expected, columns, tables


def months(account, first_month, last_month, arr, **overrides):
    """Build a subscription row active from first_month through last_month of 2025."""
    end_date = day(f"2025-{last_month + 1:02d}") - timedelta(days=1)
    return row(
        account, f"2025-{first_month:02d}", end_date.isoformat(), arr, **overrides
    )


def make_calendar_end_row(month):
    """Build a one-day, zero-ARR row with a null account so the calendar ends before `month`."""
    return row(None, month, month, 0)


register_case(
    "model_check_run",
    raw_subscriptions=[
        months(1, 1, 2, 5, id="twice"),
        months(1, 2, 2, 5, id="twice", product_line=None),
        months(None, 1, 1, 5, id=None),
        months(None, 1, 2, 5, id=None),
        months(1, 4, 5, 0),
    ],
    expected=[
        ("account_months", "not_null", 4, 0, "pass"),
        ("account_months", "unique", 4, 0, "pass"),
        ("fact", "accepted_values", 4, 0, "pass"),
        ("fact", "non_negative", 4, 0, "pass"),
        ("fact", "not_null", 4, 0, "pass"),
        ("fact", "unique", 4, 0, "pass"),
        ("spine", "not_null", 4, 0, "pass"),
        ("spine", "unique", 4, 0, "pass"),
        ("subscription_months", "not_null", 7, 3 + 3 + 1, "error"),
        ("subscription_months", "unique", 7, 2, "error"),
    ],
)
register_case(
    "not_null_failures",
    raw_subscriptions=[
        months(None, 1, 1, 0.0009, id="two nulls", status=None),
        months(1, 1, 1, 1, id="", product_line=" ", deal_close_date=None),
        months(None, 1, 1, -1, id="not staged"),
    ],
    columns=("column_name", "subscription_id", "arr_usd"),
    expected=[("account_id", "two nulls", 0), ("status", "two nulls", 0)],
)
register_case(
    "accepted_values_failures",
    raw_subscriptions=[
        *(
            months(1, 1, 1, 1, product_line=line)
            for line in ("Web", "web", "web", "Web ", "", None)
        ),
        months(1, 1, 1, 0, status="Active"),
        months(1, 1, 1, -1, status="not staged"),
    ],
    expected=[
        ("product_line", "", 1),
        ("product_line", "Web ", 1),
        ("product_line", "web", 2),
        ("status", "Active", 1),
    ],
)
register_case(
    "duplicate_subscription_months",
    raw_subscriptions=[
        *(
            months(account, account, 3, 10 * account, id="overlap")
            for account in (1, 2)
        ),
        row(1, JAN, "2025-02-27", 1, id="a day short"),
        months(1, 2, 2, 1, id="a day short"),
        *(months(3, 1, 1, arr, id=None) for arr in (4, 1e-9)),
    ],
    expected=[(None, JAN, 2, 4), ("overlap", FEB, 2, 30)],
)
register_case(
    "quarterly_arr_movements",
    raw_subscriptions=[
        *(months(1, first, last, 10) for first, last in ((1, 3), (5, 9))),
        *(months(2, first, last, arr) for first, last, arr in ((3, 5, 5), (9, 9, 7))),
        *(
            months(3, first, last, arr)
            for first, last, arr in ((1, 3, 0), (4, 6, 4), (7, 9, 3))
        ),
        make_calendar_end_row("2025-12"),
    ],
    expected=[
        (JAN, "new", 2, 15, 15),
        (APR, "churn", 1, -5, 0),
        (APR, "new", 1, 4, 4),
        (APR, "no_change", 1, 0, 10),
        ("2025-07-01", "downgrade", 1, -1, 3),
        ("2025-07-01", "no_change", 1, 0, 10),
        ("2025-07-01", "reactivation", 1, 7, 7),
    ],
)
register_case(
    "arr_band_migration",
    raw_subscriptions=[
        row(1, "2023-01-01", "2023-12-31", 999.5),
        row(1, "2024-01-01", "2025-12-31", 1000),
        row(2, "2023-12-31", "2024-12-30", 100_000),
    ],
    expected=[
        (2023, 0, 1, 1, 0, 999.5),
        (2023, 0, 4, 1, 0, 100_000),
        (2024, 1, 2, 1, 999.5, 1000),
        (2024, 4, 0, 1, 100_000, 0),
    ],
)
register_case(
    "category_transitions",
    raw_subscriptions=[
        *(months(1, first, 6, 1) for first in (1, 2)),
        *(months(2, first, 6, 1) for first in (1, 5)),
        *(months(3, month, month, 1) for month in (1, 4)),
        make_calendar_end_row("2025-12"),
    ],
    expected=[
        ("churn", "reactivation", 1, 1, 2),
        ("new", "churn", 1, 1 / 3, 1),
        ("new", "upgrade", 2, 2 / 3, 2.5),
    ],
)
register_case(
    "top_arr_movers",
    raw_subscriptions=[
        *(months(account, 1, 3, 5) for account in range(1, 11)),
        months(11, 1, 1, 6),
    ],
    expected=[
        (JAN, "gain", 1, 11, 6, 6),
        *((JAN, "gain", account + 1, account, 5, 5) for account in range(1, 10)),
        (FEB, "loss", 1, 11, 0, -6),
    ],
)
register_case(
    "customer_churn_rates",
    raw_subscriptions=[
        *(months(1, month, month, 1) for month in (1, 3)),
        months(2, 1, 2, 0),
        months(2, 3, 4, 1),
        make_calendar_end_row("2025-12"),
    ],
    expected=[
        (JAN, 0, 1, 0, 0, 1, None),
        (FEB, 1, 0, 0, 1, 0, 1),
        (MAR, 0, 1, 1, 0, 2, None),
        (APR, 2, 0, 0, 1, 1, 0.5),
    ],
)
register_case(
    "cohort_retention",
    raw_subscriptions=[
        *(months(account, 1, 1, 5) for account in (1, 2)),
        months(1, 3, 3, 15),
        months(3, 1, 5, 0),
    ],
    expected=[
        (JAN, 0, 2, 2, 10, 1),
        (JAN, 1, 2, 0, 0, 0),
        (JAN, 2, 2, 1, 15, 1.5),
        (JAN, 3, 2, 0, 0, 0),
    ],
)
register_case(
    "free_to_paid_conversion",
    raw_subscriptions=[
        *(row(account, JAN, "2025-01-14", 1e-9) for account in range(1, 6)),
        *(
            row(n, start, MAY, 1)
            for n, start in ((1, APR), (2, "2025-04-02"), (3, JAN))
        ),
    ],
    expected=[(JAN, 4, 2, 1, 0.5, 90.5)],
)
register_case(
    "arr_by_segment_rollup",
    raw_subscriptions=[
        months(n, 1, 2, arr) for n, arr in ((1, 1), (1, 2), (2, 4), (3, 0))
    ],
    accounts=[{"account_id": 1, "segment": "small"}],
    expected=[
        *(
            (JAN, level, line, segment, None, arr, 1)
            for level, line in ((0, "Desktop"), (1, "Desktop"), (4, None), (5, None))
            for segment, arr in ((None, 4), ("small", 3))
        ),
        *((JAN, level, "Desktop", None, None, 7, 2) for level in (2, 3)),
        *((JAN, level, None, None, None, 7, 2) for level in (6, 7)),
    ],
)
register_case(
    "product_mix",
    raw_subscriptions=[
        *(months(1, 1, 2, 1, product_line=line) for line in ("Web", "Desktop", "Web")),
        *(
            months(n, 1, 1, 2, product_line=line)
            for n, line in ((2, "web"), (3, None), (4, ""))
        ),
        months(2, 1, 1, 0, product_line="Verify"),
    ],
    expected=[(JAN, "Desktop+Web", 1, 3, 0.25), (JAN, "other", 3, 6, 0.75)],
)
register_case(
    "daily_arr",
    raw_subscriptions=[
        row(1, JAN, "2025-01-02", 0.1),
        row(1, "2025-01-02", "2025-01-02", 0.2),
        row(2, "2025-01-04", "2025-01-04", 0),
        make_calendar_end_row("2025-12"),
    ],
    expected=[
        (JAN, 0.1, 1, 1, 0.1),
        ("2025-01-02", 0.3, 2, 1, 0.2),
        ("2025-01-03", 0, 0, 0, -0.3),
        ("2025-01-04", 0, 1, 0, 0),
    ],
)
register_case(
    "account_lifetime_summary",
    raw_subscriptions=[
        months(1, 1, 7, 0),
        *(months(1, month, month, arr) for month, arr in ((2, 12), (3, 24), (5, 24))),
        months(2, 2, 3, 0),
    ],
    expected=[
        (1, JAN, "2025-06-01", FEB, 3, 2, 24, MAR, 5),
        (2, FEB, MAR, None, 0, 0, 0, FEB, 0),
    ],
)
register_case(
    "account_family_arr",
    accounts=[
        {"account_id": account, "parent_account_id": parent}
        for account, parent in {
            1: None,
            2: 1,
            3: 2,
            4: 4,
            5: 99,
            6: 7,
            7: 6,
            8: 7,
        }.items()
    ],
    raw_subscriptions=[
        *(row(account, JAN, "2025-12-31", account) for account in (1, 3, 8, 99)),
        row(2, JAN, "2025-12-30", 2),
    ],
    expected=[
        (1, 1, 0, 1, 4),
        (2, 1, 1, 0, 3),
        (3, 1, 2, 3, 3),
        (4, 4, 0, 0, 0),
        (5, 5, 0, 0, 0),
        (6, None, None, 0, None),
        (7, None, None, 0, None),
        (8, None, None, 8, None),
    ],
)
register_case(
    "quarantine_arr_impact",
    raw_subscriptions=[
        *[row(1, "2025-02-28", "2025-01-31", 5)] * 2,
        row(2, "2025-02-27", JAN, 0.001),
        row(3, MAR, JAN, 0.0009),
        months(1, 2, 2, 1),
        months(2, 1, 1, 0),
    ],
    expected=[(JAN, 3, 10.001, 2, 2), (FEB, 2, 10, 1, 0)],
)
register_case(
    "quarantine_aging",
    subscription_extracts=[
        *extract(
            JULY, *(row(1, FEB, JAN, -1, id=sub_id) for sub_id in ("a", "a", None))
        ),
        *extract(AUGUST, row(1, JAN, FEB, 1, id="a"), row(1, JAN, FEB, -1, id="b")),
        *extract(SEPTEMBER, row(1, FEB, JAN, math.nan, id="a")),
    ],
    expected=[
        ("a", AMOUNT, JULY, JULY, 1, "repaired", None),
        ("a", DATES, JULY, SEPTEMBER, 2, "open", 61),
        ("b", AMOUNT, AUGUST, AUGUST, 1, "gone", None),
    ],
)
register_case(
    "raw_column_profile",
    raw_subscriptions=[
        row(account, JAN, None, arr, id=sub_id, status=None)
        for account, arr, sub_id in zip(
            (1, 1, 1, None),
            (0.0, -0.0, math.nan, math.nan),
            ("a", "A", "", "\U0001f600\U0001f600"),
        )
    ],
    expected=[
        ("account_id", 4, 1, 1, 3, None),
        ("subscription_arr_usd", 4, 0, 2, 2, None),
        ("subscription_deal_close_date", 4, 0, 1, 4, None),
        ("subscription_end_date", 4, 4, 0, 0, None),
        ("subscription_id", 4, 0, 4, 1, 2),
        ("subscription_product_line", 4, 0, 1, 4, 7),
        ("subscription_quantity", 4, 0, 1, 4, None),
        ("subscription_start_date", 4, 0, 1, 4, None),
        ("subscription_status", 4, 4, 0, 0, None),
    ],
)
register_case(
    "seat_price_outliers",
    raw_subscriptions=[
        *(
            row(1, JAN, FEB, 2 * n, id=str(n), quantity=2)
            for n in (9, 10, 90, 110, 1000, 1001)
        ),
        row(1, "2024-12-31", FEB, 1),
        row(1, JAN, FEB, 1, quantity=0),
    ],
    expected=[
        (1, "1001", "Desktop", 2025, 1001, 100, "high"),
        (1, "9", "Desktop", 2025, 9, 100, "low"),
    ],
)
register_case(
    "uncounted_subscriptions",
    raw_subscriptions=[
        row(None, JAN, "2025-01-30", 1, id="both"),
        row(1, JAN, "2025-01-30", 1, id="short"),
        row(1, JAN, "2025-01-30", 0, id="free"),
        row(1, "2025-01-31", "2025-01-31", 1, id="counted"),
        months(1, 3, 3, 1, id="last"),
    ],
    columns=("subscription_id", "reason"),
    expected=[
        ("both", "no_account"),
        ("last", "last_month_only"),
        ("short", "no_month_end"),
    ],
)
register_case(
    "unknown_accounts",
    raw_subscriptions=[
        *(row(account, FEB, FEB, 0) for account in (None, 1, 2, 2)),
        row(2, JAN, MAY, -1),
        row(3, FEB, JAN, 1),
    ],
    accounts=[{"account_id": 1, "parent_account_id": 2}],
    expected=[(2, 3, 2, FEB, FEB), (3, 1, 0, None, None)],
)
register_case(
    "status_date_conflicts",
    subscription_extracts=extract(
        JULY,
        *(
            row(1, JAN, end, 1e-9, id=status, status=status)
            for status in ("active", "expired", "Active", None)
            for end in ("2025-07-30", JULY)
        ),
    ),
    expected=[
        (JULY, 1, "active", "2025-07-30", 0, "active_but_ended", 1),
        (JULY, 1, "expired", JULY, 0, "expired_but_running", 0),
    ],
)
register_case(
    "extract_diff",
    subscription_extracts=[
        *extract(JULY, months(1, 1, 1, 1, id="a"), months(1, 1, 1, math.nan, id="b")),
        *extract(
            AUGUST,
            months(None, 1, 1, 2, id="a"),
            *[months(1, 1, 1, math.nan, id="b")] * 2,
        ),
        *extract(JULY, months(1, 1, 1, 3, id="c")),
        *extract(
            AUGUST,
            *(months(1, 1, 1, arr, id=sub_id) for sub_id, arr in zip("ccd", (3, 4, 5))),
        ),
    ],
    expected=[
        (AUGUST, "a", "changed", "account_id,subscription_arr_usd", 1, 2),
        (AUGUST, "c", "removed", None, 3, None),
        (AUGUST, "d", "added", None, None, 5),
    ],
)
register_case(
    "arr_restatements",
    subscription_extracts=[
        *extract(JULY, months(1, 7, 9, 10), months(2, 1, 9, 0.3), months(3, 1, 1, 4)),
        *extract(
            AUGUST, months(1, 7, 9, 12), months(2, 1, 9, 0.1), months(2, 1, 9, 0.2)
        ),
    ],
    expected=[(AUGUST, 1, "2025-07-01", 10, 12), (AUGUST, 3, JAN, 4, 0)],
)
register_case(
    "arr_point_in_time",
    raw_subscriptions=[
        row(1, JAN, "2026-12-31", 10, id="a"),
        row(None, JAN, "2026-01-02", 1),
    ],
    subscription_changes=[
        change(2, "update", 23, row(1, JAN, "2026-12-31", 20, id="a"), delay_hours=1),
        change(1, "delete", 48, {"subscription_id": "a"}),
    ],
    expected=[("2026-01-01", 11, 21), ("2026-01-02", 21, 21), ("2026-01-03", 0, 0)],
)
register_case(
    "stream_quality_windows",
    subscription_changes=[
        *(
            change(change_id, "delete", 0, row(1, FEB, JAN, 1), 24)
            for change_id in range(19)
        ),
        *[change(19, "insert", 0, row(1, FEB, JAN, -1), 24.01)] * 2,
        change(20, "update", 6, row(1, JAN, FEB, -1)),
    ],
    expected=[
        (-18, 20, 1, 1, False),
        *((hours, 21, 2, 1, True) for hours in (-12, -6, 0)),
        (6, 1, 1, 0, True),
    ],
)
register_case(
    "stream_portfolio_arr",
    raw_subscriptions=[
        *(months(1, 1, 3, 9, id=sub_id) for sub_id in "aab"),
        months(None, 1, 2, 0),
    ],
    subscription_changes=[
        change(2, "update", 1, months(1, 2, 2, 5, id="a")),
        change(1, "update", 1, months(1, 1, 3, 7, id="a"), delay_hours=99),
        change(3, "delete", 0, {"subscription_id": "b"}),
    ],
    expected=[(JAN, "Desktop", 1, 0), (FEB, "Desktop", 2, 5)],
)
register_case(
    "stream_validate_route",
    subscription_changes=[
        *[change(1, "insert", 0, row(1, JAN, JAN, 0.0009))] * 2,
        change(2, "update", 0, row(1, FEB, JAN, -1)),
        change(3, "update", 0, row(1, None, JAN, 1e-9)),
        change(4, "delete", 0, {"subscription_id": "a"}),
    ],
    columns=("change_id", "route", "arr_usd"),
    expected=[
        (1, "clean", 0),
        (2, AMOUNT, -1),
        (2, DATES, -1),
        (3, "unaccounted", 1e-9),
    ],
)


def check_case(spark, name, folder):
    expected, columns, tables = CASES[name]
    result_df = JOBS[name](spark, write_tables(folder, **tables))
    hour_offset_columns = {
        column: (unix_seconds(column) - BASE_TIME.timestamp()) / 3600
        for column, data_type in result_df.dtypes
        if data_type == "timestamp"
    }
    actual = collect_sorted(result_df.withColumns(hour_offset_columns), *columns)
    assert actual == sorted(
        expected, key=lambda record: [(v is not None, v) for v in record]
    )


@pytest.fixture(scope="module")
def case_checks(spark, request, tmp_path_factory):
    def make_check(name):
        return partial(
            check_case, spark.newSession(), name, tmp_path_factory.mktemp(name)
        )

    return run_selected_cases(
        request, test_a_job_gives_the_result_worked_out_by_hand, make_check
    )


@pytest.mark.parametrize("name", CASES)
def test_a_job_gives_the_result_worked_out_by_hand(case_checks, request, name):
    case_checks[request.node.nodeid].result()
