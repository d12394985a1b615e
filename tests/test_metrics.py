"""Tests for metric definitions and boundary conditions, using hand-calculated results."""

from datetime import timedelta

import pytest

from runrate.metrics import (
    accounts,
    concentration,
    movements,
    portfolio,
    renewals,
    retention,
)
from tests.builders import (
    day,
    collect_sorted,
    staged,
    subscription,
    table,
    collect_values,
)


@pytest.fixture
def book(spark):
    """Return a function that stages rows, padding the calendar through the end of 2025."""
    unassigned = subscription(None, "2025-12-01", "2026-01-15", 0)
    return lambda *rows: staged(spark, unassigned, *rows)


def test_arr_bridge_classifies_each_movement_once_and_reconciles(book):
    amounts_by_month = {
        "new": (None, 1),
        "reactivation": (0, 2),
        "upgrade": (10, 14),
        "downgrade": (10, 2),
        "churn": (16, 0),
        "lapsed": (32, None),
    }
    months = (("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29"))
    rows = (
        subscription(account, *month, arr)
        for account, amounts in enumerate(amounts_by_month.values())
        for month, arr in zip(months, amounts)
    )
    assert collect_sorted(movements.arr_bridge(book(*rows))) == [
        ("2024-01-01", 0, 68, 0, 0, 0, 0, 0, 68),
        ("2024-02-01", 68, 1, 2, 4, -8, -16, -32, 19),
    ]


def test_two_month_gap_is_late_renewal_and_three_month_gap_is_won_back(book):
    staged_df = book(
        *(
            subscription(account, "2025-01-01", "2025-01-31", 10)
            for account in (1, 2, 3)
        ),
        subscription(1, "2025-04-01", "2025-12-31", 11),
        subscription(2, "2025-05-01", "2025-12-31", 12),
    )
    assert collect_sorted(
        movements.churn_with_grace(staged_df), "account_id", "return_arr", "verdict"
    ) == [
        (1, 11, "late_renewal"),
        (2, 12, "won_back"),
        (3, None, "lost"),
    ]


def test_product_swap_is_reported_when_total_arr_is_unchanged(book):
    staged_df = book(
        subscription(1, "2025-01-01", "2025-01-31", 10),
        subscription(1, "2025-02-01", "2025-02-28", 10, product_line="Web"),
    )
    assert collect_sorted(movements.cross_sell_movements(staged_df)) == [
        ("2025-02-01", "Desktop", "dropped", 1, -10),
        ("2025-02-01", "Web", "cross_sell", 1, 10),
    ]


def test_seats_are_valued_at_previous_month_price(book):
    staged_df = book(
        subscription(1, "2025-01-01", "2025-01-31", 200, quantity=2),
        subscription(1, "2025-02-01", "2025-02-28", 330, quantity=3),
    )
    assert collect_sorted(movements.seat_price_decomposition(staged_df)) == [
        ("2025-02-01", "Desktop", 1, 2, 3, 200, 300, 330)
    ]


def test_gross_retention_excludes_expansion(book):
    staged_df = book(
        subscription(1, "2024-01-01", "2024-01-31", 100),
        subscription(2, "2024-01-01", "2024-01-31", 100),
        subscription(1, "2025-01-01", "2025-01-31", 250),
    )
    assert collect_sorted(retention.revenue_retention(staged_df)) == [
        ("2025-01-01", 2, 200, 1.25, 0.5, 0.5)
    ]


def test_survival_curve_right_censors_active_customers(spark, book):
    staged_df = book(
        subscription(1, "2025-01-01", "2025-01-31", 1),
        subscription(2, "2025-11-01", "2025-12-31", 1),
        subscription(3, "2025-01-01", "2025-03-31", 1),
        subscription(4, "2025-01-01", "2025-12-31", 1),
    )
    curve_df = retention.survival_curve(
        staged_df, table(spark, "accounts", []), day("2025-12-31")
    )
    assert collect_sorted(curve_df, "duration_months", "at_risk", "survival") == [
        (1, 4, 3 / 4),
        (3, 2, 3 / 8),
        (11, 1, 3 / 8),
    ]


def test_renewal_window_spans_30_days_before_to_60_days_after_expiry(book):
    rows = []
    for offset_days in (-31, -30, 60, 61):
        start = day("2024-06-30") + timedelta(offset_days)
        rows.append(subscription(offset_days, "2024-01-01", "2024-06-30", 10))
        rows.append(subscription(offset_days, start.isoformat(), "2025-06-30", 15))

    june_df = renewals.renewal_rates(book(*rows)).filter("end_month = '2024-06-01'")
    assert collect_sorted(june_df, "expiries", "renewed") == [(4, 2)]
    at_risk_df = renewals.renewals_at_risk(book(*rows), day("2024-05-01"))
    assert collect_values(at_risk_df, "account_id") == [-31, 61]
    renewed_df = renewals.renewal_chains(book(*rows)).filter("renewals = 1")
    assert collect_sorted(renewed_df, "account_id", "arr_ratio") == [
        (-30, 1.5),
        (60, 1.5),
    ]


def test_renewal_chains_have_no_depth_limit(book):
    dates = [(day("2020-01-01") + timedelta(n)).isoformat() for n in range(1500)]
    chains_df = renewals.renewal_chains(
        book(*(subscription(1, date, date, 1) for date in dates))
    )
    assert collect_sorted(chains_df, "renewals", "origin_start") == [
        (n, dates[0]) for n in range(1500)
    ]


def test_equal_accounts_reach_exactly_eighty_percent(book):
    staged_df = book(
        *(subscription(n, "2025-01-01", "2025-01-31", 0.7) for n in range(150))
    )
    (month,) = concentration.concentration(staged_df).collect()
    assert month.accounts_for_80_percent == 120
    assert month.top_percent_share == pytest.approx(2 / 150)
    assert month.herfindahl == pytest.approx(1 / 150)


def test_top_accounts_reports_previous_rank_outside_top_n(spark, book):
    staged_df = book(
        *(subscription(n, "2025-01-01", "2025-02-28", 10) for n in range(1, 31)),
        subscription(25, "2025-02-01", "2025-02-28", 100),
    )
    top_df = concentration.top_accounts(
        staged_df, table(spark, "accounts", []), count=1
    )
    assert collect_sorted(top_df, "account_id", "previous_place") == [
        (1, None),
        (25, 25),
    ]


def test_adjacent_terms_share_coverage_period_without_overlapping(book):
    staged_df = book(
        subscription(1, "2025-01-01", "2025-01-10", 1, quantity=3),
        subscription(1, "2025-01-11", "2025-01-20", 1, quantity=2),
        subscription(1, "2025-01-22", "2025-01-23", 1, quantity=3),
    )
    assert collect_sorted(accounts.merge_coverage_periods(staged_df)) == [
        (1, "2025-01-01", "2025-01-20", 2, None),
        (1, "2025-01-22", "2025-01-23", 1, 1),
    ]
    assert collect_sorted(accounts.peak_seats(staged_df)) == [
        (1, "Desktop", 3, "2025-01-01", 12)
    ]


def test_revenue_is_recognized_daily_including_leap_day(book):
    revenue_df = accounts.earned_revenue(
        book(subscription(1, "2024-01-31", "2024-03-02", 365))
    )
    assert collect_sorted(revenue_df) == [
        (1, "2024-01-01", 1, 1),
        (1, "2024-02-01", 29, 30),
        (1, "2024-03-01", 2, 32),
    ]


def test_deal_counts_as_backlog_from_close_date_until_start_date(book):
    signed_early = subscription(
        1, "2025-03-31", "2025-12-31", 10, deal_close_date=day("2025-01")
    )
    assert collect_sorted(
        portfolio.bookings_and_backlog(book(signed_early, signed_early))
    ) == [
        ("2025-01-01", 1, 20, 0, 20),
        ("2025-02-01", 0, 0, 0, 20),
        ("2025-03-01", 0, 0, 0, 0),
    ]


def test_large_account_leaves_no_floating_point_residue(book):
    staged_df = book(
        subscription(1, "2025-01-01", "2025-02-28", 7e14 / 3),
        subscription(1, "2025-02-01", "2025-02-28", 0.01),
        subscription(2, "2025-04-01", "2025-04-30", 0.001),
    )
    assert collect_sorted(portfolio.growth_trend(staged_df), "date_month", "total_arr")[
        2:
    ] == [
        ("2025-03-01", 0),
        ("2025-04-01", 0.001),
    ]
