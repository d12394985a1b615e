"""Rebuild after quarantined rows have been fixed, and report the impact on the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from runrate.functions.dates import date_month
from runrate.functions.money import to_rounded_amount
from runrate.models.calendar import calendar_horizon, with_active_month_spans
from runrate.operators.intervals import explode_periods, spans_to_steps
from runrate.operators.relational import union_all
from runrate.plans.full_build import build
from runrate.quality.quarantine import fetch_rule_violations
from runrate.quality.remediation import FIXES_TABLE, remediate, staged_parts_after_fixes
from runrate.schemas import ACCOUNT_KEY
from runrate.sources.warehouse import Warehouse


def rebuild_with_fixes(
    warehouse: Warehouse, raw: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Build, remediate and rebuild; return the account months that the fixes changed.

    The first build is skipped if the warehouse already has fixes, so a rerun never restores the
    uncorrected tables.
    """
    violations = fetch_rule_violations(raw)
    horizon = None
    if not warehouse.table(FIXES_TABLE).exists():
        months = build(warehouse, raw, broken=violations).months
        horizon = lit(months.stop) if months else None
    outcomes = remediate(warehouse, raw, fixes, broken=violations, restage=True)
    build(warehouse, raw, broken=violations, outcomes=outcomes)
    return corrected_months(*staged_parts_after_fixes(outcomes, raw), horizon)


def corrected_months(
    baseline: DataFrame, released: DataFrame, horizon: Column | None = None
) -> DataFrame:
    """Return the account months whose ARR changes when ``released`` rows are added to ``baseline``.

    ARR before and after is computed in a single running-total pass, and only steps that can differ
    are exploded into months. Released rows may extend the calendar; from the original ``horizon``
    onward (by default that of ``baseline``), every account's ARR before the fixes is zero.
    """
    horizon = calendar_horizon(baseline) if horizon is None else horizon
    is_before = col("is_before")
    arr = col("arr_usd")
    combined = union_all(
        staged.withColumn("is_before", lit(is_baseline))
        for staged, is_baseline in ((baseline, True), (released, False))
    )
    spans = with_active_month_spans(
        combined, greatest(horizon, calendar_horizon(released))
    )
    steps = spans_to_steps(
        spans.filter("account_id IS NOT NULL"),
        ACCOUNT_KEY,
        arr_before=to_rounded_amount(when(is_before, arr)),
        arr_after=to_rounded_amount(arr),
        live_before=is_before,
    )
    step_start = col("since")
    window = Window.partitionBy(*ACCOUNT_KEY)
    active_start = when((col("live_before") > 0) & (step_start < horizon), step_start)
    was_in_series = step_start.between(
        F.min(active_start).over(window), F.max(active_start).over(window)
    )
    arr_changed = expr("arr_before != arr_after")
    flagged_steps = steps.withColumn("was_in_series", was_in_series)

    was_in_calendar = col("period") < horizon
    months = explode_periods(
        flagged_steps.filter(arr_changed | (col("until") > horizon))
    ).withColumn("arr_before", when(was_in_calendar, col("arr_before")).otherwise(0))
    in_series_effect = when(col("arr_before") == 0, "zero_lifted").otherwise("raised")
    effect = when(was_in_calendar & col("was_in_series"), in_series_effect).otherwise(
        "month_added"
    )
    return months.filter(arr_changed).select(
        "account_id", date_month(), "arr_before", "arr_after", effect.alias("effect")
    )
