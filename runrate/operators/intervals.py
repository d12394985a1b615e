"""Sweep-line aggregation: totals over time, computed from interval boundaries.

A *span* is a row with integer columns ``since`` and ``until``. It covers the half-open interval
``[since, until)`` of periods (months, days, ...). Instead of being exploded into every period, a
span emits a positive delta at its start and a negative delta at its end. These deltas are
summed per key and period before the shuffle, so the cost doesn't depend on span length, and no
window partition has more rows than the calendar has periods.

The running totals are *steps*: spans over which every measure of a key is constant::

    spans                      steps
    since until  arr           since until  arr  previous_arr  arr_change
        1     5  100               1     3  100             0         100
        3     9   20               3     5  120           100          20
                                   5     9   20           120        -100
                                   9  null    0            20         -20

A *measure* is an ``Exact`` amount, whose totals are returned in dollars, or an integer or boolean
column. Both cancel exactly, with no rounding error. Null is treated as zero.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lead, least, lit

from runrate.functions.money import Exact, from_parts
from runrate.operators.relational import ordered_window

Measure = Exact | Column


def spans_to_steps(
    spans_df: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Aggregate overlapping spans into one row per key and period at which a total changes.

    Each measure ``m`` produces the columns ``m``, ``previous_m`` and ``m_change``. A key's last
    step is its *closing step*: every total is zero and ``until`` is null.
    """
    counters = _counter_columns(measures)
    boundaries_df = spans_df.withColumns(counters).selectExpr(
        "*", "explode(array(1, -1)) AS sign"
    )
    # An empty span emits both deltas in the same period, so they cancel out.
    period = expr("if(sign > 0, since, greatest(since, until)) AS since")
    deltas_df = boundaries_df.groupBy(*keys, period).agg(
        *(expr(f"sum(sign * {counter}) AS {counter}") for counter in counters)
    )
    change_conditions = (
        _measure_from_counters(m, _counter_names(name, m)) != 0
        for name, m in measures.items()
    )
    return _running_totals(
        deltas_df.filter(reduce(or_, change_conditions)), keys, measures
    )


def events_to_steps(
    events_df: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Like ``spans_to_steps``, but for events whose measures apply from ``since`` with no end."""
    counters = _counter_columns(measures)
    deltas_df = events_df.groupBy(*keys, "since").agg(
        *(F.sum(value).alias(counter) for counter, value in counters.items())
    )
    return _running_totals(deltas_df, keys, measures)


def explode_periods(spans_df: DataFrame) -> DataFrame:
    """Explode each span into one row per ``period`` that it covers."""
    non_empty_df = spans_df.filter("since < until")
    return non_empty_df.selectExpr("*", "explode(sequence(since, until - 1)) AS period")


def period_totals(
    spans_df: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Return each key's totals per ``period`` from its first to its last, zero-filling gaps."""
    return explode_periods(spans_to_steps(spans_df, keys, **measures))


def roll_forward(
    events_df: DataFrame,
    flows: Mapping[str, Measure],
    balances: Mapping[str, Measure],
    keep_last: bool = False,
) -> DataFrame:
    """Aggregate events by ``since`` into one row per ``period``, with no gaps.

    Flows are per-period sums; balances are cumulative sums. The last event period is excluded
    unless ``keep_last`` is set, because for step input it contains only closing steps.
    """
    steps_df = events_to_steps(events_df, [], **flows, **balances)
    if keep_last:
        steps_df = extend_closing_steps(steps_df)
    return explode_periods(steps_df).selectExpr(
        "period",
        *(f"if(period = since, {flow}_change, 0) AS {flow}" for flow in flows),
        *balances,
    )


def extend_closing_steps(steps_df: DataFrame) -> DataFrame:
    """Extend each closing step to cover one period instead of none."""
    return steps_df.withColumn("until", expr("coalesce(until, since + 1)"))


def clip_spans(spans_df: DataFrame, upper_bound: Column) -> DataFrame:
    """Truncate spans to exclude the period ``upper_bound`` and all later periods."""
    return spans_df.withColumn("until", least("until", upper_bound))


def align_to_prior_period(steps_df: DataFrame, *measures: str) -> DataFrame:
    """Split steps so that ``previous_m`` always holds the prior period's value of ``m``.

    Each step is split into its first period, which has the change, and the unchanged remainder.
    """
    split_df = steps_df.selectExpr("*", "explode(array(true, false)) AS is_head")
    return split_df.withColumns(
        {
            "since": expr("if(is_head, since, since + 1)"),
            "until": expr("if(is_head, since + 1, until)"),
            **{
                f"previous_{m}": expr(f"if(is_head, previous_{m}, {m})")
                for m in measures
            },
        }
    ).filter("since < until")


def _counter_names(name: str, measure: Measure) -> list[str]:
    num_counters = len(measure.parts) if isinstance(measure, Exact) else 1
    return [f"_{name}_{index}" for index in range(num_counters)]


def _counter_columns(measures: Mapping[str, Measure]) -> dict[str, Column]:
    """Return the integer counter columns used to sum the measures, keyed by counter name."""
    zero, counters = lit(0), {}
    for name, measure in measures.items():
        values = (
            measure.parts if isinstance(measure, Exact) else [measure.cast("bigint")]
        )
        for counter, value in zip(_counter_names(name, measure), values):
            counters[counter] = coalesce(value, zero)
    return counters


def _measure_from_counters(measure: Measure, counter_exprs: Sequence[str]) -> Column:
    """Reconstruct a measure in its original unit from one SQL expression per counter."""
    values = [expr(counter_expr) for counter_expr in counter_exprs]
    return from_parts(values) if isinstance(measure, Exact) else values[0]


def _running_totals(
    deltas_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Build steps from counter deltas that are already aggregated per key and ``since``."""
    key_window = ordered_window(keys, "since")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {"until": lead("since").over(key_window)}
    output_columns = {}
    for name, measure in measures.items():
        counters = _counter_names(name, measure)
        window_columns |= {
            f"{counter}_total": F.sum(counter).over(running_window)
            for counter in counters
        }
        output_columns |= {
            name: _measure_from_counters(
                measure, [f"{counter}_total" for counter in counters]
            ),
            f"previous_{name}": _measure_from_counters(
                measure, [f"{c}_total - {c}" for c in counters]
            ),
            f"{name}_change": _measure_from_counters(measure, counters),
        }
    return (
        deltas_df.withColumns(window_columns)
        .withColumns(output_columns)
        .select(*keys, "since", "until", *output_columns)
    )
