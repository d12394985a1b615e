"""Approximate metrics computed from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from runrate.functions.dates import date_month
from runrate.models.calendar import with_active_month_spans
from runrate.models.monthly import paying_steps
from runrate.models.staging import filter_paid
from runrate.operators.intervals import explode_periods

SKETCH_TABLE = "paying_account_sketches"

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14


def monthly_account_sketches(staged_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of paying accounts per month and product line.

    Subscriptions with the same active months are pre-aggregated into one sketch, so only the
    sketches are exploded by month.
    """
    span_sketches_df = (
        filter_paid(with_active_month_spans(staged_df))
        .groupBy("since", "until", "product_line")
        .agg(hll_sketch_agg("account_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        explode_periods(span_sketches_df)
        .groupBy(date_month(), "product_line")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def paying_accounts_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct paying accounts by month, quarter and year from the monthly sketches."""
    merged_sketch = hll_union_agg("sketch")
    # A sketch's estimate can depend on insertion order. A union with itself removes that
    # dependence, so equal sets always give equal estimates.
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return (
        sketches_df.withColumn("grain", explode(lit(["month", "quarter", "year"])))
        .groupBy(
            "grain", expr("trunc(date_month, grain) AS period_start"), "product_line"
        )
        .agg(estimate.alias("accounts"))
    )


def arr_quantiles(
    staged_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly quantiles of ARR per paying account, with rank error <= 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "arr", [percentile / 100 for percentile in percentiles], accuracy
    )
    monthly_df = (
        explode_periods(paying_steps(staged_df).filter("arr > 0"))
        .groupBy("period")
        .agg(count("*").alias("paying_accounts"), quantiles.alias("quantiles"))
    )
    arr_by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return monthly_df.select(
        "*", explode(arr_by_percentile).alias("pct", "account_arr")
    ).select(date_month(), "pct", "paying_accounts", "account_arr")
