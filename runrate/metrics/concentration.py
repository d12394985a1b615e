"""Top accounts and ARR concentration, computed without a full sort of each month's accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from runrate.functions.dates import date_month
from runrate.functions.money import MICROS_PER_DOLLAR, to_rounded_amount
from runrate.models.monthly import paying_steps
from runrate.operators.intervals import explode_periods, period_totals
from runrate.operators.order_statistics import find_cutoffs
from runrate.operators.relational import ordered_window, top_n_per_group
from runrate.schemas import ACCOUNT_KEY
from runrate.sources.scratch import materialize


def top_accounts(staged: DataFrame, accounts: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top accounts by ARR, with their ARR share and previous month's rank."""
    steps = materialize(paying_steps(staged).filter("arr > 0").drop("arr_change"))
    top_ranked = materialize(_top_accounts_by_month(steps, count))
    totals = period_totals(steps, [], total=to_rounded_amount("arr")).select(
        "period", "total"
    )
    account_names = accounts.join(top_ranked, "account_id", "left_semi")
    return (
        top_ranked.join(totals, "period")
        .join(_previous_ranks(top_ranked, steps), ["account_id", "period"], "left")
        .join(account_names, "account_id", "left")
        .select(
            date_month(),
            "place",
            "account_id",
            "account_name",
            col("arr").alias("monthly_arr"),
            try_divide("arr", "total").alias("arr_share"),
            coalesce("place_before", "rank_before").alias("previous_place"),
        )
    )


def concentration(staged: DataFrame) -> DataFrame:
    """Measure monthly ARR concentration across paying accounts.

    Reports the ARR share of the largest account and of the top 1%, the number of accounts that
    make up 80% of ARR, and the Herfindahl index.
    """
    steps = paying_steps(staged).filter("arr > 0").select("since", "until", "arr")
    account_months = explode_periods(materialize(steps))
    cutoff_conditions = {
        "top": expr("100 * rows_so_far >= group_rows"),
        "most": expr("5 * weight_so_far >= 4 * group_weight"),
    }
    cutoffs = find_cutoffs(
        account_months,
        ["period"],
        "arr",
        cutoff_conditions,
        to_rounded_amount("arr").sum_in_micros(),
    )

    # When accounts tie at a cutoff, include only as many as needed to reach the threshold.
    rows_above = col("rows_above")
    weight_above = col("weight_above")
    weight_per_row = try_divide("band_weight", "band_rows").cast("decimal(27, 0)")
    top_weight = weight_above + weight_per_row * (
        _ceil_div(col("group_rows"), lit(100)) - rows_above
    )
    rows_for_80_percent = rows_above + _ceil_div(
        col("group_weight") * 4 - weight_above * 5, weight_per_row * 5
    )
    cutoff_stats = cutoffs.groupBy("period", "group_rows", "group_weight").agg(
        F.max(when(col("goal") == "top", top_weight)).alias("top_weight"),
        F.max(when(col("goal") == "most", rows_for_80_percent)).alias("most_rows"),
    )

    arr_stats = account_months.groupBy("period").agg(
        F.max("arr").alias("largest"), F.sum(expr("arr * arr")).alias("squares")
    )
    total_micros = col("group_weight").cast("double")
    total_arr = total_micros / MICROS_PER_DOLLAR
    return cutoff_stats.join(arr_stats, "period").select(
        date_month(),
        col("group_rows").alias("paying_accounts"),
        (col("largest") / total_arr).alias("largest_share"),
        (col("top_weight") / total_micros).alias("top_percent_share"),
        col("most_rows").alias("accounts_for_80_percent"),
        (col("squares") / (total_arr * total_arr)).alias("herfindahl"),
    )


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    """Perform exact ceiling division on positive integers."""
    return call_function("div", dividend + divisor - 1, divisor)


def _top_accounts_by_month(steps: DataFrame, count: int) -> DataFrame:
    """Return each month's top accounts, with ``place_before`` if also in the prior month's top."""
    rank_order = [desc("arr"), "account_id"]
    account_window = ordered_window(ACCOUNT_KEY, "period")
    # Prune before exploding: a step ranked below ``count`` others with the same span can't make
    # the top ``count`` in any of its months.
    candidates = top_n_per_group(steps, ["since", "until"], rank_order, count)
    was_top_last_month = lag("period").over(account_window) == col("period") - 1
    return top_n_per_group(
        explode_periods(candidates), ["period"], rank_order, count
    ).select(
        "account_id",
        "period",
        "place",
        "arr",
        expr("if(period = since, previous_arr, arr) AS arr_before"),
        when(was_top_last_month, lag("place").over(account_window)).alias(
            "place_before"
        ),
    )


def _previous_ranks(top_ranked: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute the previous month's rank for the few accounts that moved up into the top N.

    The rank is the number of accounts ordered at or above the account in that month.
    """
    new_entrants = top_ranked.filter(
        "place_before IS NULL AND arr_before > 0"
    ).selectExpr("period - 1 AS period", "account_id AS climber", "arr_before")
    return (
        explode_periods(steps)
        .join(new_entrants, "period")
        .filter("arr > arr_before OR (arr = arr_before AND account_id <= climber)")
        .groupBy("climber", "period")
        .count()
        .selectExpr(
            "climber AS account_id", "period + 1 AS period", "count AS rank_before"
        )
    )
