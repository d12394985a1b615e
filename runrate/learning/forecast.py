"""Month-end ARR forecast per product line, computed as booked ARR plus expected pickup."""

from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    percentile,
    regr_slope,
    try_divide,
    when,
)

from runrate.functions.dates import date_month, month_number, date_to_month_number
from runrate.functions.money import to_precise_amount
from runrate.learning.cleaning import TYPO_FACTOR, with_plausible_arr
from runrate.models.calendar import with_month_spans
from runrate.models.staging import filter_paid
from runrate.operators.intervals import clip_spans, explode_periods, period_totals
from runrate.operators.relational import ordered_window
from runrate.schemas import PRODUCT_LINES
from runrate.sources.scratch import materialize
from runrate.sources.tables import literal_table

_SERIES_KEYS = ("product_line", "ahead")


@dataclass(frozen=True)
class ForecastOptions:
    """Settings for fitting and backtesting the forecast.

    Attributes:
        trend_months: Number of recent monthly pickups used to fit the linear trend.
        backtest_months: Lookback period for measuring past forecast errors.
        coverage: Fraction of backtest errors that the prediction interval covers.
        untested_error: Fallback relative error when there is no earlier forecast to evaluate.
        typo_factor: Multiple of the typical price above which ARR is replaced for trend fitting.
    """

    trend_months: int = 24
    backtest_months: int = 36
    coverage: float = 0.8
    untested_error: float = 0.5
    typo_factor: float = TYPO_FACTOR


def forecast_arr(
    staged: DataFrame,
    as_of: date,
    horizon_months: int = 12,
    options: ForecastOptions = ForecastOptions(),
) -> DataFrame:
    """Forecast ARR for ``horizon_months`` after the ``as_of`` month from deals closed by that date.

    At any forecast origin, part of a future month's ARR is already booked; renewals and new
    business add the rest, the *pickup*. For each horizon, a linear trend fitted to recent pickups
    predicts the next one. Prediction intervals come from a percentile of the errors in a
    rolling-origin backtest. ``actual_arr`` also includes deals closed later, for comparison.
    """
    as_of_month = date_to_month_number(as_of)
    origin = col("origin")
    horizon = col("ahead")
    subscriptions = filter_paid(staged).filter(col("product_line").isin(*PRODUCT_LINES))
    spans = clip_spans(
        with_month_spans(subscriptions), lit(as_of_month + horizon_months + 1)
    )
    history = _booking_history(
        spans.filter(col("deal_close_date") <= as_of),
        as_of_month,
        horizon_months,
        options,
    )

    backtest_error = F.abs(try_divide("outcome", "forecast") - 1)
    latest_forecasts = (
        _rolling_forecasts(history, options.trend_months)
        .filter(origin + horizon > as_of_month - options.backtest_months)
        .groupBy("product_line", (horizon + as_of_month).alias("period"))
        .agg(
            F.max(when(origin == as_of_month, col("forecast"))).alias("forecast_arr"),
            percentile(backtest_error, options.coverage).alias("error"),
        )
    )
    actuals = period_totals(
        spans, ["product_line"], actual_arr=to_precise_amount("arr_usd")
    )
    spine = literal_table(
        staged.sparkSession,
        "product_line string, period int",
        product(
            PRODUCT_LINES, range(as_of_month + 1, as_of_month + horizon_months + 1)
        ),
    )
    return (
        spine.join(actuals, spine.columns, "left")
        .join(latest_forecasts, spine.columns, "left")
        .fillna({"actual_arr": 0, "forecast_arr": 0, "error": options.untested_error})
        .select(
            "product_line",
            date_month(),
            "actual_arr",
            "forecast_arr",
            expr("forecast_arr * greatest(1 - error, 0) AS lower_arr"),
            expr("forecast_arr * (1 + error) AS upper_arr"),
        )
    )


def _booking_history(
    booked_spans: DataFrame,
    as_of_month: int,
    horizon_months: int,
    options: ForecastOptions,
) -> DataFrame:
    """Compute the ARR ``booked`` as of each recent ``origin`` month for each horizon (``ahead``).

    For completed target months, ``outcome`` is the final ARR and ``pickup`` is the outlier-adjusted
    ARR added after the origin. The result size depends only on the calendar, not on input volume.
    """
    first_origin = lit(
        as_of_month
        - options.trend_months
        - options.backtest_months
        - 2 * horizon_months
    )
    close_month = greatest(month_number("deal_close_date"), first_origin)
    vintages = period_totals(
        with_plausible_arr(booked_spans, options.typo_factor).withColumn(
            "closed", close_month
        ),
        ["product_line", "closed"],
        arr=to_precise_amount("arr_usd"),
        plausible=to_precise_amount("plausible_arr"),
    ).withColumnRenamed("period", "target")

    target = col("target")
    was_booked = expr("int(closed <= period)")
    final_arr, final_plausible_arr = (
        to_precise_amount(when(target <= as_of_month, col(amount_col)))
        for amount_col in ("arr", "plausible")
    )
    origin_bounds = {
        "since": greatest(target - horizon_months, first_origin),
        "until": least(target, lit(as_of_month + 1)),
    }
    return materialize(
        explode_periods(vintages.withColumns(origin_bounds))
        .groupBy(
            "product_line", expr("period AS origin"), expr("target - period AS ahead")
        )
        .agg(
            (to_precise_amount("arr") * was_booked).sum().alias("booked"),
            (final_plausible_arr * (1 - was_booked)).sum().alias("pickup"),
            final_arr.sum().alias("outcome"),
            final_plausible_arr.sum().alias("plausible_outcome"),
        )
    )


def _rolling_forecasts(history: DataFrame, trend_months: int) -> DataFrame:
    """Compute the ``forecast`` at each origin, using only pickups fully observed by then.

    Mistyped amounts are rare but large enough to skew the trend, so they are accounted for through
    their long-run share of ARR instead.
    """
    outlier_uplift = try_divide(
        to_precise_amount("outcome").sum(), to_precise_amount("plausible_outcome").sum()
    )
    trend_window = ordered_window(_SERIES_KEYS, "origin").rangeBetween(
        1 - trend_months, Window.currentRow
    )
    pickup = col("pickup")
    # A pickup is fully observed ``ahead`` months after its origin and feeds the forecast made then.
    forecast_origin = expr("origin + ahead")
    slope = coalesce(regr_slope(pickup, "origin").over(trend_window), lit(0))
    expected_pickup = avg(pickup).over(trend_window) + slope * (
        forecast_origin - avg("origin").over(trend_window)
    )
    trends = history.filter("outcome IS NOT NULL").select(
        *_SERIES_KEYS,
        forecast_origin.alias("origin"),
        (expected_pickup * history.select(outlier_uplift).scalar()).alias(
            "expected_pickup"
        ),
    )
    return history.join(trends, [*_SERIES_KEYS, "origin"], "full").withColumn(
        "forecast", expr("coalesce(booked, 0) + greatest(expected_pickup, 0)")
    )
