"""ARR movements by category, period, product, price and account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor, lag, lead, lit, when

from runrate.functions.dates import date_month, month_start
from runrate.functions.money import to_rounded_amount, to_precise_amount
from runrate.functions.movements import change_category, customer_count_delta
from runrate.models.calendar import calendar_horizon, with_active_month_spans
from runrate.models.monthly import account_steps, paying_steps, with_first_paid
from runrate.models.staging import filter_paid
from runrate.operators.intervals import (
    align_to_prior_period,
    clip_spans,
    period_totals,
    roll_forward,
    spans_to_steps,
)
from runrate.operators.relational import ordered_window, top_n_per_group
from runrate.schemas import ACCOUNT_KEY, ACCOUNT_LINE_KEY

# Inclusive lower bounds of ARR bands 2, 3 and 4. Band 0 is no ARR; band 1 is the rest below band 2.
BAND_LOWER_BOUNDS = (1_000, 10_000, 100_000)

BRIDGE_MOVEMENTS = ("new", "reactivation", "upgrade", "downgrade", "churn", "lapsed")


def arr_bridge(staged: DataFrame) -> DataFrame:
    """Reconcile each month's opening ARR to its closing ARR by movement category.

    ``lapsed_arr`` covers accounts that leave permanently. The fact table omits these departures,
    but the bridge would not reconcile without them.
    """
    movements = account_steps(staged).withColumn(
        "movement", expr("if(until IS NULL, 'lapsed', category)")
    )
    arr_change = to_rounded_amount("arr") - to_rounded_amount("previous_arr")
    flows = {
        f"{movement}_arr": arr_change * (col("movement") == movement).cast("int")
        for movement in BRIDGE_MOVEMENTS
    }
    monthly_totals = roll_forward(
        movements, flows, balances={"closing_arr": arr_change}
    )
    opening_arr = lag("closing_arr", default=0.0).over(ordered_window([], "period"))
    return monthly_totals.select(
        date_month(), opening_arr.alias("opening_arr"), *flows, "closing_arr"
    )


def churn_with_grace(staged: DataFrame, grace_months: int = 2) -> DataFrame:
    """Classify each drop to zero ARR by whether and how soon the account resumes paying."""
    horizon = calendar_horizon(staged)
    gap_months = expr("until - since")
    churn_status = (
        when(gap_months <= grace_months, "late_renewal")
        .when(gap_months > grace_months, "won_back")
        .otherwise("lost")
    )
    return (
        paying_steps(staged, horizon)
        .withColumn(
            "return_arr", lead("arr").over(ordered_window(ACCOUNT_KEY, "since"))
        )
        .filter((col("arr") == 0) & (col("since") < horizon))
        .select(
            "account_id",
            date_month("since"),
            col("previous_arr").alias("lost_arr"),
            month_start("until").alias("return_month"),
            "return_arr",
            churn_status.alias("verdict"),
        )
    )


def quarterly_movements(staged: DataFrame) -> DataFrame:
    """Aggregate accounts and ARR by movement between quarter-ends, ignoring intra-quarter dips."""
    movements = (
        _period_end_pairs(staged, months=3)
        .withColumn("arr_change", expr("arr - previous_arr"))
        .withColumn("movement", change_category(is_first=expr("since = first_paid")))
    )
    closing_arr = to_rounded_amount("arr")
    quarterly_totals = period_totals(
        movements,
        ["movement"],
        accounts=lit(1),
        difference=closing_arr - to_rounded_amount("previous_arr"),
        closing_arr=closing_arr,
    )
    return quarterly_totals.filter("accounts > 0").select(
        month_start(col("period") * 3).alias("quarter_start"),
        "movement",
        "accounts",
        col("difference").alias("arr_change"),
        "closing_arr",
    )


def band_migration(staged: DataFrame) -> DataFrame:
    """Aggregate account transitions between ARR bands from one December to the next."""

    def assign_band(arr: Column) -> Column:
        return sum(
            ((arr >= bound).cast("int") for bound in BAND_LOWER_BOUNDS),
            (arr > 0).cast("int"),
        )

    bands = {
        "from_band": assign_band(col("previous_arr")),
        "to_band": assign_band(col("arr")),
    }
    yearly_totals = period_totals(
        _period_end_pairs(staged, months=12).withColumns(bands),
        list(bands),
        accounts=lit(1),
        from_arr=to_rounded_amount("previous_arr"),
        to_arr=to_rounded_amount("arr"),
    )
    year = F.year(month_start(col("period") * 12))
    return yearly_totals.filter("accounts > 0").select(
        year.alias("arr_year"), *bands, "accounts", "from_arr", "to_arr"
    )


def seat_price_decomposition(staged: DataFrame) -> DataFrame:
    """Decompose retained customers' ARR change per product line into seat and price effects.

    ``arr_at_old_prices`` values this month's seats at each account's prior-month price. The seat
    effect is ``arr_at_old_prices - previous_arr``, and the price effect is
    ``current_arr - arr_at_old_prices``.
    """
    steps = spans_to_steps(
        filter_paid(with_active_month_spans(staged)).filter(
            "subscription_quantity > 0"
        ),
        ACCOUNT_LINE_KEY,
        arr=to_precise_amount("arr_usd"),
        seats=col("subscription_quantity"),
    )
    monthly_totals = period_totals(
        align_to_prior_period(steps, "arr", "seats").filter(
            "seats > 0 AND previous_seats > 0"
        ),
        ["product_line"],
        accounts=lit(1),
        old_seats=col("previous_seats"),
        current_seats=col("seats"),
        old_arr=to_precise_amount("previous_arr"),
        arr_at_old_prices=to_precise_amount(
            expr("previous_arr * (seats / previous_seats)")
        ),
        current_arr=to_precise_amount("arr"),
    )
    return monthly_totals.filter("accounts > 0").select(
        date_month(),
        "product_line",
        "accounts",
        col("old_seats").alias("previous_seats"),
        "current_seats",
        col("old_arr").alias("previous_arr"),
        "arr_at_old_prices",
        "current_arr",
    )


def cross_sell_movements(staged: DataFrame) -> DataFrame:
    """Aggregate movements for accounts paying in both the current and previous month.

    Movements are computed per product line, so switches between products are included.
    """
    running_window = ordered_window(ACCOUNT_KEY, "since")
    prior_months_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
    paid_line_count = F.sum(customer_count_delta())
    movement = (
        when(col("previous_arr") == 0, "cross_sell")
        .when(col("arr") == 0, "dropped")
        .when(col("arr_change") > 0, "upsell")
        .otherwise("downsell")
    )
    return (
        paying_steps(staged, keys=ACCOUNT_LINE_KEY)
        .withColumn("lines_before", paid_line_count.over(prior_months_window))
        .withColumn("lines_after", paid_line_count.over(running_window))
        .filter("lines_before > 0 AND lines_after > 0")
        .groupBy("since", "product_line", movement.alias("movement"))
        .agg(
            F.count("*").alias("accounts"),
            to_rounded_amount("arr_change").sum().alias("arr_change"),
        )
        .select(
            date_month("since"), "product_line", "movement", "accounts", "arr_change"
        )
    )


def category_transitions(staged: DataFrame) -> DataFrame:
    """Count transitions between an account's consecutive movement categories in the fact table.

    Also returns each transition's share of its source category and the mean gap in months.
    """
    account_window = ordered_window(ACCOUNT_KEY, "since")
    movements = account_steps(staged).filter("until IS NOT NULL AND arr_change != 0")
    transitions = movements.select(
        col("category").alias("from_category"),
        lead("category").over(account_window).alias("to_category"),
        (lead("since").over(account_window) - col("since")).alias("months_apart"),
    )
    counts = (
        transitions.filter("to_category IS NOT NULL")
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("transitions"), avg("months_apart").alias("mean_months")
        )
    )
    from_category_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return counts.select(
        "from_category",
        "to_category",
        "transitions",
        (col("transitions") / from_category_total).alias("transition_share"),
        "mean_months",
    )


def top_movers(staged: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's largest ARR gains and losses, including new and lost accounts."""
    horizon = calendar_horizon(staged)
    movements = (
        paying_steps(staged, horizon)
        .filter(col("since") < horizon)
        .withColumn("direction", expr("if(arr_change > 0, 'gain', 'loss')"))
    )
    rank_order = [F.abs("arr_change").desc(), "account_id"]
    return top_n_per_group(movements, ["since", "direction"], rank_order, count).select(
        date_month("since"),
        "direction",
        "place",
        "account_id",
        col("arr").alias("monthly_arr"),
        "arr_change",
    )


def _period_end_pairs(staged: DataFrame, months: int) -> DataFrame:
    """Return spans of multi-month periods with each account's current and prior period-end ARR.

    The month span ``[since, until)`` contains the last month of exactly the periods in
    ``[since // months, until // months)``, so dividing the bounds is enough to change the grain.
    """

    def to_period(month: Column) -> Column:
        return floor(month / months).cast("int")

    horizon = calendar_horizon(staged)
    spans = with_active_month_spans(filter_paid(staged), horizon).withColumns(
        {"since": to_period(col("since")), "until": to_period(col("until"))}
    )
    steps = with_first_paid(
        spans_to_steps(spans, ACCOUNT_KEY, arr=to_rounded_amount("arr_usd"))
    )
    pairs = align_to_prior_period(steps, "arr").filter("arr > 0 OR previous_arr > 0")
    return clip_spans(pairs, to_period(horizon))
