"""Customer lifetime value: expected future revenue per paying account over an infinite horizon."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from runrate.learning.churn import predict_churn
from runrate.learning.cleaning import TYPO_FACTOR, with_plausible_arr
from runrate.learning.snapshots import yearly_snapshots
from runrate.models.staging import filter_paid
from runrate.operators.relational import lookup_join
from runrate.sources.scratch import materialize

# Weight of the prior, in pseudo-observations. Segment rates are smoothed towards the overall
# rates, and the overall rates towards their defaults.
PRIOR_EXAMPLES = 30


class _RateDefinition(NamedTuple):
    """An annual rate: ``sum(outcome) / sum(base)`` over the snapshots matching ``shown_by``."""

    shown_by: str
    outcome: str
    base: str
    default: float


_RATES = {
    "later_churn": _RateDefinition(
        "years_back > 0 AND tenure_days >= 365", "arr_in_1_year = 0", "1", 0.5
    ),
    "expansion": _RateDefinition(
        "years_back > 0 AND arr_in_1_year > 0", "arr_in_1_year", "renewal_arr", 1.0
    ),
    "return_rate": _RateDefinition(
        "years_back > 1 AND arr_in_1_year = 0", "arr_in_2_years > 0", "1", 0.0
    ),
}


def lifetime_value(
    staged: DataFrame,
    accounts: DataFrame,
    as_of: date,
    discount_rate: float = 0.1,
    fade: float = 0.75,
    typo_factor: float = TYPO_FACTOR,
) -> DataFrame:
    """Project each paying account's ARR over an infinite horizon and discount the revenue.

    Each year an account either churns or renews, and a fraction ``return_rate`` of churned
    accounts reactivates a year later. Retained ARR grows by ``expansion`` in the first year, and
    that growth decays by a factor of about ``fade`` in each later year. The first year uses the
    account's own churn probability; all other rates are estimated per segment from the full
    history.

    First-year revenue is committed revenue plus expected renewals. Revenue in later years is the
    mean of opening and closing ARR. A subscription priced at more than ``typo_factor`` times the
    typical price is assumed to renew at the typical price.
    """
    if discount_rate < 0 or not 0 <= fade < 1:
        raise ValueError(
            "discount_rate must not be negative, and fade must lie from 0 up to 1"
        )
    subscriptions = with_plausible_arr(
        filter_paid(staged).filter(col("start_date") <= as_of), typo_factor
    )
    snapshots = yearly_snapshots(subscriptions, accounts, as_of)
    customers = (
        lookup_join(
            snapshots.filter("years_back = 0"), _segment_rates(snapshots), ["segment"]
        )
        .join(predict_churn(staged, accounts, as_of), "account_id")
        .withColumn("retention", expr("(1 - churn_probability) * expansion"))
        .withColumn("revenue", expr("committed_revenue + renewal_revenue * retention"))
    )
    return customers.select(
        "account_id",
        "segment",
        col("arr").alias("current_arr"),
        "churn_probability",
        "later_churn",
        "expansion",
        "return_rate",
        expr("renewal_arr * retention AS expected_arr_next_year"),
        col("revenue").alias("expected_revenue_next_year"),
        _discounted_revenue(1 / (1 + discount_rate), fade).alias("lifetime_value"),
    )


def _discounted_revenue(discount: float, fade: float) -> Column:
    """Return the present value of all future revenue, using mid-year discounting."""
    first_year_churn, churn, return_rate = map(
        col, ("churn_probability", "later_churn", "return_rate")
    )

    def weighted_active_years(weight: float) -> Column:
        """Sum ``weight^t * p(t)``, where p(t) is the probability of paying t years after the first.

        This is the generating function of p(t+1) = (1 - churn) p(t) + return_rate churn p(t-1).
        It converges because the priors keep churn above 0 and return_rate below 1.
        """
        numerator = 1 - first_year_churn + weight * return_rate * first_year_churn
        return numerator / (1 - weight * (1 - churn) - weight**2 * return_rate * churn)

    # After t more years, a paying account's ARR has grown by a factor of
    # growth_limit - (growth_limit - 1) fade^t.
    growth_limit = col("expansion") ** (fade / (1 - fade))
    opening_factor = growth_limit * weighted_active_years(discount) - (
        growth_limit - 1
    ) * weighted_active_years(discount * fade)
    closing_factor = (opening_factor - (1 - first_year_churn)) / discount
    later_revenue = (
        expr("renewal_arr * expansion") * (opening_factor + closing_factor) / 2
    )
    return discount**0.5 * (col("revenue") + discount * later_revenue)


def _segment_rates(snapshots: DataFrame) -> DataFrame:
    """Estimate the smoothed rates, returning one row for each of the four segments."""

    def smooth_rate(
        prior: Column, n_examples: Column, outcome: Column, base: Column
    ) -> Column:
        observed = coalesce(n_examples * try_divide(outcome, base), lit(0))
        return (observed + prior * PRIOR_EXAMPLES) / (n_examples + PRIOR_EXAMPLES)

    aggregations, rates = [], []
    for name, rate in _RATES.items():
        sum_terms = {
            f"{name}_examples": "1",
            f"{name}_outcome": rate.outcome,
            f"{name}_base": rate.base,
        }
        for column, term in sum_terms.items():
            aggregations.append(
                expr(f"sum(if({rate.shown_by}, double({term}), 0)) AS {column}")
            )
        overall_totals = (
            F.sum(column).over(Window.partitionBy()) for column in sum_terms
        )
        overall_rate = smooth_rate(lit(rate.default), *overall_totals)
        rates.append(smooth_rate(overall_rate, *map(col, sum_terms)).alias(name))
    return materialize(
        snapshots.groupBy("segment").agg(*aggregations).select("segment", *rates)
    )
