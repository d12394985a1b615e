"""Churn prediction: the probability that a paying account is no longer paying a year later.

The model is trained on all purchases with expired coverage, labelled by whether the product line
renewed or lapsed. Short terms yield examples within weeks, so a full year of history isn't needed.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    every,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    product,
    sqrt,
    struct,
    when,
)

from runrate.functions.dates import is_active_on
from runrate.functions.money import to_precise_amount
from runrate.learning.cleaning import normalize_product_line, normalize_segment
from runrate.models.staging import filter_paid
from runrate.operators.relational import ordered_window, cumulative_window
from runrate.schemas import ACCOUNT_KEY, ACCOUNT_LINE_KEY, SEGMENTS
from runrate.sources.scratch import materialize
from runrate.sources.tables import literal_table

# SQL expressions for the model features of each purchase.
FEATURES = (
    "ln(term_days / 365)",
    "ln(purchase_no)",
    "purchase_no = 1",
    "log1p(tenure_days / 365)",
    *(f"segment = '{segment}'" for segment in SEGMENTS),
)


def predict_churn(
    staged: DataFrame,
    accounts: DataFrame,
    as_of: date,
    grace_days: int = 30,
    prior_weight: float = 50.0,
) -> DataFrame:
    """Predict ``churn_probability`` for accounts paying on ``as_of``, using rows started by then.

    A product line lapses if it isn't extended within ``grace_days`` of its end date. It is lost if
    it lapses at any renewal due in the next year, so a line covered beyond that has no risk. An
    account churns if it loses all its lines. Lapses are neither independent nor perfectly
    correlated, so the estimate is the geometric mean of those two cases.

    Each coefficient is shrunk towards zero by ``prior_weight`` class-balanced pseudo-observations.
    """
    features = array(*(expr(f"double({feature})") for feature in FEATURES))
    days_to_expiry = datediff("covered_to", lit(as_of))
    horizon_end = add_months(lit(as_of), 12)
    purchases = materialize(
        _build_purchase_examples(
            filter_paid(staged).filter(col("start_date") <= as_of), grace_days
        )
        .join(accounts, "account_id", "left")
        .withColumn("segment", normalize_segment())
        .withColumn("features", features)
        .select(
            *ACCOUNT_KEY, "features", "label", "covered_to", "term_days", "is_latest"
        )
    )
    model = _fit_logistic_regression(
        purchases.filter(days_to_expiry <= -grace_days), prior_weight
    )
    active_purchases = purchases.filter(col("is_latest") & (days_to_expiry >= 0))

    renewals_due = ceil(datediff(horizon_end, "covered_to") / col("term_days"))
    lapse_probability = 1 - (1 - col("prediction")) ** greatest(renewals_due, lit(0))
    # Round because the trailing digits depend on the order in which Spark summed the examples.
    churn_probability = F.round(
        sqrt(product(lapse_probability) * F.min(lapse_probability)), 6
    )
    line_predictions = model.transform(_with_feature_vector(active_purchases))
    return line_predictions.groupBy(*ACCOUNT_KEY).agg(
        churn_probability.alias("churn_probability")
    )


def churn_backtest(staged: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Join churn predictions for accounts paying on ``as_of`` with their actual outcomes."""
    outcomes = (
        filter_paid(staged)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            to_precise_amount(when(is_active_on(as_of), col("arr_usd")))
            .sum()
            .alias("current_arr"),
            every(~is_active_on(add_months(lit(as_of), 12))).alias("churned"),
        )
    )
    return outcomes.join(predict_churn(staged, accounts, as_of), "account_id")


def _build_purchase_examples(subscriptions: DataFrame, grace_days: int) -> DataFrame:
    """Build one point-in-time example per account, product line and term start date.

    ``label`` is 1 if the line lapsed at ``covered_to``. Window sizes are bounded by the date range.
    """
    history_window = cumulative_window(ACCOUNT_LINE_KEY, "start_date")
    term_days = (datediff("end_date", "start_date") + 1).alias("term_days")
    coverage = F.max(struct("end_date", term_days)).over(history_window)
    next_start = lead("start_date").over(ordered_window(ACCOUNT_LINE_KEY, "start_date"))
    daily_purchases = (
        subscriptions.groupBy(
            *ACCOUNT_KEY, normalize_product_line().alias("product_line"), "start_date"
        )
        .agg(F.max("end_date").alias("end_date"))
        .withColumns(
            {
                "covered_to": coverage["end_date"],
                "term_days": coverage["term_days"],
                "purchase_no": count("*").over(history_window),
                "tenure_days": datediff(
                    "start_date", F.min("start_date").over(history_window)
                ),
                "is_latest": isnull(next_start),
            }
        )
    )
    # Emit a second event per purchase to check for extended coverage when its grace period ends.
    review_date = when(col("is_review"), date_add("covered_to", grace_days))
    event_window = cumulative_window(
        ACCOUNT_LINE_KEY, coalesce(review_date, "start_date"), "is_review"
    )
    coverage_end_at_review = F.max(when(~col("is_review"), col("end_date"))).over(
        event_window
    )
    return (
        daily_purchases.withColumn("is_review", explode(lit([False, True])))
        .withColumn(
            "label", (coverage_end_at_review == col("covered_to")).cast("double")
        )
        .filter("is_review")
    )


def _fit_logistic_regression(
    examples: DataFrame, prior_weight: float
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression with pseudo-observations as a prior, so any sample size works."""
    feature_indices = range(len(FEATURES))
    prior_points = (
        [float(index == hot_index) for index in feature_indices]
        for hot_index in (None, *feature_indices)
    )
    prior = literal_table(
        examples.sparkSession,
        "features array<double>, label double, weight double",
        (
            (point, label, prior_weight / 2)
            for point in prior_points
            for label in (0, 1)
        ),
    )
    weighted = examples.select("features", "label", lit(1.0).alias("weight"))
    # Iteratively reweighted least squares needs a few passes over the data; L-BFGS needs dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-6, tol=1e-4
    )
    return regression.fit(_with_feature_vector(weighted.union(prior.coalesce(1))))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))
