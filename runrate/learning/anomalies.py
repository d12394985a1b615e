"""Anomaly detection that flags unusual ARR movements for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    lit,
    log,
    percentile,
    rint,
    sqrt,
)

from runrate.functions.dates import date_month
from runrate.learning.cleaning import normalize_segment
from runrate.models.calendar import calendar_horizon
from runrate.models.monthly import account_steps
from runrate.operators.relational import lookup_join
from runrate.sources.scratch import materialize

# Additive smoothing that keeps the log ratio defined for movements from or to zero.
SMOOTHING_USD = 100

# Floor on the standard deviation, so that a small movement isn't flagged among near-identical ones.
MIN_SPREAD = 0.25

# An account's own history is weighted equally with its peers once it has this many other movements.
PRIOR_MOVEMENT_COUNT = 4

# Standard deviations between the 5th and 95th percentiles of a normal distribution.
_P5_P95_Z_RANGE = 3.29

_PEER_GROUP_KEYS = ("segment", "category")


def score_movements(
    staged: DataFrame, accounts: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute an anomaly score for each account-month in the calendar in which ARR changes.

    This includes the month after an account's last month, which the fact table omits. That month
    is scored as churn and flagged with ``is_final_departure``.

    A movement's size is the log ratio of new to previous ARR. ``peer_score`` is its absolute
    robust z-score against movements in the same category and segment. ``own_score`` is the
    equivalent against the account's other movements in that category, with the baseline shrunk
    towards the peer group when there are few. ``anomaly_score`` is their geometric mean, so it is
    high only if the movement is unusual by both measures.
    """
    movements = materialize(_compute_movement_stats(staged, accounts))
    size = col("size")
    peer_median = col("usual")
    peer_stddev = col("spread")
    weight = col("others") + PRIOR_MOVEMENT_COUNT
    own_mean = (col("others_sum") + peer_median * PRIOR_MOVEMENT_COUNT) / weight
    own_mean_square = (
        col("others_squares") + (peer_median**2 + peer_stddev**2) * PRIOR_MOVEMENT_COUNT
    ) / weight
    own_stddev = sqrt(greatest(own_mean_square - own_mean**2, lit(MIN_SPREAD**2)))

    peer_score = F.abs(size - peer_median) / peer_stddev
    own_score = F.abs(size - own_mean) / own_stddev
    anomaly_score = sqrt(peer_score * own_score)
    return lookup_join(
        movements, materialize(_compute_peer_baselines(movements)), _PEER_GROUP_KEYS
    ).select(
        "account_id",
        date_month("since"),
        "segment",
        col("category").alias("change_category"),
        "is_final_departure",
        col("previous_arr").alias("previous_month_arr"),
        col("arr").alias("monthly_arr"),
        peer_score.alias("peer_score"),
        own_score.alias("own_score"),
        anomaly_score.alias("anomaly_score"),
        (anomaly_score >= threshold).alias("needs_review"),
    )


def _compute_movement_stats(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each movement's ``size`` and leave-one-out moments per account and category."""
    ratio = (col("arr") + SMOOTHING_USD) / (col("previous_arr") + SMOOTHING_USD)
    size = col("size")
    window = Window.partitionBy("account_id", "category")
    horizon = calendar_horizon(staged)
    return (
        account_steps(staged, horizon)
        .filter((col("since") < horizon) & (col("arr_change") != 0))
        .join(accounts, "account_id", "left")
        .withColumns({"size": log(ratio), "segment": normalize_segment()})
        .select(
            "account_id",
            "since",
            isnull("until").alias("is_final_departure"),
            *_PEER_GROUP_KEYS,
            "previous_arr",
            "arr",
            size,
            (count("*").over(window) - 1).alias("others"),
            (F.sum(size).over(window) - size).alias("others_sum"),
            (F.sum(size * size).over(window) - size * size).alias("others_squares"),
        )
    )


def _compute_peer_baselines(movements: DataFrame) -> DataFrame:
    """Compute the median size and a P5-P95 standard deviation estimate per segment and category.

    Sizes are rounded to two decimals to limit the distinct values that ``percentile`` buffers.
    """
    quantiles = percentile(rint(col("size") * 100) / 100, [0.05, 0.5, 0.95])
    stddev = (quantiles[2] - quantiles[0]) / _P5_P95_Z_RANGE
    return movements.groupBy(*_PEER_GROUP_KEYS).agg(
        quantiles[1].alias("usual"), greatest(stddev, lit(MIN_SPREAD)).alias("spread")
    )
