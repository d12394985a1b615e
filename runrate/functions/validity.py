"""Validation predicates for subscription rows, using the staging column names.

A predicate evaluates to null when a compared column is null. Such a row is not valid but violates
no rule either, so it is neither staged nor quarantined.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from runrate.functions import ColumnOrName

# The billing system marks free subscriptions with a tiny positive ARR below this amount.
FREE_ARR_THRESHOLD = 0.001

# Violation conditions for source rules, written as SQL so that rules can be declared as constants.
INVERTED_DATES = "start_date > end_date"
NEGATIVE_ARR = "arr_usd < 0"
CLOSED_LATE = "deal_close_date > start_date"


def is_finite(amount: ColumnOrName) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(amount) < math.inf


def is_valid_subscription() -> Column:
    """Return whether a row's dates are in order and its ARR is finite and non-negative."""
    return expr("start_date <= end_date AND arr_usd >= 0") & is_finite("arr_usd")


def is_paid() -> Column:
    """Return whether a row is valid and not a free subscription."""
    return is_valid_subscription() & (col("arr_usd") >= FREE_ARR_THRESHOLD)


def should_quarantine() -> Column:
    """Return whether a row violates a default quarantine rule: inverted dates or negative ARR."""
    return expr(INVERTED_DATES) | expr(NEGATIVE_ARR)


def row_destination() -> Column:
    """Classify a row as ``staged``, ``quarantine`` or ``unaccounted``."""
    return (
        when(is_valid_subscription(), "staged")
        .when(should_quarantine(), "quarantine")
        .otherwise("unaccounted")
    )
