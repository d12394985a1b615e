"""Input cleaning for inconsistent categories and outliers that would distort a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    exp,
    log,
    lower,
    map_from_entries,
    struct,
    trim,
    try_divide,
    when,
)

from runrate.schemas import PRODUCT_LINES, SEGMENTS

# By default, a per-seat price above this multiple of the typical price is treated as a typo.
TYPO_FACTOR = 10.0


def normalize_segment() -> Column:
    """Trim and lowercase ``segment``, mapping null or unknown values to ``other``."""
    segment = lower(trim("segment"))
    return when(segment.isin(*SEGMENTS), segment).otherwise("other")


def normalize_product_line() -> Column:
    """Return ``product_line``, mapping null or unknown values to ``other``."""
    product_line = col("product_line")
    return when(product_line.isin(*PRODUCT_LINES), product_line).otherwise("other")


def with_plausible_arr(
    staged: DataFrame, typo_factor: float = TYPO_FACTOR
) -> DataFrame:
    """Add ``plausible_arr``: ARR with high outliers replaced by seats times the typical price.

    The typical price is the geometric mean per-seat price of the product line, rounded to cents.
    Prices above ``typo_factor`` times that are outliers, so an infinite factor replaces nothing.
    """
    arr = col("arr_usd")
    seats = col("subscription_quantity")
    prices = staged.groupBy(normalize_product_line().alias("line")).agg(
        F.round(exp(avg(log(try_divide(arr, seats)))), 2).alias("price")
    )
    price_by_line = prices.select(
        map_from_entries(collect_list(struct("line", "price")))
    ).scalar()
    typical_arr = seats * price_by_line[normalize_product_line()]
    is_outlier = (seats > 0) & (arr > typical_arr * typo_factor)
    return staged.withColumn(
        "plausible_arr", when(is_outlier, typical_arr).otherwise(arr)
    )
