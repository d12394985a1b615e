"""Point-in-time account snapshots at yearly intervals, used as training data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    least,
    lit,
    sequence,
    when,
    year,
)

from runrate.functions.dates import is_active_on
from runrate.learning.cleaning import normalize_segment
from runrate.sources.scratch import materialize


def yearly_snapshots(
    subscriptions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per paying account and snapshot date (``as_of`` minus ``years_back`` years).

    ``subscriptions`` holds the paid subscriptions started by ``as_of``, with ``plausible_arr``.
    ``committed_revenue`` is the revenue from active contract terms over the next year.
    ``renewal_revenue`` covers the rest of that year if they renew at their plausible
    ``renewal_arr``. ``arr_in_1_year`` and ``arr_in_2_years`` also use plausible prices, and are
    observed outcomes only where that horizon has elapsed by ``as_of``.
    """
    # A subscription contributes to the outcomes of snapshots up to two years before it starts.
    years_back = sequence(lit(0), as_of.year - year("start_date") + 2)
    exploded = subscriptions.withColumn("years_back", explode(years_back)).withColumn(
        "day", add_months(lit(as_of), col("years_back") * -12)
    )
    arr = col("arr_usd")
    plausible_arr = col("plausible_arr")
    committed_fraction = least(datediff("end_date", "day") / 365, lit(1))

    def sum_active(amount: Column, months_ahead: int = 0) -> Column:
        return F.sum(
            when(is_active_on(add_months("day", months_ahead)), amount).otherwise(0)
        )

    snapshots = exploded.groupBy("account_id", "years_back").agg(
        sum_active(arr).alias("arr"),
        sum_active(arr * committed_fraction).alias("committed_revenue"),
        sum_active(plausible_arr).alias("renewal_arr"),
        sum_active(plausible_arr * (1 - committed_fraction)).alias("renewal_revenue"),
        sum_active(plausible_arr, 12).alias("arr_in_1_year"),
        sum_active(plausible_arr, 24).alias("arr_in_2_years"),
        F.max(datediff("day", "start_date")).alias("tenure_days"),
    )
    return materialize(
        snapshots.filter("arr > 0")
        .join(accounts, "account_id", "left")
        .select(*snapshots.columns, normalize_segment().alias("segment"))
    )
