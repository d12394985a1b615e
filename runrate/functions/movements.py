"""Classification of period-over-period movements in an account's ARR."""

from pyspark.sql import Column
from pyspark.sql.functions import col, signum, when


def change_category(is_first: Column) -> Column:
    """Classify the ``arr_change`` from ``previous_arr`` to ``arr``.

    An increase from zero is ``new`` only if ``is_first`` is true. The monthly fact table sets it
    for the first active month, so converting from a free plan counts as a ``reactivation``.
    """
    change = col("arr_change")
    return (
        when(change == 0, "no_change")
        .when(col("previous_arr") == 0, when(is_first, "new").otherwise("reactivation"))
        .when(col("arr") == 0, "churn")
        .when(change > 0, "upgrade")
        .otherwise("downgrade")
    )


def customer_count_delta() -> Column:
    """Return 1 if an account's ARR goes from zero to positive, -1 for the reverse, otherwise 0."""
    return signum("arr") - signum("previous_arr")
