"""Select, deduplicate and diff successive full extracts of a billing system."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    lag,
    lead,
    struct,
    when,
)

from runrate.functions.dates import date_month, first_open_month
from runrate.functions.money import to_rounded_amount
from runrate.models.calendar import with_month_spans
from runrate.models.staging import filter_paid, stage_subscriptions
from runrate.operators.intervals import clip_spans, explode_periods, spans_to_steps
from runrate.operators.relational import ordered_window
from runrate.schemas import RAW_COLUMNS, SUBSCRIPTION_KEY
from runrate.sources.warehouse import Table

VALUE_COLUMNS = tuple(name for name in RAW_COLUMNS if name != "subscription_id")


def pending_extracts(extracts: DataFrame, table: Table) -> list[date]:
    """Return the extract dates not yet written to ``table``, oldest first.

    Each extract builds on the previous one, so a pending extract older than a processed one is an error.
    """
    processed = set(map(date.fromisoformat, table.labels()))
    delivered = {
        row.extract_date for row in extracts.select("extract_date").distinct().collect()
    }
    pending = sorted(delivered - processed)
    if pending and processed and pending[0] < max(processed):
        raise ValueError(
            f"extract {pending[0]} is older than {max(processed)} in {table.path}"
        )
    return pending


def filter_extracts(extracts: DataFrame, *extract_dates: date) -> DataFrame:
    """Return the rows for the given extract dates."""
    return extracts.filter(col("extract_date").isin(*extract_dates))


def deduplicate_extracts(extracts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per id and ``extra_keys``, with the value columns in a ``content`` struct.

    Exact duplicates are collapsed. Null ids and ids with conflicting rows are dropped.
    """
    content = struct(*VALUE_COLUMNS)
    return (
        extracts.filter("subscription_id IS NOT NULL")
        .groupBy(*SUBSCRIPTION_KEY, *extra_keys)
        .agg(F.min(content).alias("content"), F.max(content).alias("rival"))
        .filter("content = rival")
        .drop("rival")
    )


def extract_diff(extracts: DataFrame) -> DataFrame:
    """Return the subscriptions that each extract added, removed or changed, with the changed columns."""
    # After deduplication, an id has at most one row per extract.
    window = ordered_window(SUBSCRIPTION_KEY, "extract_date")
    in_previous = lag("extract_date").over(window) == col("previous_date")
    is_retained = lead("extract_date").over(window).eqNullSafe(col("next_date"))
    # Each row can emit a change for its own extract, plus a removal if its id is missing from the next.
    diffs = (
        _with_adjacent_dates(deduplicate_extracts(extracts, "extract_date"), extracts)
        .withColumns(
            {
                "before": when(in_previous, lag("content").over(window)),
                "stays": is_retained,
            }
        )
        .withColumn(
            "differs", expr("previous_date IS NOT NULL AND NOT before <=> content")
        )
        .filter("differs OR NOT stays")
        .selectExpr(
            "subscription_id",
            """stack(2,
                differs, extract_date, before, content,
                NOT stays, next_date, content, NULL
            ) AS (is_difference, extract_date, old, new)""",
        )
        .filter("is_difference")
    )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in VALUE_COLUMNS
    )
    return diffs.select(
        "extract_date",
        "subscription_id",
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        old.subscription_arr_usd.alias("old_arr"),
        new.subscription_arr_usd.alias("new_arr"),
    )


def restatements(extracts: DataFrame) -> DataFrame:
    """Return the account months that were closed as of one extract and whose ARR differs in the next."""
    sides = _with_adjacent_dates(
        with_month_spans(filter_paid(stage_subscriptions(extracts))), extracts
    ).selectExpr(
        "*",
        """stack(2,
            true, previous_date, extract_date,
            false, extract_date, next_date
        ) AS (is_new, earlier_date, later_date)""",
    )
    comparable_spans = sides.filter(
        "earlier_date IS NOT NULL AND later_date IS NOT NULL"
    )
    is_new, arr = col("is_new"), col("arr_usd")
    steps = spans_to_steps(
        clip_spans(comparable_spans, first_open_month("earlier_date")),
        ["account_id", "later_date"],
        old_arr=to_rounded_amount(when(~is_new, arr)),
        new_arr=to_rounded_amount(when(is_new, arr)),
    )
    return explode_periods(steps.filter("old_arr != new_arr")).select(
        col("later_date").alias("extract_date"),
        "account_id",
        date_month(),
        "old_arr",
        "new_arr",
    )


def _with_adjacent_dates(df: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add the ``previous_date`` and ``next_date`` of each row's extract, null where there is none."""
    date_window = ordered_window([], "extract_date")
    dates = (
        extracts.select("extract_date")
        .distinct()
        .withColumn("previous_date", lag("extract_date").over(date_window))
        .withColumn("next_date", lead("extract_date").over(date_window))
    )
    # Safe to broadcast: at most one row per calendar day.
    return df.join(broadcast(dates), "extract_date")
