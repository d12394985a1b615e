"""Point-in-time daily ARR: as known on each day, and restated with late-arriving changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    greatest,
    posexplode,
    when,
)

from runrate.functions.dates import utc_day_number
from runrate.functions.money import to_precise_amount
from runrate.functions.validity import is_paid
from runrate.models.calendar import with_day_spans
from runrate.models.staging import with_staged_names
from runrate.operators.intervals import clip_spans, period_totals
from runrate.operators.relational import (
    preceding_window,
    first_per_group,
    lookup_join,
    union_all,
)
from runrate.plans.change_merge import latest_first_order
from runrate.schemas import SUBSCRIPTION_KEY

# Maps each bitemporal view to the timestamp column that gives a change's effective day.
_VIEWS = {"arr_as_known": "received_at", "arr_in_hindsight": "changed_at"}


def daily_arr_as_known(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute daily ARR by arrival time (``received_at``) and by event time (``changed_at``).

    No daily snapshots are built. Each subscription version covers the days on which it is both
    current and within its term, and these spans are aggregated in one pass.
    """
    log_span = changes.select(
        utc_day_number(F.min("changed_at")).alias("since"),
        (utc_day_number(F.max("changed_at")) + 1).alias("until"),
    )
    first_day, end_day = (log_span.select(bound).scalar() for bound in log_span.columns)
    dated_changes = with_staged_names(changes).withColumns(
        {view: utc_day_number(timestamp_col) for view, timestamp_col in _VIEWS.items()}
    )
    export_spans = with_day_spans(with_staged_names(raw).filter(is_paid()))
    spans = union_all(
        [
            log_span,
            _export_validity_spans(
                export_spans.filter(col("until") > first_day), dated_changes
            ),
            _change_validity_spans(dated_changes),
        ]
    )
    view, arr = col("view"), col("arr_usd")
    daily_totals = period_totals(
        clip_spans(spans.withColumn("since", greatest("since", first_day)), end_day),
        [],
        # Count the change log's own span so that days without any ARR stay in the result.
        logged=view.isNull(),
        **{
            name: to_precise_amount(when(view == index, arr))
            for index, name in enumerate(_VIEWS)
        },
    )
    return daily_totals.filter("logged > 0").select(
        date_from_unix_date("period").alias("arr_date"), *_VIEWS
    )


def _unpivot_views(rows: DataFrame) -> DataFrame:
    """Unpivot the view columns into rows with a ``view`` index and its effective ``day``."""
    return rows.select("*", posexplode(array(*_VIEWS)).alias("view", "day"))


def _export_validity_spans(export_spans: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each exported row's validity span per ``view``, clipped at its id's first change."""
    first_changes = changes.groupBy(*SUBSCRIPTION_KEY).agg(
        *(F.min(v).alias(v) for v in _VIEWS)
    )
    return (
        lookup_join(export_spans, first_changes, SUBSCRIPTION_KEY, "left")
        .transform(_unpivot_views)
        .selectExpr("view", "arr_usd", "since", "least(until, day) AS until")
    )


def _change_validity_spans(changes: DataFrame) -> DataFrame:
    """Return each change's validity span per ``view``, from its effective day until superseded."""
    partition_keys = [*SUBSCRIPTION_KEY, "view"]
    # Only the latest change of a day can apply, so deduplicate per id and day before the window.
    versions = first_per_group(
        _unpivot_views(changes), [*partition_keys, "day"], latest_first_order()
    ).withColumn(
        "outranked",
        F.min("day").over(preceding_window(partition_keys, *latest_first_order())),
    )
    return with_day_spans(
        versions.filter("op != 'delete'").filter(is_paid())
    ).selectExpr(
        "view",
        "arr_usd",
        "greatest(since, day) AS since",
        "least(until, outranked) AS until",
    )
