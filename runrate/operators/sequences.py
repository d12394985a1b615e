"""Lag, sessionization and as-of lookups that avoid sorting all rows of a key in one task.

A key's timeline is split into buckets (the ``slot`` column) that are processed independently. Only
bucket summaries are exchanged, so for any key a task sees one bucket, or a row or two per bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from runrate.functions.dates import seconds_interval, time_bucket
from runrate.operators.relational import (
    preceding_window,
    ordered_window,
    lookup_join,
    cumulative_window,
    union_all,
)

_SEARCH_SLOT = timedelta(minutes=1)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, null for its first row.

    ``order_by`` must have no ties. The buckets are equally sized range partitions of the sorted
    rows, so a key is split even if all its rows share one timestamp.
    """
    bucketed = df.repartitionByRange(*keys, *order_by).withColumn(
        "slot", spark_partition_id()
    )
    values = struct(*columns)
    window = ordered_window([*keys, "slot"], *order_by)
    lagged = bucketed.withColumns(
        {
            "previous": lag(values).over(window),
            "is_last": lead("slot").over(window).isNull(),
        }
    )
    # The first and last rows of all buckets share a window partition; the rest stay in their bucket.
    inner_bucket = expr("if(previous IS NULL OR is_last, NULL, slot)")
    previous = coalesce(
        "previous", lag(values).over(ordered_window([*keys, inner_bucket], *order_by))
    )
    return lagged.withColumn("previous", previous).drop("slot", "is_last")


def with_session(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_no``, which increments within a key after inactivity longer than ``gap``.

    A bucket of length ``gap`` cannot contain two sessions, so only the buckets need to be sorted.
    """
    bucketed = df.withColumn("slot", time_bucket(timestamp_col, gap))
    buckets = bucketed.groupBy(*keys, "slot").agg(
        F.min(timestamp_col).alias("first_at"), F.max(timestamp_col).alias("last_at")
    )
    session_expiry = lag("last_at").over(
        ordered_window(keys, "slot")
    ) + seconds_interval(gap)
    bucket_sessions = buckets.withColumn(
        "after_pause", col("first_at") > session_expiry
    ).select(
        *keys,
        "slot",
        count_if("after_pause")
        .over(cumulative_window(keys, "slot"))
        .alias("session_no"),
    )
    return lookup_join(bucketed, bucket_sessions, [*keys, "slot"]).drop("slot")


def find_next_higher(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the first candidate at or after each probe that has the same key and a higher level.

    Both inputs have ``keys``, a timestamp ``at`` and a low-cardinality ``level``, such as a date.
    Returns the probes with the matching candidate's timestamp as ``found_at``, null if there is none.

    To avoid joining each probe to every candidate of its key, the inequality on ``level`` is
    rewritten as equality on a few level ranges, and each range is searched in time order.
    """
    event_keys = [*keys, "level", "at"]
    events = union_all(
        [
            probes.select(*event_keys, lit(True).alias("is_probe")),
            candidates.select(*event_keys, lit(False).alias("is_probe")),
        ]
    ).distinct()
    events_by_range = lookup_join(
        events, _level_ranges(events, keys), [*keys, "level"]
    ).selectExpr(
        *event_keys, "is_probe", "explode(if(is_probe, above, within)) AS level_range"
    )
    matches = _forward_asof_join(events_by_range, [*keys, "level_range"]).filter(
        "found_at IS NOT NULL"
    )
    earliest_matches = matches.groupBy(*event_keys).agg(
        F.min("found_at").alias("found_at")
    )
    return lookup_join(probes, earliest_matches, event_keys, "left")


def _level_ranges(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """List the ranges that contain each level (``within``) and cover all higher ones (``above``).

    Levels are ranked by the number of probed levels below them. The ranges are those of a binary
    indexed tree, each identified by its lowest rank: 4 covers ranks 4-7, 6 covers 6-7 and 7 only 7.
    With a maximum rank of 7, rank 6 is in ranges 4 and 6, and all ranks above 2 are in 3 and 4.
    """
    levels = events.groupBy(*keys, "level").agg(bool_or("is_probe").alias("probed"))
    ranked = levels.withColumns(
        {
            "rank": count_if("probed").over(preceding_window(keys, "level")),
            "top": count_if("probed").over(Window.partitionBy(*keys)),
        }
    ).filter("top > 0")
    range_starts = expr(
        "transform(sequence(0, length(bin(top)) - 1), bit -> ((rank >> bit) | 1) << bit)"
    )
    rank, max_rank = col("rank"), col("top")
    return ranked.select(
        *keys,
        "level",
        F.filter(range_starts, lambda start: start <= rank).alias("within"),
        F.filter(range_starts, lambda start: start.between(rank + 1, max_rank)).alias(
            "above"
        ),
    )


def _forward_asof_join(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each probe event with the time of the first candidate at or after it as ``found_at``."""
    bucketed = events.withColumns(
        {
            "slot": time_bucket("at", _SEARCH_SLOT),
            "offered_at": expr("if(is_probe, NULL, at)"),
        }
    )
    buckets = bucketed.groupBy(*keys, "slot").agg(
        F.min("offered_at").alias("earliest"), bool_or("is_probe").alias("probed")
    )
    # Copy the first later candidate into each probed bucket so it can be searched independently.
    next_candidates = (
        buckets.withColumn(
            "at", F.min("earliest").over(preceding_window(keys, desc("slot")))
        )
        .filter("probed AND at IS NOT NULL")
        .selectExpr(*keys, "slot", "at", "at AS offered_at", "false AS is_probe")
    )
    descending_window = cumulative_window([*keys, "slot"], desc("at"), "is_probe")
    combined = union_all([bucketed, next_candidates])
    return combined.withColumn(
        "found_at", F.min("offered_at").over(descending_window)
    ).filter("is_probe")
