"""Exact medians and cumulative cutoffs for groups that are too large to sort in one task.

Values are counted in a histogram with logarithmic bands. Running totals identify the band that
contains the cutoff, and only that band is refined: into narrower bands while it is still large,
then by distinct value. Every pass is an aggregation, so no group is shuffled to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    when,
)

from runrate.operators.relational import first_per_group, lookup_join, cumulative_window
from runrate.sources.scratch import materialize

MAX_BAND_ROWS = 1_000_000

# Bands per doubling of the value. At the finest resolution, a band spans a few thousand doubles.
_RESOLUTIONS = (2.0**4, 2.0**16, 2.0**28, 2.0**40)

_POSITION_COLUMNS = ("goal", "rows_above", "weight_above", "group_rows", "group_weight")


def find_cutoffs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    goals: Mapping[str, Column],
    weight: Column | None = None,
    max_band_rows: int = MAX_BAND_ROWS,
) -> DataFrame:
    """Find where each goal is first met, scanning each group's positive values in descending order.

    ``weight`` is an aggregate that can be summed exactly, by default the row count. A goal is a
    monotonic condition (once true, it stays true) on ``rows_so_far``, ``weight_so_far``,
    ``group_rows`` and ``group_weight``. The result has one row per group and ``goal`` with

    - the cutoff ``value``, and ``band_rows`` and ``band_weight`` for the rows equal to it,
    - ``rows_above`` and ``weight_above`` for the rows with a larger value,
    - ``group_rows`` and ``group_weight`` for the whole group.

    No task sorts more than ``max_band_rows`` values of one group. The input is scanned repeatedly.
    """
    band_aggs = (
        count("*").alias("band_rows"),
        (count("*") if weight is None else weight).alias("band_weight"),
    )

    def compute_band(resolution: float) -> Column:
        return floor(log2(value_col) * resolution)

    def refine_bands(cutoffs: DataFrame, band: Column, finer_band: Column) -> DataFrame:
        candidates = lookup_join(df.withColumn("band", band), cutoffs, [*keys, "band"])
        histogram = candidates.groupBy(
            *keys, *_POSITION_COLUMNS, finer_band.alias("band")
        ).agg(*band_aggs)
        return _find_cutoff_band(histogram, keys, goals)

    band, group_window = compute_band(_RESOLUTIONS[0]), Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, band.alias("band"))
        .agg(*band_aggs)
        .withColumns(
            {
                "rows_above": lit(0),
                "weight_above": lit(0),
                "group_rows": F.sum("band_rows").over(group_window),
                "group_weight": F.sum("band_weight").over(group_window),
            }
        )
        .withColumn("goal", explode(lit(list(goals))))
    )
    cutoffs = materialize(_find_cutoff_band(histogram, keys, goals))
    for finer_band in map(compute_band, _RESOLUTIONS[1:]):
        if cutoffs.filter(col("band_rows") > max_band_rows).isEmpty():
            break
        cutoffs, band = materialize(refine_bands(cutoffs, band, finer_band)), finer_band
    return refine_bands(cutoffs, band, col(value_col)).withColumnRenamed(
        "band", "value"
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_band_rows: int = MAX_BAND_ROWS,
) -> DataFrame:
    """Return each group's ``median`` of positive values, averaging the middle two for even counts."""
    median_goals = {
        "upper": expr("2 * rows_so_far >= group_rows"),
        "lower": expr("2 * rows_so_far > group_rows"),
    }
    cutoffs = find_cutoffs(
        df, keys, value_col, median_goals, max_band_rows=max_band_rows
    )
    return cutoffs.groupBy(*keys).agg(avg("value").alias("median"))


def _find_cutoff_band(
    histogram: DataFrame, keys: Sequence[str], goals: Mapping[str, Column]
) -> DataFrame:
    """Return the highest band whose running totals meet each goal, with the totals above it."""
    goal_keys = [*keys, "goal"]
    descending_window = cumulative_window(goal_keys, desc("band"))
    running_totals = histogram.withColumns(
        {
            "rows_so_far": col("rows_above")
            + F.sum("band_rows").over(descending_window),
            "weight_so_far": col("weight_above")
            + F.sum("band_weight").over(descending_window),
        }
    )
    is_goal_met = coalesce(
        *(when(col("goal") == name, goal) for name, goal in goals.items())
    )
    return first_per_group(
        running_totals.filter(is_goal_met), goal_keys, [desc("band")]
    ).selectExpr(
        *goal_keys,
        "band",
        "band_rows",
        "band_weight",
        "rows_so_far - band_rows AS rows_above",
        "weight_so_far - band_weight AS weight_above",
        "group_rows",
        "group_weight",
    )
