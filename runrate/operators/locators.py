"""Data skipping for selective reads of large stored tables.

A *locator* is a small integer stored alongside a column: the hour bucket of a timestamp, or a hash
bucket of any other value. Files are sorted by their locators, so filters on them can use Parquet
statistics to skip row groups and pages. Spark pushes these predicates down regardless of session
settings, which it doesn't do for timestamp predicates.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod

from runrate.functions import ColumnOrName
from runrate.functions.dates import time_bucket

BUCKET_BITS = 14
MAX_RANGES = 64

_SUFFIX = "_locator"


def with_locators(df: DataFrame, *columns: str) -> DataFrame:
    """Add a locator for each of the given columns."""
    return df.withColumns(
        {column + _SUFFIX: _locator_expr(df, column) for column in columns}
    )


def locator_names(df: DataFrame) -> list[str]:
    """Return the names of the locator columns."""
    return [name for name in df.columns if name.endswith(_SUFFIX)]


def located_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that have a locator."""
    return [name.removesuffix(_SUFFIX) for name in locator_names(df)]


def drop_locators(df: DataFrame) -> DataFrame:
    """Drop the internal locator columns."""
    return df.drop(*locator_names(df))


def sort_by_locators(df: DataFrame) -> DataFrame:
    """Z-order each partition by its hash buckets, so that filters on any of them can skip data.

    Hour buckets are secondary sort keys: rows arrive in time order, so files already differ by hour.
    """
    hashed_columns = [
        column for column in located_columns(df) if not _is_timestamp(df, column)
    ]
    bit_exprs = (
        f"shiftleft(bigint(getbit({column}{_SUFFIX}, {bit})), {bit * len(hashed_columns) + index})"
        for bit in range(BUCKET_BITS)
        for index, column in enumerate(hashed_columns)
    )
    z_order_keys = [expr(" | ".join(bit_exprs))] if hashed_columns else []
    return df.sortWithinPartitions(*z_order_keys, *locator_names(df))


def build_pruning_filter(lookup_df: DataFrame, *columns: str) -> Column:
    """Build a predicate for stored rows that may match a row of ``lookup_df`` on ``columns``.

    Collects the distinct locators to the driver; the bucket count and calendar bound their number.
    """
    locator_sets = lookup_df.select(
        *(collect_set(_locator_expr(lookup_df, column)) for column in columns)
    ).first()
    return reduce(
        and_,
        (
            _build_range_filter(name + _SUFFIX, sorted(values))
            for name, values in zip(columns, locator_sets)
        ),
    )


def build_since_filter(column: str, timestamp: Column) -> Column:
    """Build a predicate for stored rows whose ``column`` is at or after a literal ``timestamp``."""
    return (col(column + _SUFFIX) >= _hour_bucket(timestamp)) & (
        col(column) >= timestamp
    )


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "timestamp"


def _hour_bucket(timestamp: ColumnOrName) -> Column:
    return time_bucket(timestamp, timedelta(hours=1)).cast("int")


def _locator_expr(df: DataFrame, column: str) -> Column:
    if _is_timestamp(df, column):
        return _hour_bucket(column)
    return pmod(F.hash(col(column).cast("string")), lit(2**BUCKET_BITS))


def _build_range_filter(locator: str, values: Sequence[int]) -> Column:
    """Build a predicate covering sorted ``values`` with at most ``MAX_RANGES`` ranges.

    Splits at the widest gaps. A large batch has no gaps wide enough to skip data, so gets one range.
    """
    if not values:
        return lit(False)
    gap_threshold = 1 + (values[-1] - values[0]) // (8 * MAX_RANGES)
    candidate_gaps = [(a, b) for a, b in pairwise(values) if b - a > gap_threshold]
    widest_gaps = nlargest(
        MAX_RANGES - 1, candidate_gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted(
        [values[0], *(bound for gap in widest_gaps for bound in gap), values[-1]]
    )
    range_exprs = (
        f"{locator} >= {a} AND {locator} <= {b}"
        for a, b in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(range_exprs))
