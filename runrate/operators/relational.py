"""Helpers for unions, joins, ranking and window frames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from runrate.functions import ColumnOrName

# Maximum number of rows that ``split_by_bloom_filter`` broadcasts. Each row holds two integers.
KEY_MASKS = 2**21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    The join is null-safe. Spark broadcasts ``lookup_df`` if it is small enough; otherwise adaptive
    query execution (AQE) splits the skewed partitions of ``df``. AQE only does so when both sides
    come directly from a shuffle, which is not true of a plain join to a freshly aggregated table.
    Null-safe keys are hashed differently from grouping keys, so this join always qualifies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_hash(
    df: DataFrame, columns: Sequence[str], hashes: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep or drop the rows whose ``xxhash64`` of ``columns`` is in ``hashes.hash``.

    Matching by hash shuffles eight bytes instead of a long key. Hash collisions can cause false
    positives, so callers group the matches by their actual values. ``hashes`` should be
    materialized; Spark cannot split a skewed hash if they come directly from an aggregation.
    """
    row_hash = xxhash64(*(col(f"searched.{column}").outer() for column in columns))
    # Spark pushes a subquery below projections and generators before rewriting it as a join.
    has_match = hashes.filter(col("hash") == row_hash).exists()
    return df.alias("searched").filter(has_match if keep else ~has_match)


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    Each key in ``keys_df`` sets four bits in one of ``KEY_MASKS`` masks, which are broadcast as a
    Bloom filter. There are no false negatives. False positives occur, more often beyond about ten
    million keys, so callers join or group the first result by its actual keys. Matching is null-safe.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    slot = pmod(key_hash, lit(KEY_MASKS))
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(40, 64, 6)
    )
    bit_flags = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_flags)

    masks = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(key_mask).alias("_mask"))
    joined = df.join(broadcast(masks), slot == col("_slot"), "left")
    may_match = coalesce("_mask", lit(0)).bitwiseAND(key_mask) == key_mask
    return joined.filter(may_match).drop(*masks.columns), joined.filter(
        ~may_match
    ).drop(*masks.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in a ``place`` column.

    For ``n`` up to 1000, Spark applies the limit in every input partition before the shuffle,
    so a large group only shuffles each partition's top rows.
    """
    row_number = F.row_number().over(ordered_window(keys, *order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def ordered_window(keys: Sequence[ColumnOrName], *order_by: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted by ``order_by``."""
    return Window.partitionBy(*keys).orderBy(*order_by)


def cumulative_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return a window over the group's rows up to and including the current row."""
    return ordered_window(keys, *order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return a window over the group's rows that precede the current row."""
    return ordered_window(keys, *order_by).rowsBetween(Window.unboundedPreceding, -1)
