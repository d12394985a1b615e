"""Skew-aware joins of results to documents, where one key may account for a third of the rows."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from runrate.functions import ColumnOrName
from runrate.llm.batches import map_groups
from runrate.operators.relational import lookup_join
from runrate.sources.scratch import materialize

MAX_HOT_KEYS = 2000
ROWS_PER_SALT = 100
MAX_SALTS = 1024

# Broadcast the sizes of up to this many large groups. Above that, use a salted shuffle join.
MAX_BROADCAST_GROUPS = 500_000

_PASSTHROUGH_MARKER = ":"


def namespace_columns(input_df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, prefixing the input columns to avoid name collisions now or later."""
    prefixed_names = (
        f"{i}{_PASSTHROUGH_MARKER}{name}" for i, name in enumerate(input_df.columns)
    )
    added_cols = (column.alias(name) for name, column in working_cols.items())
    return input_df.select("*", *added_cols).toDF(*prefixed_names, *working_cols)


def restore_columns(
    namespaced_df: DataFrame, *names: str, **computed_cols: Column
) -> DataFrame:
    """Restore the input columns and append result columns, replacing inputs of the same name."""
    result_cols = {name: col(name) for name in names} | computed_cols
    input_cols = []
    for prefixed_name in namespaced_df.columns:
        _, marker, name = prefixed_name.partition(_PASSTHROUGH_MARKER)
        if marker and name.lower() not in result_cols:
            input_cols.append(col(f"`{prefixed_name.replace('`', '``')}`").alias(name))
    return namespaced_df.select(
        *input_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to mitigate skew.

    ``lookup_df`` must have one row per key, with that key's row count in ``df`` as ``n_rows``.

    The ``MAX_HOT_KEYS`` most frequent keys are salted by the hash of ``salt_by``. Only the hot key
    list is broadcast, and any other key accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    n_salts = least(ceil(col("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = (
        lookup_df.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, n_salts.alias("n_salts"))
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = lookup_join(side_df, broadcast(hot_keys), [key], "left")
        return with_salt_count.withColumn("salt", salt).drop("n_salts")

    salt_count = coalesce("n_salts", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(salt_by), salt_count))
    replicated_lookup_df = add_salt(
        lookup_df, explode(sequence(lit(0), salt_count - 1))
    )
    return lookup_join(salted_df, replicated_lookup_df, [key, "salt"], how).drop("salt")


def assign_tiles(
    members: DataFrame, group_col: str, member_col: str, load: Column
) -> DataFrame:
    """Split groups into bounded-size tiles so that each member pair is compared in exactly one.

    ``load`` is the fraction of a part's capacity that one member uses. Each group is hash-partitioned
    into as many parts as its total load requires, and a ``tile`` is a pair of parts, ``low`` and
    ``high``. Each member is replicated to every tile that includes its ``part``. When the two parts
    differ, callers should only compare pairs with one member from each.
    """
    large_groups = materialize(
        members.groupBy(group_col)
        .agg(
            count("*").alias("n_rows"),
            ceil(F.sum(least(load, lit(1)).cast("decimal(8,7)"))).alias("n_parts"),
        )
        .filter(col("n_parts") > 1)
    )
    if large_groups.count() <= MAX_BROADCAST_GROUPS:
        with_group_size = lookup_join(
            members, broadcast(large_groups), [group_col], "left"
        )
    else:
        with_group_size = salted_lookup(
            members, large_groups, group_col, member_col, "left"
        )
    n_parts = coalesce(col("n_parts").cast("long"), lit(1))
    low = least("part", "other")
    high = greatest("part", "other")
    return (
        with_group_size.withColumn(
            "part", pmod(xxhash64(member_col, group_col), n_parts)
        )
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .withColumn("tile", struct(low.alias("low"), high.alias("high")))
        .select(*members.columns, "part", "tile")
    )


def map_tiles(
    tiles: DataFrame, group_col: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``tile`` of each group.

    A group's tiles are assigned to partitions round-robin, as hashing would spread them unevenly.
    """
    n_partitions = shuffle_partitions(tiles)
    tile_index = F.hash(group_col) + expr(
        "tile.high * (tile.high + 1) DIV 2 + tile.low"
    )
    partition_id = pmod(tile_index, n_partitions).cast("int")
    partitioned = tiles.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    return map_groups(
        partitioned,
        ["task", group_col, "tile"],
        lambda table: func(table.drop("task")),
        schema,
    )
