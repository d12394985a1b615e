"""Root resolution for parent-child hierarchies.

Both operators use pointer jumping: every pass replaces a node's ancestor with that ancestor's
ancestor, so a chain of n links takes log2(n) passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    log2,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from runrate.operators.relational import lookup_join, union_all
from runrate.sources.scratch import materialize


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of every node in a forest of any size and shape.

    The input has a unique ``node``, its ``weight`` and its ``parent``: another node, or null for a
    root. ``subtree`` is the total weight of a node and its descendants. Nodes in or below a cycle
    get a null ``root``, ``depth`` and ``subtree``. The input is read twice.
    """
    links_df = materialize(
        nodes_df.filter("parent IS NOT NULL").selectExpr(
            "node",
            "weight",
            "weight AS subtree",
            "parent AS ancestor",
            "1 AS depth",
            "false AS arrived",
        )
    )
    previous_count = None
    unresolved_count = links_df.count()
    # If a pass resolves no nodes, the remaining nodes can never reach a root.
    while unresolved_count not in (0, previous_count):
        links_df = materialize(_jump_pointers(links_df))
        previous_count = unresolved_count
        unresolved_count = links_df.filter("NOT arrived").count()

    descendants_df = links_df.filter("arrived").selectExpr(
        "node", "weight", "ancestor AS root", "depth", "subtree"
    )
    descendant_weights_df = descendants_df.groupBy(col("root").alias("node")).agg(
        F.sum("weight").alias("below")
    )
    roots_df = (
        nodes_df.filter("parent IS NULL")
        .join(descendant_weights_df, "node", "left")
        .selectExpr(
            "node",
            "weight",
            "node AS root",
            "0 AS depth",
            "weight + coalesce(below, 0) AS subtree",
        )
    )
    return union_all(
        [
            roots_df,
            descendants_df,
            links_df.filter("NOT arrived").select("node", "weight"),
        ]
    )


def find_roots_per_key(nodes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the ``depth`` and ``root_value`` of every node in many small forests, in one shuffle.

    Each key has an acyclic forest of rows with a ``node``, its ``parent`` (null for a root)
    and a ``value``. A forest is resolved within one array, so its size must be bounded, for
    example because its nodes are calendar days.
    """
    members = col("members")
    forests_df = nodes_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("node", "parent", "value"))).alias("members"),
        sort_array(collect_list("node")).alias("nodes"),
    )

    def build_link(member: Column) -> Column:
        ancestor_index = (
            array_position("nodes", coalesce(member.parent, member.node)) - 1
        )
        depth = member.parent.isNotNull().cast("int")
        return struct(
            ancestor_index.cast("int").alias("ancestor"), depth.alias("depth")
        )

    def jump_links(links: Column, _: Column) -> Column:
        def advance_link(link: Column) -> Column:
            return links[link.ancestor].withField(
                "depth", link.depth + links[link.ancestor].depth
            )

        return transform(links, advance_link)

    def build_result(member: Column, link: Column) -> Column:
        root_value = members[link.ancestor].value.alias("root_value")
        return struct(member.node.alias("node"), link.depth.alias("depth"), root_value)

    passes = array_repeat(lit(0), ceil(log2(size(members))).cast("int"))
    links = aggregate(passes, transform(members, build_link), jump_links)
    return forests_df.select(*keys, inline(zip_with(members, links, build_result)))


def _jump_pointers(links_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, doubling each unresolved node's distance to its ancestor.

    When ancestors are n links away, ``subtree`` covers the descendants fewer than n links below a
    node. Adding it to the ancestor's total extends that coverage to 2n without double counting.
    """
    unresolved_df = links_df.filter("NOT arrived")
    ancestor_links_df = links_df.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, arrived) AS next"
    )
    # Roots have no link row, so an unmatched ancestor is the root.
    advanced_df = lookup_join(
        unresolved_df, ancestor_links_df, ["ancestor"], "left"
    ).selectExpr(
        "node",
        "weight",
        "subtree",
        "coalesce(next.ancestor, ancestor) AS ancestor",
        "depth + coalesce(next.depth, 0) AS depth",
        "coalesce(next.arrived, true) AS arrived",
    )
    propagated_weights_df = unresolved_df.groupBy(col("ancestor").alias("node")).agg(
        F.sum("subtree").alias("received")
    )
    return (
        advanced_df.unionByName(links_df.filter("arrived"))
        .join(propagated_weights_df, "node", "left")
        .withColumn("subtree", expr("subtree + coalesce(received, 0)"))
        .drop("received")
    )
