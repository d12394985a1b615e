"""Build duplicate groups from similarity links using connected components.

Each node is a distinct text or vector, identified by its ``digest``. Exact duplicates are never
compared pairwise, and each task emits only link counts and a spanning forest of the links it finds.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from runrate.llm.batches import map_groups
from runrate.llm.joins import map_tiles, salted_lookup
from runrate.sources.scratch import materialize

MAX_EDGES_PER_TASK = 500_000


def link_tiles(
    tiles: DataFrame, group_col: str, link_func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``link_func`` to each tile of each group. It must return ``summarize_links`` output."""
    return map_tiles(
        tiles, group_col, link_func, "digest binary, anchor binary, n_links long"
    )


def summarize_links(contents: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Aggregate links between rows of ``contents`` (``digest``, ``n_rows``) by digest.

    Each linked digest gets the number of rows it links to (``n_links``) and the root of its local
    component (``anchor``).
    """
    n_rows = contents["n_rows"].to_numpy()
    n_nodes = len(contents)
    n_links = np.bincount(a, n_rows[b], n_nodes) + np.bincount(b, n_rows[a], n_nodes)
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "digest": contents["digest"].take(linked),
            "anchor": contents["digest"].take(_find_roots(n_nodes, a, b)[linked]),
            "n_links": n_links[linked].astype(np.int64),
        }
    )


def get_join_sides(tile: pa.Table) -> np.ndarray:
    """Label each row of a tile with a join side. Only rows on different sides are compared."""
    parts = tile["tile"][0].as_py()
    return (
        np.arange(len(tile))
        if parts["low"] == parts["high"]
        else tile["part"].to_numpy()
    )


def assign_duplicate_groups(contents: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add duplicate group columns to ``contents`` (``digest``, ``n_rows``, ``first_id``).

    ``n_links`` counts the other rows linked to a row with this digest, including exact duplicates.
    ``component_id`` is the smallest id in the group, and ``leads`` marks one digest with that id
    as the group's representative.
    """
    summaries = materialize(summaries)
    components = connected_components(
        summaries.selectExpr("digest AS a", "anchor AS b")
    )
    link_counts = summaries.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    members = materialize(
        components.withColumnRenamed("node", "digest")
        .join(link_counts, "digest")
        .join(contents.select("digest", "first_id"), "digest")
    )
    sort_key = struct(isnull("first_id"), "first_id", "digest")
    leaders = members.groupBy("root").agg(
        F.min(sort_key).alias("leader"), count("*").alias("n_rows")
    )
    with_leader = salted_lookup(members, leaders, "root", "digest").select(
        "digest", "n_links", "leader"
    )
    return materialize(
        contents.join(with_leader, "digest", "left").select(
            *contents.columns,
            (coalesce("n_links", lit(0)) + col("n_rows") - 1).alias("n_links"),
            coalesce("leader.first_id", "first_id").alias("component_id"),
            (coalesce("leader.digest", "digest") == col("digest")).alias("leads"),
        )
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to the ``root`` of its connected component.

    Uses randomised contraction: each node is relabelled to the lowest-hash node among itself and
    its neighbours. Each round removes a constant fraction of the nodes, even in long chains. Once
    at most ``max_edges_per_task`` edges remain, a single task resolves them.
    Self-loops are ignored, and ``edges`` is evaluated multiple times.
    """
    edges = edges.filter(col("a") != col("b"))
    label_history: list[DataFrame] = []
    while edges.count() > max_edges_per_task:
        labels = materialize(_find_min_neighbours(edges, seed=len(label_history)))
        label_history.append(labels)
        edges = materialize(_relabel_edges(edges, labels))

    node_type = edges.schema["a"].dataType.simpleString()
    remaining_edges = edges.withColumn("group", lit("rest"))
    roots = map_groups(
        remaining_edges,
        ["group"],
        _resolve_components_locally,
        f"node {node_type}, root {node_type}",
    )
    for labels in reversed(label_history):
        label_counts = labels.groupBy("name").agg(count("*").alias("n_rows"))
        label_roots = label_counts.join(
            materialize(roots).withColumnRenamed("node", "name"), "name", "left"
        )
        with_root = salted_lookup(
            labels.select("node", "name"), label_roots, "name", "node"
        )
        roots = with_root.select("node", coalesce("root", "name").alias("root"))
    return roots


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    priorities = (
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("name"))
        for endpoint in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*priorities).alias("lot")
    )
    min_neighbour = F.min("lot")["name"]
    return endpoints.groupBy("node").agg(
        min_neighbour.alias("name"), count("*").alias("n_rows")
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint, other in ("ab", "ba"):
        labelled = salted_lookup(
            edges, labels.withColumnRenamed("node", endpoint), endpoint, other
        )
        edges = labelled.select(col("name").alias(endpoint), other)
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _resolve_components_locally(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    nodes, (a, b) = endpoints.dictionary, endpoints.indices.to_numpy().reshape(2, -1)
    return pa.table({"node": nodes, "root": nodes.take(_find_roots(len(nodes), a, b))})


def _find_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorised union-find."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
