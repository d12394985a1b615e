"""Tests for connected components and the join helpers that mitigate data skew."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from runrate.llm.components import connected_components
from runrate.llm.joins import assign_tiles, salted_lookup
from runrate.sources.tables import literal_table
from tests.builders import collect_rows, settings
from tests.llm.corpus import groups_of


@pytest.mark.parametrize("task_edges", [150, 10_000])
def test_components_match_with_and_without_graph_contraction(spark, task_edges):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(400)]
    star = [(500, leaf) for leaf in range(501, 800)]
    random_edges = [tuple(rng.sample(range(800, 1000), 2)) for _ in range(90)]
    edges = [*chain, *star, *random_edges, *random_edges]
    edges_df = literal_table(spark, "a long, b long", [*edges, (450, 450)])

    actual = defaultdict(list)
    expected = defaultdict(list)
    for node, root in sorted(collect_rows(connected_components(edges_df, task_edges))):
        actual[root].append(node)
    for node, (min_id, degree) in enumerate(groups_of(range(1000), edges)):
        if degree:
            expected[min_id].append(node)
    assert sorted(actual.values()) == sorted(expected.values())


def test_salted_lookup_distributes_hot_key_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    lookup_df = skewed_df.groupBy("key").agg(count("*").alias("n_rows"))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, no_aqe_conf):
        joined_df = salted_lookup(skewed_df, lookup_df, "key", "id")
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 2 * 30_000 / 20


@pytest.mark.parametrize("max_groups", [0, 10])
def test_tiles_are_bounded_and_cover_each_pair_in_a_group_once(
    spark, monkeypatch, max_groups
):
    monkeypatch.setattr("runrate.llm.joins.MAX_BROADCAST_GROUPS", max_groups)
    members_df = spark.range(203).selectExpr("id", "int(id < 200) AS group")
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, "group", "id", lit(1 / 20)).collect():
        tiles[row.group, *row.tile].append((row.id, row.part))
    pairs = [
        (a, b)
        for (_, low, high), tile_members in tiles.items()
        for (a, a_part), (b, b_part) in combinations(sorted(tile_members), 2)
        if low == high or a_part != b_part
    ]
    assert sorted(pairs) == [
        *combinations(range(200), 2),
        *combinations(range(200, 203), 2),
    ]
    assert max(map(len, tiles.values())) < 70
