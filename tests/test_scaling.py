"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from runrate.catalog import JOBS
from runrate.models.staging import stage_subscriptions
from runrate.operators.relational import filter_by_hash, lookup_join, top_n_per_group
from runrate.sources.deliveries import select_malformed, parse_lines, select_well_formed
from runrate.sources.scratch import materialize
from runrate.sources.tables import read_table
from tests.builders import physical_plan, settings

# Make adaptive query execution (AQE) treat a few kilobytes as it would treat gigabytes.
LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload")


def test_fact_has_no_joins_and_aggregates_before_shuffle(spark, small_dir):
    plan = physical_plan(JOBS["monthly_arr_fact"](spark, small_dir))
    assert "Join" not in plan
    first_shuffle = plan.rindex("Exchange hashpartitioning")
    assert "partial_sum" in plan[first_shuffle:].splitlines()[1]
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("explode(sequence") < plan.index("Exchange")


def test_fact_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = physical_plan(JOBS["monthly_arr_fact"](spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert set(scanned_columns) == {
        "account_id",
        "subscription_start_date",
        "subscription_end_date",
        "subscription_arr_usd",
    }
    assert "GreaterThanOrEqual(subscription_arr_usd,0.0)" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partitions(spark, skewed, how):
    with settings(spark, LARGE_DATA_SPARK_CONF):
        joined_df = lookup_join(
            skewed, skewed.filter("key % 2 = 0").groupBy("key").count(), ["key"], how
        )
        totals_df = joined_df.groupBy("key").agg(F.sum(length("payload")))
        totals_df.collect()
        assert "skew=true" in physical_plan(totals_df)


@pytest.mark.parametrize("keep", [True, False])
def test_hash_filter_runs_before_explode_and_splits_skewed_partitions(
    spark, skewed, keep
):
    hashes_df = materialize(
        spark.range(0, 90_000, 2).selectExpr("id AS key", "xxhash64(id) AS hash")
    )
    with settings(spark, LARGE_DATA_SPARK_CONF):
        filtered_df = filter_by_hash(
            skewed.selectExpr("*", "explode(array(1))"), ["key"], hashes_df, keep
        )
        assert {row.key % 2 for row in filtered_df.collect()} == {0 if keep else 1}
    plan = physical_plan(filtered_df)
    assert plan.index("Generate") < plan.index("skew=true")


def test_filtering_parsed_lines_does_not_repeat_parsing(spark, small_dir):
    parsed_df = parse_lines(read_table(spark, small_dir, "subscription_csv_lines"))
    assert physical_plan(select_malformed(parsed_df)).count("regexp_extract_all") == 1
    assert (
        physical_plan(stage_subscriptions(select_well_formed(parsed_df))).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_top_n_applies_group_limit_before_shuffle(skewed):
    plan = physical_plan(top_n_per_group(skewed, ["key"], ["payload"], 10))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "name", ["arr_by_segment_rollup", "survival_curve", "unknown_accounts"]
)
def test_accounts_table_broadcast_is_not_forced(spark, small_dir, name):
    with settings(spark, LARGE_DATA_SPARK_CONF):
        assert "Broadcast" not in physical_plan(JOBS[name](spark, small_dir))
