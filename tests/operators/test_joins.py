"""Joins are null-safe and stay balanced when the join key is skewed."""

import re

import pytest
from pyspark.sql import functions as F

from sparkroster.operators.joins import join_null_safe, join_salted, join_summary
from sparkroster.sources.storage import materialize, create_small_df
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_executed_plan, get_initial_plan


def test_null_key_matches_null_but_not_empty_string(spark):
    df = create_small_df(spark, [("a",), ("",), (None,)], "key string")
    lookup_df = create_small_df(spark, [("a", 1), (None, 2)], "key string, found int")
    assert_rows_equal(
        join_null_safe(df, lookup_df, ["key"], "left"),
        [("a", 1), ("", None), (None, 2)],
    )


def test_aqe_skew_join_applies_between_aggregations_on_the_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = session.range(30_000, numPartitions=8).withColumn("key", key)
    joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(shuffling_spark, how):
    keys = [7] * 100 + [None] * 60 + [1000] * 60 + list(range(80))
    df = create_small_df(
        shuffling_spark, [(key,) for key in keys], "key bigint"
    ).repartition(5)
    lookup_rows = [(key, 1) for key in (None, 7, 7, *range(40))]
    lookup_df = create_small_df(shuffling_spark, lookup_rows, "key int, found int")
    assert_rows_equal(
        join_salted(df, lookup_df, ["key"], how),
        join_null_safe(df, lookup_df, ["key"], how),
    )


@pytest.mark.parametrize("flood", ["equal_rows", "different_rows_in_one_file"])
def test_salting_spreads_hot_key_across_partitions(shuffling_spark, flood):
    key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0)
    df = shuffling_spark.range(10_000, numPartitions=24).withColumn("key", key)
    df = df.drop("id") if flood == "equal_rows" else materialize(df.coalesce(1), "rows")
    joined_df = join_salted(df, df.select("key").distinct(), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000
    assert max(partition_sizes) < 6000


def test_summary_is_broadcast_only_below_the_threshold(spark, shuffling_spark):
    def get_join_nodes(session):
        df = session.range(100).withColumn("key", F.col("id") % 3)
        plan = get_initial_plan(
            join_summary(df, df.groupBy("key").count(), ["key"], "left")
        )
        return re.findall(r"\w+Join .*", plan)

    [summary_join] = get_join_nodes(spark)
    assert summary_join.startswith("BroadcastHashJoin")
    summary_join, *hot_bucket_joins = get_join_nodes(shuffling_spark)
    assert summary_join.startswith("SortMergeJoin")
    assert "_salt" in summary_join
    assert ["[_bucket#" in join for join in hot_bucket_joins] == [True, True]
