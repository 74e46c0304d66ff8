"""Skill co-occurrence and frequent itemset mining."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import skill_set
from sparkroster.functions.numbers import sum_or_zero
from sparkroster.operators.itemsets import (
    to_baskets,
    count_items,
    count_pairs,
    frequent_itemsets,
)
from sparkroster.operators.joins import join_null_safe
from sparkroster.sources.storage import materialize_with_metrics
from sparkroster.sources.tables import read_clean_employees


def _materialize_skill_sets(records: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize distinct skill sets as baskets and return them with record count metrics.

    The `records` metric counts all records; `skilled` counts those with at least one skill.
    """
    return materialize_with_metrics(
        to_baskets(records, skill_set()),
        "baskets",
        records=sum_or_zero("copies"),
        skilled=sum_or_zero(F.when(F.size("items") > 0, F.col("copies"))),
    )


def compute_skill_pair_lift(records: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and `lift` for each pair of skills."""
    baskets, metrics = _materialize_skill_sets(records)
    skill_counts = count_items(baskets)
    count_product = F.col("holders_a").cast("double") * F.col("holders_b")
    pairs = count_pairs(baskets).toDF("skill_a", "skill_b", "pair_count")
    pairs = join_null_safe(
        pairs, skill_counts.toDF("skill_a", "holders_a"), ["skill_a"]
    )
    pairs = join_null_safe(
        pairs, skill_counts.toDF("skill_b", "holders_b"), ["skill_b"]
    )
    lift = F.col("pair_count") * float(metrics["skilled"]) / count_product
    return pairs.select("skill_a", "skill_b", "pair_count", lift.alias("lift"))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skill pair co-occurrence counts and lift for the clean employee records."""
    return compute_skill_pair_lift(read_clean_employees(spark, data_dir))


def find_frequent_skill_sets(
    records: DataFrame, min_holders: int, support_denominator: int, max_size: int
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` skills.

    Each must occur in at least `min_holders` records and have a support of at least
    `1 / support_denominator`.
    """
    baskets, metrics = _materialize_skill_sets(records)
    min_support_count = max(
        min_holders, math.ceil(metrics["records"] / support_denominator)
    )
    return frequent_itemsets(baskets, min_support_count, max_size).select(
        F.col("itemset").alias("skill_set"),
        F.size("itemset").alias("set_size"),
        F.col("baskets").alias("holder_count"),
        F.try_divide("baskets", F.lit(metrics["records"])).alias("support"),
    )


def frequent_skill_sets(
    spark: SparkSession,
    data_dir: str,
    min_holders: int = 5,
    one_in: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent employee skill combinations, with a minimum support of `1 / one_in`."""
    records = read_clean_employees(spark, data_dir)
    return find_frequent_skill_sets(records, min_holders, one_in, max_size)
