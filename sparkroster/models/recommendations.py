"""Skill recommendations based on association rules mined from skill co-occurrence.

A skill's score for an employee is the highest confidence of any rule that leads to it from a skill
they already have. Every basket also includes a null sentinel skill, whose rules provide a
popularity baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkroster.models.traits import is_holdout
from sparkroster.operators.graph import bidirectional_edges
from sparkroster.operators.itemsets import to_baskets, count_items, count_pairs
from sparkroster.operators.joins import join_null_safe, join_salted, join_summary
from sparkroster.sources.storage import materialize, materialize_with_metrics
from sparkroster.sources.tables import read_clean_employees

# Smoothing term added to the antecedent count, so one chance co-occurrence gets a low confidence.
CONFIDENCE_DAMPING = 5
MIN_SKILLS_FOR_HOLDOUT = 3


def collect_skills(records: DataFrame) -> DataFrame:
    """Collect each id's distinct skills into a sorted `items` array, dropping ids with none."""
    return (
        records.select("id", F.explode("skills").alias("skill"))
        .filter(F.isnotnull("skill"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("skill")).alias("items"))
    )


def hold_out_test_skills(employees: DataFrame) -> DataFrame:
    """Remove the last skill of each eligible holdout employee for leave-one-out evaluation."""
    num_skills = F.size("items")
    should_hold_out = is_holdout() & (num_skills >= MIN_SKILLS_FOR_HOLDOUT)
    return employees.withColumn(
        "items", F.slice("items", 1, num_skills - should_hold_out.cast("int"))
    )


def recommend_skills(employees: DataFrame, places: int = 5) -> DataFrame:
    """Return the top `places` new skills per employee, using rules mined from all `items`.

    This is equivalent to scoring every skill for every employee. Because a score is a maximum over
    rules, only the top `places` new skills for each existing skill need to be considered.
    Recommendations are computed once per distinct skill set.
    """
    employees = materialize(employees, "people")
    baskets, metrics = materialize_with_metrics(
        to_baskets(employees, _with_null_skill()),
        "baskets",
        longest=F.max(F.size("items")),
    )
    rules = _mine_association_rules(
        baskets, per_skill=(metrics["longest"] or 0) + places
    )

    top_rules = F.slice("rules", 1, F.size("items") + places)
    candidates = F.sort_array(F.flatten(F.collect_list("leading_rules")))["skill"]
    # Repartition before exploding, so candidates need no shuffle when the rules are broadcast.
    antecedents = baskets.repartition("items").select(
        "items", F.explode("items").alias("held")
    )
    recommendations = (
        join_summary(antecedents, rules, ["held"])
        .select("items", top_rules.alias("leading_rules"))
        .groupBy("items")
        .agg(F.slice(F.array_except(candidates, "items"), 1, places).alias("suggested"))
    )
    return (
        join_salted(
            employees.withColumn("items", _with_null_skill()),
            recommendations,
            ["items"],
        )
        .select("id", F.posexplode("suggested").alias("index", "skill"))
        .select("id", (F.col("index") + 1).alias("place"), "skill")
    )


def _with_null_skill() -> Column:
    return F.array_prepend("items", F.lit(None).cast("string"))


def _mine_association_rules(baskets: DataFrame, per_skill: int) -> DataFrame:
    """Return the top `rules` per antecedent (`held`) as (negated_score, skill), best first."""
    directed_edges = F.inline(bidirectional_edges("first", "second")).alias(
        "held", "skill"
    )
    pairs = (
        count_pairs(baskets).select(directed_edges, "baskets").dropna(subset="skill")
    )
    rank_window = Window.partitionBy("held").orderBy(F.desc("baskets"), "skill")
    top_pairs = pairs.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= per_skill
    )
    confidence = F.col("baskets") / (F.col("holders") + CONFIDENCE_DAMPING)
    rule = F.struct((-confidence).alias("negated_score"), "skill")
    return (
        join_null_safe(
            top_pairs, count_items(baskets).toDF("held", "holders"), ["held"]
        )
        .groupBy("held")
        .agg(F.sort_array(F.collect_list(rule)).alias("rules"))
    )


def skill_recommendations(
    spark: SparkSession, data_dir: str, places: int = 5, hold_out: bool = True
) -> DataFrame:
    """Recommend new skills to each employee based on skill co-occurrence.

    With `hold_out`, one skill is withheld for about 20% of ids so that the hit rate can be measured.
    """
    employees = collect_skills(read_clean_employees(spark, data_dir))
    return recommend_skills(
        hold_out_test_skills(employees) if hold_out else employees, places
    )
