"""Per-skill mentor matching for underperformers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkroster.functions.employee import is_high_performer, is_underperformer
from sparkroster.operators.joins import join_summary
from sparkroster.operators.records import with_department
from sparkroster.rules import DEFAULT_RULES, Rules
from sparkroster.sources.storage import materialize
from sparkroster.sources.tables import read_clean_employees

_POOL_KEYS = ("department", "skill")


def match_mentors_by_skill(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each underperformer to the top high performer per department and skill.

    To avoid joining mentees to every candidate, each pool is aggregated to its size and top two
    candidates. The runner-up is used when the top candidate is the mentee.
    """
    is_mentee = is_underperformer(rules)
    is_mentor = is_high_performer(rules)
    employee_skills = materialize(
        with_department(records)
        .filter(is_mentee | is_mentor)
        .withColumn("skill", F.explode("skills"))
        .dropna(subset=_POOL_KEYS)
        .groupBy(*_POOL_KEYS, "id")
        .agg(
            F.bool_or(is_mentee).alias("is_mentee"),
            F.max(F.when(is_mentor, F.col("projects_completed"))).alias(
                "mentor_projects"
            ),
        ),
        "holders",
    )
    is_candidate = F.isnotnull("mentor_projects")
    pools = _summarize_pools(employee_skills.filter(is_candidate))
    mentor_id = F.when(F.col("best") == F.col("id"), F.col("runner_up")).otherwise(
        F.col("best")
    )
    return join_summary(
        employee_skills.filter("is_mentee"), pools, _POOL_KEYS, "left"
    ).select(
        F.col("id").alias("mentee_id"),
        *_POOL_KEYS,
        mentor_id.alias("mentor_id"),
        (F.coalesce("pool_size", F.lit(0)) - is_candidate.cast("int")).alias(
            "candidate_count"
        ),
    )


def _summarize_pools(candidates: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*_POOL_KEYS).orderBy(
        F.desc("mentor_projects"), "id"
    )
    top_candidates = (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2)
        .groupBy(*_POOL_KEYS)
        .agg(
            F.max(F.when(F.col("place") == 1, F.col("id"))).alias("best"),
            F.max(F.when(F.col("place") == 2, F.col("id"))).alias("runner_up"),
        )
    )
    pool_sizes = candidates.groupBy(*_POOL_KEYS).agg(F.count("*").alias("pool_size"))
    return top_candidates.join(pool_sizes, list(_POOL_KEYS))


def skill_mentor_match(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the top high performer in the same department for each underperformer's skills."""
    return match_mentors_by_skill(read_clean_employees(spark, data_dir), rules)
