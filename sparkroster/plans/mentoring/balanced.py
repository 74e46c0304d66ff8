"""Capacity-constrained matching of underperformers to mentors on shared attributes.

Each mentor has a fixed number of slots. Mentees are matched to slots on any shared skill, first
within their department and then company-wide. They fall back to matching on department or location
only when no such slot remains. Every tier prefers mentors at the same location.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkroster.functions import employee
from sparkroster.operators.grouping import last_per_key
from sparkroster.operators.pairing import blocking_keys, match_requests_to_offers
from sparkroster.plans.quality.duplicates import RECENCY_ORDER
from sparkroster.rules import DEFAULT_RULES, Rules
from sparkroster.sources.outputs import publish
from sparkroster.sources.storage import materialize
from sparkroster.sources.tables import read_clean_employees

DEFAULT_CAPACITY = 4
_MATCH_COLUMNS = ("department", "location")


def match_mentors(
    records: DataFrame, capacity: int = DEFAULT_CAPACITY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per underperformer with their mentor, shared attributes and mentor load.

    An employee's latest record determines their role. Each mentor gets at most `capacity`
    mentees; the mentor columns are null for unmatched mentees.
    """
    if capacity < 1:
        raise ValueError("a mentor needs room for at least one mentee")
    participants = materialize(_people(records, rules), "people")
    slot_numbers = F.sequence(
        F.lit(1), F.when(F.col("is_offer"), capacity).otherwise(1)
    )
    # Fill lower-numbered slots first to balance the load across mentors.
    slots = participants.withColumn("precedence", F.explode(slot_numbers)).withColumn(
        "ticket", F.struct("id", "precedence")
    )
    pairs = match_requests_to_offers(slots, _build_match_tiers()).select(
        F.col("request.id").alias("id"), F.col("offer.id").alias("mentor_id")
    )
    mentors = participants.filter("is_offer").select(
        F.col("id").alias("mentor_id"),
        F.struct("skills", *_MATCH_COLUMNS).alias("mentor"),
    )
    mentor_load = F.count("*").over(Window.partitionBy("mentor_id")).cast("int")
    matches = pairs.withColumn("mentor_load", mentor_load).join(mentors, "mentor_id")

    def is_same_as_mentor(column: str) -> Column:
        is_equal = F.nvl(F.col(column) == F.col(f"mentor.{column}"), F.lit(False))
        return F.when(F.isnotnull("mentor_id"), is_equal).alias(f"same_{column}")

    return (
        participants.filter("NOT is_offer")
        .join(matches, "id", "left")
        .select(
            F.col("id").alias("mentee_id"),
            *_MATCH_COLUMNS,
            "mentor_id",
            F.array_intersect("skills", "mentor.skills").alias("shared_skills"),
            *map(is_same_as_mentor, _MATCH_COLUMNS),
            "mentor_load",
        )
    )


def _people(records: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per mentor (`is_offer`) or mentee with the attributes used for matching."""
    is_offer = F.when(employee.is_underperformer(rules), False).when(
        employee.is_high_performer(rules), True
    )
    profile = F.struct(
        employee.department(), employee.location(), employee.skill_set().alias("skills")
    )
    profiles = records.select(
        "id",
        *RECENCY_ORDER,
        is_offer.alias("is_offer"),
        F.when(is_offer.isNotNull(), profile).alias("profile"),
    )
    return (
        last_per_key(profiles, ["id"], [*RECENCY_ORDER, "is_offer"])
        .filter(F.isnotnull("is_offer"))
        .select("id", "is_offer", "profile.*")
    )


def _build_match_tiers() -> list[list[Column]]:
    """Build the blocking keys for each match tier, from most to least specific."""
    department, location, skills = map(F.col, (*_MATCH_COLUMNS, "skills"))
    return [
        [
            blocking_keys(department, location, any_of=skills),
            blocking_keys(department, any_of=skills),
        ],
        [blocking_keys(location, any_of=skills), blocking_keys(any_of=skills)],
        [
            blocking_keys(department, location),
            blocking_keys(department),
            blocking_keys(location),
        ],
    ]


def balanced_mentor_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Publish underperformers' mentors by skill, department and location, subject to `capacity`."""
    matches = match_mentors(read_clean_employees(spark, data_dir), capacity)
    return publish(matches, "mentor_matches", output_dir)
