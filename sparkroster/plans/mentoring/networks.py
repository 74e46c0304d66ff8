"""Graph analysis of recorded mentorships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.operators.components import connected_components
from sparkroster.operators.graph import resolve_roots
from sparkroster.operators.grouping import last_per_key
from sparkroster.sources.tables import read_table


def trace_mentor_chains(links: DataFrame) -> DataFrame:
    """Return each mentee's current mentor, root mentor, depth and cycle flag.

    If a mentee has several open links, use the latest by `started_on`, then by `link_id`.
    """
    open_links = links.filter(
        F.isnull("ended_on") & (F.col("mentee_id") != F.col("mentor_id"))
    )
    current = last_per_key(
        open_links.drop("ended_on"), ["mentee_id"], ["started_on", "link_id"]
    )
    return resolve_roots(
        current.select("mentee_id", "mentor_id").toDF("node", "parent")
    ).select(
        F.col("node").alias("mentee_id"),
        F.col("parent").alias("mentor_id"),
        F.col("root").alias("top_mentor_id"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("in_loop"),
    )


def mentor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mentee's current mentor chain to its root and flag cycles."""
    return trace_mentor_chains(read_table(spark, data_dir, "mentor_links"))


def find_mentoring_networks(links: DataFrame) -> DataFrame:
    """Return the smallest id and the size of each linked employee's connected component.

    Links with a null mentee or mentor id are ignored.
    """
    edges = links.select("mentee_id", "mentor_id").dropna().toDF("a", "b")
    return connected_components(edges).toDF("employee_id", "network_id", "network_size")


def mentoring_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees into networks connected by past or present mentorships."""
    return find_mentoring_networks(read_table(spark, data_dir, "mentor_links"))
