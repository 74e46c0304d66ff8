"""Mentor workload metrics and mentor link validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkroster.plans.quality.validation import count_violations
from sparkroster.sources.tables import read_table

# Sentinel end day for open links, in days since the Unix epoch; later than any valid date.
_OPEN_END_DAY = 2**32


def link_rules() -> dict[str, Column]:
    """Return link validation rules by name: true on pass, false on fail, null if not applicable."""
    return {
        "has_mentee": F.isnotnull("mentee_id"),
        "has_mentor": F.isnotnull("mentor_id"),
        "has_start": F.isnotnull("started_on"),
        "joins_two_people": F.col("mentee_id") != F.col("mentor_id"),
        "ends_after_start": F.col("ended_on") >= F.col("started_on"),
    }


def mentor_link_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete or inconsistent mentor links."""
    return count_violations(read_table(spark, data_dir, "mentor_links"), link_rules())


def list_mentorships(links: DataFrame) -> DataFrame:
    """Merge each mentor-mentee pair's overlapping links into `[start_day, stop_day)` intervals.

    Bounds are days since the Unix epoch, and each link spans at least one day. A link with no start
    date is treated as active only on the day before its end, or as currently active if it is open.
    """
    is_valid = (F.col("mentee_id") != F.col("mentor_id")) & F.nvl(
        link_rules()["ends_after_start"], F.lit(True)
    )
    start, end = (
        F.unix_date(name).cast("bigint") for name in ("started_on", "ended_on")
    )
    stop = F.greatest(F.nvl(end, F.lit(_OPEN_END_DAY)), start + 1)
    pair_keys = ["mentor_id", "mentee_id"]
    pair_window = Window.partitionBy(*pair_keys).orderBy("first_day")
    prev_max_stop = F.max("stop_day").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        links.filter(is_valid)
        .groupBy(*pair_keys, F.coalesce(start, stop - 1).alias("first_day"))
        .agg(F.min(start).alias("start_day"), F.max(stop).alias("stop_day"))
        .withColumn("is_new", F.col("first_day") >= prev_max_stop)
        .withColumn("mentorship", F.count_if("is_new").over(pair_window))
        .groupBy(*pair_keys, "mentorship")
        .agg(F.min("start_day").alias("start_day"), F.max("stop_day").alias("stop_day"))
        .drop("mentorship")
    )


def measure_workloads(links: DataFrame) -> DataFrame:
    """Count each mentor's total, open and peak concurrent mentorships.

    Mentorships with no start date are excluded only from the peak. Links are aggregated by day
    rather than compared pairwise, so window partition sizes are bounded by the date range.
    """

    def make_boundary(day: Column, delta: int) -> Column:
        return F.struct(day.alias("day"), F.lit(delta).alias("step"))

    start = F.col("start_day")
    stop = F.col("stop_day")
    is_start = F.col("step") > 0
    is_open = stop == _OPEN_END_DAY
    boundaries = F.array(
        make_boundary(start, 1),
        make_boundary(F.when(start.isNotNull() & ~is_open, stop), -1),
    )
    concurrent_count = F.sum("net").over(Window.partitionBy("mentor_id").orderBy("day"))
    peak_day = F.min_by("day", F.struct(-F.col("running"), "day")).cast("int")
    return (
        list_mentorships(links)
        .select("*", F.inline(boundaries))
        .groupBy("mentor_id", "day")
        .agg(
            F.sum(F.when(F.isnotnull("day"), F.col("step")).otherwise(0)).alias("net"),
            F.count_if(is_start).alias("starts"),
            F.count_if(is_start & is_open).alias("open"),
        )
        .withColumn("running", concurrent_count)
        .groupBy("mentor_id")
        .agg(
            F.sum("starts").alias("link_count"),
            F.sum("open").alias("open_links"),
            F.max("running").alias("peak_links"),
            F.date_from_unix_date(peak_day).alias("peak_reached_on"),
        )
    )


def mentor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, open and peak concurrent mentorships per mentor."""
    return measure_workloads(read_table(spark, data_dir, "mentor_links"))
