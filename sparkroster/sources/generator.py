"""Generate synthetic employee datasets of any size on the executors.

Every value is derived from a hash of the seed, field name and record id. Unlike `rand`, this is
independent of partitioning and task retries, so a seed produces the same table on any cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.times import SECONDS_PER_DAY, add_seconds, utc_literal
from sparkroster.rules import EXPECTED_RANGES, LEVEL_RANGE
from sparkroster.sources.schemas import EMPLOYEES_SCHEMA

DEFAULT_SIZE = 10_000
DEFAULT_SEED = 0
DEFAULT_TIME = datetime(2026, 1, 1, 9, tzinfo=timezone.utc)
RECORDS_PER_TASK = 4_000_000

# Values and ranges to sample from when generating records.
SKILL_LISTS = (
    ["Python", "SQL", "Spark"],
    ["Java", "Scala", "Hadoop"],
    ["R", "Statistics", "Machine Learning"],
    ["JavaScript", "React", "Node.js"],
)
DEPARTMENTS = ("Engineering", "Sales", "Marketing", "HR")
LOCATIONS = ("NYC", "SF", "London", "Tokyo")
CITIES = ("New York", "San Francisco", "London", "Tokyo")
NAME_PREFIX = "User_"
STREET_SUFFIX = " Main St"
HOUSE_NUMBERS = (100, 999)
ZIP_CODES = (10_000, 99_999)
FIRST_JOIN_DATE = date(2020, 1, 1)
JOIN_DAYS = (0, 1825)
IDLE_DAYS = (0, 365)
PERCENT_WITHOUT_BONUS = 30


@dataclass(frozen=True)
class _UniformSampler:
    """Samples uniform values per record, independently for each field name."""

    seed: int

    def integer(self, field: str, low: int, high: int) -> Column:
        hash_value = F.xxhash64(F.lit(f"{self.seed}/{field}"), "id")
        return (F.pmod(hash_value, high - low + 1) + low).cast("int")

    def in_range(self, field: str, decimals: int = 0) -> Column:
        low, high = EXPECTED_RANGES[field]
        scale = 10**decimals
        return self.integer(field, low * scale, high * scale) / scale

    def one_of(self, field: str, options: Sequence) -> Column:
        return F.element_at(F.lit(list(options)), self.integer(field, 1, len(options)))


def generate_employees(
    spark: SparkSession,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_TIME,
) -> DataFrame:
    """Generate `size` records with ids from 1 and a `last_login` whole days before `as_of`."""
    if size < 0:
        raise ValueError(f"cannot generate {size} records")
    sampler = _UniformSampler(seed)
    idle_seconds = sampler.integer("last_login", *IDLE_DAYS) * SECONDS_PER_DAY
    has_bonus = sampler.integer("has_bonus", 1, 100) > PERCENT_WITHOUT_BONUS
    metadata = {
        "department": sampler.one_of("department", DEPARTMENTS),
        "level": sampler.integer("level", *LEVEL_RANGE).cast("string"),
        "location": sampler.one_of("location", LOCATIONS),
    }
    columns = {
        "id": F.col("id"),
        "name": F.concat(F.lit(NAME_PREFIX), (F.col("id") - 1).cast("string")),
        "age": sampler.in_range("age"),
        "salary": sampler.in_range("salary", decimals=2),
        "is_active": sampler.integer("is_active", 0, 1) == 1,
        "join_date": F.date_add(
            F.lit(FIRST_JOIN_DATE), sampler.integer("join_date", *JOIN_DAYS)
        ),
        "last_login": add_seconds(utc_literal(as_of), -idle_seconds),
        "rating": sampler.in_range("rating", decimals=2),
        "skills": sampler.one_of("skills", SKILL_LISTS),
        "metadata": F.map_from_arrays(
            F.lit(list(metadata)), F.array(*metadata.values())
        ),
        "address": F.struct(
            F.concat(
                sampler.integer("street", *HOUSE_NUMBERS).cast("string"),
                F.lit(STREET_SUFFIX),
            ),
            sampler.one_of("city", CITIES),
            sampler.integer("zip_code", *ZIP_CODES),
        ),
        "bonus": F.when(has_bonus, sampler.in_range("bonus", decimals=2)),
        "projects_completed": sampler.in_range("projects_completed"),
        "satisfaction_score": sampler.in_range("satisfaction_score", decimals=1),
    }
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size // RECORDS_PER_TASK
    )
    return spark.range(1, size + 1, numPartitions=num_partitions).select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in EMPLOYEES_SCHEMA
        )
    )
