"""De-identified data releases that satisfy k-anonymity.

Quasi-identifiers are suppressed one at a time, and only for records whose group is too small
(Sweeney, "Achieving k-anonymity privacy protection using generalization and suppression", 2002).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department, location
from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import StoredLookup, join_summary
from sparkroster.operators.records import add_derived_columns
from sparkroster.sources.outputs import publish
from sparkroster.sources.storage import materialize, scratch_tables
from sparkroster.sources.tables import read_clean_employees

MIN_GROUP_SIZE = 5
# Ordered by retention priority: the last column is suppressed first.
QUASI_IDENTIFIERS = ("age_group", "department", "location")


class DisclosureError(RuntimeError):
    """Raised when a group to be released is too small to satisfy k-anonymity."""


def blur_traits(
    records: DataFrame,
    quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS,
    min_people: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Null out trailing `quasi_identifiers` until each group has `min_people` distinct ids or more.

    Adds `detail_level`, the number of quasi-identifiers retained. Only records in undersized groups
    are regrouped at the next level, and those still in an undersized group at level 0 are dropped.
    """
    pending = records.select(*quasi_identifiers, "id").distinct()
    resolved = []
    for level in range(len(quasi_identifiers), -1, -1):
        group_keys = ["detail_level", *quasi_identifiers[:level]]
        pending = materialize(
            pending.withColumn("detail_level", F.lit(level)), "unreleased"
        )
        group_sizes = pending.groupBy(*group_keys).agg(
            F.count_distinct("id").alias("people")
        )
        eligible_groups = StoredLookup.of(
            group_sizes.filter(F.col("people") >= min_people)
        )
        resolved.append(
            eligible_groups.join(pending, group_keys, "left_semi").drop("id").distinct()
        )
        if level:
            pending = eligible_groups.join(pending, group_keys, "left_anti")
    masked_columns = {
        column: F.when(F.col("detail_level") > index, F.col(column))
        for index, column in enumerate(quasi_identifiers)
    }
    return join_summary(records, union_all(resolved), quasi_identifiers).withColumns(
        masked_columns
    )


def verify_k_anonymity(
    anonymized: DataFrame,
    quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS,
    min_people: int = MIN_GROUP_SIZE,
) -> None:
    """Raise a `DisclosureError` if any group has fewer than `min_people` distinct ids."""
    group_sizes = anonymized.groupBy("detail_level", *quasi_identifiers).agg(
        F.count_distinct("id").alias("people")
    )
    if violation_count := group_sizes.filter(F.col("people") < min_people).count():
        raise DisclosureError(
            f"{violation_count} groups cover fewer than {min_people} people"
        )


def deidentified_pay_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_people: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish de-identified salary categories in groups of at least `min_people` employees."""
    records = add_derived_columns(read_clean_employees(spark, data_dir)).select(
        "id", "age_group", department(), location(), "salary_category"
    )
    columns = ["detail_level", *QUASI_IDENTIFIERS, "salary_category"]
    with scratch_tables():
        anonymized = blur_traits(records, QUASI_IDENTIFIERS, min_people)
        verify_k_anonymity(anonymized, QUASI_IDENTIFIERS, min_people)
        # Sort so that the source row order cannot be used to re-identify employees.
        release = anonymized.select(*columns).sortWithinPartitions(*columns)
        return publish(release, "pay_release", output_dir)
