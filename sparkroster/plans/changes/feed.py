"""Classification, validation and deduplication of change feed (CDC) records.

Changes are applied in order of `changed_at` and then `change_id`, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.functions.employee import is_clean, rejection_reasons
from sparkroster.operators.grouping import last_per_key

UPSERT = "upsert"
DELETE = "delete"
CHANGE_ORDER = ("changed_at", "change_id")


def is_upsert() -> Column:
    """Check whether the change is an upsert, which contains the full new record."""
    return F.col("change_type").eqNullSafe(UPSERT)


def is_delete() -> Column:
    """Check whether the change is a delete."""
    return F.col("change_type").eqNullSafe(DELETE)


def is_valid_change() -> Column:
    """Check whether the change is a delete with an id or an upsert with a clean record."""
    return (is_delete() & F.isnotnull("id")) | (is_upsert() & is_clean())


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, including duplicate deliveries."""
    return changes.filter(is_valid_change())


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes with their rejection `reasons`."""
    reasons = (
        F.when(is_upsert(), rejection_reasons())
        .when(is_delete(), "null_id")
        .otherwise("unknown_change_type")
    )
    return changes.filter(~is_valid_change()).withColumn("reasons", reasons)


def each_once(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by `change_id`."""
    return changes.dropDuplicates(["change_id"])


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id. Deletes are kept as tombstones to suppress older upserts."""
    return last_per_key(changes, ["id"], CHANGE_ORDER)
