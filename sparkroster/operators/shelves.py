"""Hash-bucketed table layout for looking up a few keys without a full scan.

Each key hashes to one of a fixed number of buckets, stored in the `shelf` column, and files are
sorted by bucket. Filtering on the lookup keys' buckets lets Parquet skip all other row groups and
pages.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 1024


def with_bucket(df: DataFrame, key_col: Column | str) -> DataFrame:
    """Add the hash bucket of each row's key as the `shelf` column."""
    return df.withColumn("shelf", F.pmod(F.hash(key_col), NUM_BUCKETS))


def sort_by_bucket(df: DataFrame) -> DataFrame:
    """Sort each partition by bucket so the written files support data skipping."""
    return df.sortWithinPartitions("shelf")


def collect_buckets() -> Column:
    """Return an aggregate expression collecting the distinct bucket ids (at most `NUM_BUCKETS`)."""
    return F.collect_set("shelf")


def filter_by_buckets(df: DataFrame, bucket_ids: Collection[int]) -> DataFrame:
    """Return the rows in the given buckets."""
    return df.filter(f"shelf IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
