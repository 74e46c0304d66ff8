"""Hot key detection using a single scan of the key columns and a minimal shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.functions.numbers import sum_or_zero
from sparkroster.session import get_shuffle_partitions
from sparkroster.sources.storage import materialize_with_metrics

# Enough buckets per potential hot key that few other keys collide with one.
BUCKETS_PER_HOT_KEY = 16
# Groups of up to this many rows never count as skewed, regardless of their share of the table.
HARMLESS_ROWS = 25_000


def skew_threshold(rows: DataFrame, total: int) -> float:
    """Return the group size limit: mean rows per shuffle partition, at least `HARMLESS_ROWS`."""
    return max(HARMLESS_ROWS, total / get_shuffle_partitions(rows.sparkSession))


def has_skewed_group(
    rows: DataFrame, key_cols: Sequence[str], size: int | None = None
) -> bool:
    """Check whether any group may exceed `skew_threshold`; `size` bounds the rows per group."""
    if size is not None and size <= HARMLESS_ROWS:
        return False
    counts_df = rows.groupBy(
        _hash_bucket(rows, key_cols, get_shuffle_partitions(rows.sparkSession))
    ).count()
    max_bucket_size, total = counts_df.agg(F.max("count"), F.sum("count")).first()
    return bool(total) and max_bucket_size > skew_threshold(rows, total)


def _hash_bucket(rows: DataFrame, key_cols: Sequence[str], max_hot_keys: int) -> Column:
    # The hash depends on the data type, so cast other tables' keys to the key types of `rows`.
    cast_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in key_cols]
    return F.pmod(F.xxhash64(*cast_keys), max_hot_keys * BUCKETS_PER_HOT_KEY)


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets of keys that hold at least `1 / max_hot_keys` of a table's `total` rows.

    Counting by key would shuffle most of the table, so each task instead aggregates its rows into a
    fixed number of buckets (Fang et al., "Computing iceberg queries efficiently", 1998). Every hot
    key is in a hot bucket, but hash collisions cause a few false positives.
    """

    total: int
    _bucket: Column
    _hot_buckets: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, key_cols: Sequence[str], max_hot_keys: int
    ) -> "HotKeys":
        """Detect hot buckets by scanning the `key_cols` of `rows`."""
        bucket = _hash_bucket(rows, key_cols, max_hot_keys)
        counts_df, metrics = materialize_with_metrics(
            rows.groupBy(bucket.alias("_bucket")).count(),
            "buckets",
            total=sum_or_zero("count"),
        )
        skew_ratio = F.try_divide(
            F.col("count") * max_hot_keys, F.lit(metrics["total"])
        )
        hot_buckets_df = counts_df.filter(skew_ratio >= 1).select(
            "_bucket", F.ceil(skew_ratio).alias("hot_shares")
        )
        return cls(metrics["total"], bucket, hot_buckets_df)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add `hot_shares`: ceil(bucket size / hot threshold), or null if the bucket is not hot."""
        # Safe to broadcast: at most `max_hot_keys` buckets can be hot.
        hot_buckets_df = F.broadcast(self._hot_buckets)
        return rows.join(hot_buckets_df, self._bucket == F.col("_bucket"), "left").drop(
            "_bucket"
        )
