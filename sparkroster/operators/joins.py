"""Inner and left joins that handle skewed join keys on the left side."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.operators.skew import HotKeys
from sparkroster.session import get_broadcast_threshold, get_shuffle_partitions
from sparkroster.sources.storage import (
    is_materialized,
    materialize,
    get_materialized_bytes,
)

# Salted keys are hash-partitioned, so using several salts per task evens out collisions.
SALTS_PER_TASK = 4


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the key columns of `df`.

    Adaptive query execution (AQE) splits a hot key of `df` across tasks, but only if both sides
    come directly from a shuffle and nothing relies on the join's output partitioning. A plain join
    with an aggregate on the same keys does not qualify. A null-safe join is partitioned by its own
    expressions, so it always does.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Like `join_null_safe`, but salt the hot keys of `df` and replicate their `lookup_df` rows.

    AQE detects skew by compressed size, so it underestimates large numbers of narrow, identical
    rows. This uses row counts instead, at the cost of an extra scan of the keys in `df`, or in
    `census`, a cheaper DataFrame with a similar key distribution. The salt is derived from a row's
    ids and input partition, so unlike a random salt it is deterministic across task retries.
    """
    num_salts = get_shuffle_partitions(df.sparkSession) * SALTS_PER_TASK
    hot_keys = HotKeys.of(df if census is None else census, keys, num_salts)
    salts_per_key = F.nvl("hot_shares", F.lit(1))
    id_cols = [name for name, sql_type in df.dtypes if sql_type == "bigint"]
    salt = F.pmod(
        F.hash(*keys, *id_cols).cast("bigint") + F.spark_partition_id(), salts_per_key
    )
    all_salts = F.sequence(F.lit(0), salts_per_key - 1)
    salted_df = hot_keys.mark(df).select(*df.columns, salt.alias("_salt"))
    replicated_df = hot_keys.mark(lookup_df).select(
        *lookup_df.columns, F.explode(all_salts).alias("_salt")
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class StoredLookup:
    """The right side of a join, materialized so its size is measured rather than estimated."""

    rows: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, lookup_df: DataFrame) -> "StoredLookup":
        """Create a lookup from `lookup_df`, materializing it if needed."""
        materialized_df = (
            lookup_df
            if is_materialized(lookup_df)
            else materialize(lookup_df, "lookup")
        )
        return cls(materialized_df, get_materialized_bytes(materialized_df))

    @property
    def is_small(self) -> bool:
        """Whether the lookup is within the session's broadcast threshold."""
        return self.size_in_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str,
        census: DataFrame | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup, using a broadcast join if it fits and a salted join if not."""
        if self.is_small:
            return join_null_safe(df, F.broadcast(self.rows), keys, how)
        return join_salted(df, self.rows, keys, how, census)


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with an aggregate that is usually small but has no fixed size bound."""
    return StoredLookup.of(summary_df).join(df, keys, how)
