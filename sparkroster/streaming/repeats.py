"""Streaming deduplication with no limit on how late a duplicate can arrive.

A watermark would drop late rows, while `dropDuplicates` without one keeps a state entry per id and
shuffles every duplicate to the same task. Instead, each batch is deduplicated map-side before the
shuffle, and seen ids are stored in a table of 64-bit masks, using one bit per consecutive id.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.operators.shelves import (
    sort_by_bucket,
    filter_by_buckets,
    collect_buckets,
    with_bucket,
)
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.storage import materialize_with_metrics
from sparkroster.sources.versioned import VersionedTable

_BITS_PER_BLOCK = 6
# A bucket spans about a million consecutive ids, so a batch with few late rows reads few buckets.
_BITS_PER_BUCKET = 20


@dataclass(frozen=True)
class SeenIds:
    """Tracks the integer ids seen in a stream. Rows with the same id must be identical."""

    table: VersionedTable
    id_column: str

    @classmethod
    def at(cls, folder: OutputFolder, name: str, id_column: str) -> "SeenIds":
        """Create an instance backed by the named state table in `folder`."""
        return cls(
            folder.table(name, "shelf int, block bigint, mask bigint", _merge_bitmasks),
            id_column,
        )

    def take_in(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Record the ids in `batch_df` and return its distinct rows not seen in earlier batches.

        The batch is read only once, and replaying it returns the same result.
        """
        id_value = F.col(self.id_column).cast("bigint")
        block = F.shiftright(id_value, _BITS_PER_BLOCK)
        bit_offset = F.pmod(id_value, 2**_BITS_PER_BLOCK).cast("int")
        id_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
        deduped_df, metrics = materialize_with_metrics(
            with_bucket(batch_df.distinct(), F.shiftright(id_value, _BITS_PER_BUCKET)),
            "batch",
            shelves=collect_buckets(),
        )
        seen_df = filter_by_buckets(
            self.table.read_unfolded(before=batch_id), metrics["shelves"]
        )
        self.table.merge(
            batch_id,
            deduped_df.select("shelf", block.alias("block"), id_mask.alias("mask")),
        )
        if batch_id > 0:
            joined_df = deduped_df.join(
                _merge_bitmasks(seen_df), block == F.col("block"), "left"
            )
            deduped_df = joined_df.filter(
                F.nvl("mask", F.lit(0)).bitwiseAND(id_mask) == 0
            )
        return deduped_df.select(*batch_df.columns)


def _merge_bitmasks(masks: DataFrame) -> DataFrame:
    return sort_by_bucket(
        masks.groupBy("shelf", "block").agg(F.bit_or("mask").alias("mask"))
    )
