"""Skew-tolerant ordered window functions.

`Window.partitionBy(group)` sorts each group in a single task. When a group is too large for that,
all rows are sorted once by a range shuffle and split into equal-sized blocks, regardless of group.
The window is evaluated per block, using a few overlapping rows or a running total carried over from
other blocks. The broadcast data has one row per block, so its size is bounded by the number of
shuffle partitions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkroster.operators.joins import join_null_safe, join_summary
from sparkroster.operators.skew import has_skewed_group
from sparkroster.session import get_shuffle_partitions
from sparkroster.sources.storage import materialize

# Blocks are hash-partitioned, so using several per task evens out the load from collisions.
BLOCKS_PER_RANGE = 8
_POSITION = "_position"
_BLOCK = "_block"

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class NumberedRows:
    """Numbered rows, with their row count and the number of range partitions used to sort them."""

    rows: DataFrame
    size: int
    ranges: int


def number_rows(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Assign consecutive zero-based row numbers in the given order, without a single-task sort.

    The input partition id is the last range key, so large runs of duplicate rows are distributed
    too; unlike a random salt, it is stable across task retries. The partition count is explicit
    because duplicate rows compress so well that adaptive query execution would otherwise coalesce
    their partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order_cols, "_range"
        )
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        ),
        "ordered",
    )
    range_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = np.zeros(range_stats[-1][0] + 1 if range_stats else 1, dtype=np.int64)
    total_rows = 0
    for partition_id, min_id, count in range_stats:
        offsets[partition_id] = total_rows - min_id
        total_rows += count
    position = F.col(output_col) + F.get(F.lit(offsets), "_range")
    return NumberedRows(
        sorted_df.withColumn(output_col, position).drop("_range"),
        total_rows,
        len(offsets),
    )


@dataclass(frozen=True)
class OrderedWindow:
    """Builder for ordered window columns. Chain the `with_` methods, then call `result`."""

    _rows: DataFrame
    _window: WindowSpec

    def with_nearby(
        self, build_columns: WindowColumns, behind: int = 0, ahead: int = 0
    ) -> Self:
        """Add window columns that read at most `behind` preceding and `ahead` following rows."""
        return replace(self, _rows=self._rows.withColumns(build_columns(self._window)))

    def with_running_count(self, output_col: str, condition: Column) -> Self:
        """Add a per-group running count of rows matching `condition`, including the current row."""
        return self._with_running(output_col, F.count_if(condition))

    def with_last_known(self, output_col: str, value: Column) -> Self:
        """Add a column that forward-fills the last non-null `value` within each group."""
        return self._with_running(output_col, F.last(value, ignorenulls=True))

    def result(self) -> DataFrame:
        """Return the input rows with the added columns."""
        return self._rows

    def result_with(
        self, summary_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Join `result` to `summary_df` on non-null group keys, reusing the window partitioning."""
        return self.result().join(summary_df, list(group_cols))

    def _with_running(self, output_col: str, agg_expr: Column) -> Self:
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return replace(
            self, _rows=self._rows.withColumn(output_col, agg_expr.over(running_window))
        )


@dataclass(frozen=True)
class BlockedWindow(OrderedWindow):
    """An `OrderedWindow` evaluated in blocks. Tied rows get consecutive positions."""

    _source: DataFrame
    _group: Sequence[str]
    _block_size: int

    @classmethod
    def over(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> Self:
        """Sort and materialize `df`, then assign its rows to blocks."""
        numbered = number_rows(df, [*group_cols, *order_cols], _POSITION)
        block_size = max(
            math.ceil(numbered.size / (numbered.ranges * BLOCKS_PER_RANGE)), 1
        )
        blocked_df = numbered.rows.withColumn(
            _BLOCK, F.floor(F.col(_POSITION) / block_size)
        )
        window = Window.partitionBy(_BLOCK, *group_cols).orderBy(_POSITION)
        return cls(blocked_df, window, blocked_df, group_cols, block_size)

    def with_nearby(
        self, build_columns: WindowColumns, behind: int = 0, ahead: int = 0
    ) -> Self:
        """Add window columns, temporarily replicating boundary rows to blocks that need them."""
        target_blocks = F.sequence(self._block_at(-ahead), self._block_at(behind))
        windowed_df = (
            self._rows.withColumn(_BLOCK, F.explode(target_blocks))
            .withColumns(build_columns(self._window))
            .filter(F.col(_BLOCK) == self._block_at(0))
        )
        return replace(self, _rows=windowed_df)

    def with_running_count(self, output_col: str, condition: Column) -> Self:
        """Add a running count per block, offset by the count in the group's preceding blocks."""
        carry_df = self._carry(F.count_if(condition), F.sum)
        total = F.col(output_col) + F.nvl("_carried", F.lit(0))
        return (
            super()
            .with_running_count(output_col, condition)
            ._corrected(output_col, carry_df, total)
        )

    def with_last_known(self, output_col: str, value: Column) -> Self:
        """Forward-fill `value` per block, falling back to the group's preceding blocks."""
        last_in_block = F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION)))
        carry_df = self._carry(
            last_in_block, lambda column: F.last(column, ignorenulls=True)
        )
        filled = F.coalesce(output_col, "_carried")
        return (
            super()
            .with_last_known(output_col, value)
            ._corrected(output_col, carry_df, filled)
        )

    def result(self) -> DataFrame:
        """Return the input rows with the added columns."""
        return self._rows.drop(_POSITION, _BLOCK)

    def result_with(
        self, summary_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Join `result` to `summary_df` without shuffling a skewed group into one partition."""
        return join_summary(self.result(), summary_df, group_cols)

    def _block_at(self, offset: int) -> Column:
        return F.floor((F.col(_POSITION) + offset) / self._block_size)

    def _carry(
        self, block_agg: Column, running_agg: Callable[[str], Column]
    ) -> DataFrame:
        """Compute one carry-over row per block, for the last group in the preceding block."""
        block_keys = [_BLOCK, *self._group]
        boundary_df = self._source.filter(self._block_at(1) > F.col(_BLOCK)).select(
            *block_keys
        )
        block_agg_df = (
            join_null_safe(
                self._source, F.broadcast(boundary_df), block_keys, "left_semi"
            )
            .groupBy(*block_keys)
            .agg(block_agg.alias("_carried"))
        )
        block_window = Window.partitionBy(*self._group).orderBy(_BLOCK)
        return block_agg_df.select(
            *self._group,
            running_agg("_carried").over(block_window).alias("_carried"),
            (F.col(_BLOCK) + 1).alias(_BLOCK),
        )

    def _corrected(self, output_col: str, carry_df: DataFrame, value: Column) -> Self:
        joined_df = join_null_safe(
            self._rows, F.broadcast(carry_df), [_BLOCK, *self._group], "left"
        )
        return replace(
            self, _rows=joined_df.withColumn(output_col, value).drop("_carried")
        )


def ordered_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    max_group_size: int | None = None,
) -> OrderedWindow:
    """Build an ordered window per group, split into blocks if any group is skewed.

    `max_group_size` is any known upper bound on rows per group; a small one skips skew detection.
    """
    if has_skewed_group(df, group_cols, max_group_size):
        return BlockedWindow.over(df, group_cols, order_cols)
    return OrderedWindow(df, Window.partitionBy(*group_cols).orderBy(*order_cols))
