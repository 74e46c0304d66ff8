"""Size-balanced sharding that co-locates similar rows, using a k-d tree over their metadata.

The tree is built level by level, and its leaves are the shards. Each node is split along its widest
dimension at the weighted median, or at a nearby quantile if its shard count is odd. All split points
of a level are found together by iterative histogram refinement, which avoids shuffling or sorting
rows. Driver traffic is one histogram per node, so it is bounded by the number of shards.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.functions.numbers import is_finite, sum_or_zero
from sparkroster.llm.buffers import group_rows
from sparkroster.llm.corpus import lookup_literal_array
from sparkroster.operators.sequences import number_rows
from sparkroster.sources.storage import materialize, materialize_with_metrics, release

TARGET_BYTES = 2**30
# Allowed error of a split point, as a fraction of one shard's size in bytes.
TOLERANCE = 0.001
# Histogram bin budget shared by all nodes of a level, and the minimum number of bins per node.
BINS_PER_LEVEL, BINS_PER_NODE = 16_384, 16

# A row's sort key along a dimension packs its coordinate, group hash and row hash into one integer.
_COORDINATE_BITS = 22
_GROUP_BITS = 16
_ROW_BITS = 24
_SORT_KEY_RANGE = 2 ** (_COORDINATE_BITS + _GROUP_BITS + _ROW_BITS)


class _BoundingBoxes(NamedTuple):
    """Total bytes and per-dimension extent of each node in a tree level."""

    sizes: np.ndarray
    lows: np.ndarray
    widths: np.ndarray


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    group: Column,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` id and a consecutive, zero-based `slot` within the shard.

    Unless `shards` is given, the shard count is chosen so that `size` sums to about `target_bytes`
    per shard. The numeric `dimensions` are normalized by their global range. Null or non-finite
    coordinates are treated as the minimum, and null sizes as 0.

    Rows with the same coordinates and `group` stay together unless balancing requires splitting
    them, as with heavily duplicated rows. Their assignment then depends on read order. Shards may
    be empty if rows are very few or very large. Empty input produces empty output.
    """
    coordinates = [dimension.cast("double") for dimension in dimensions]
    input_df, metrics = materialize_with_metrics(
        df.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("serial"),
            F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
            F.array(*(F.when(is_finite(value), value) for value in coordinates)).alias(
                "point"
            ),
            F.pmod(F.xxhash64(group), 2**_GROUP_BITS).alias("group"),
        ),
        "rows",
        bytes=sum_or_zero("size"),
    )
    shards = shards or max(math.ceil(metrics["bytes"] / target_bytes), 1)
    tiebreaker = F.shiftleft("group", _ROW_BITS) + F.pmod(
        F.xxhash64("serial"), 2**_ROW_BITS
    )
    points = input_df.select("serial", "size", "point", tiebreaker.alias("tie"))
    leaves = _build_partition_tree(
        points, len(dimensions), shards, TOLERANCE * metrics["bytes"] / shards
    )

    numbered_df = number_rows(
        leaves.select("serial", "shard", "tie"), ["shard", "tie"], "turn"
    ).rows
    shard_offsets = numbered_df.groupBy("shard").agg(F.min("turn").alias("first"))
    row = F.col("row").withField("shard", F.col("shard"))
    return (
        input_df.join(numbered_df.join(F.broadcast(shard_offsets), "shard"), "serial")
        .select(row.withField("slot", F.col("turn") - F.col("first")).alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet dataset, partitioned by shard."""
    sharded_df.sort("shard", "slot").write.partitionBy("shard").parquet(path)


def _build_partition_tree(
    points: DataFrame, num_dims: int, shards: int, tolerance_bytes: float
) -> DataFrame:
    """Build the k-d tree and add each point's `shard`. Node n has children 2n and 2n + 1.

    Each level is materialized, so scanning a deep level costs no more than scanning the root.
    """
    points = points.withColumn("node", F.lit(0))
    shard_counts = np.array([shards])
    root_widths = None
    while shard_counts.max() > 1:
        boxes = _compute_bounding_boxes(points, len(shard_counts), num_dims)
        if root_widths is None:
            root_widths = np.where(boxes.widths > 0, boxes.widths, 1)
        keyed_df = points.withColumn(
            "place", _place((boxes.widths / root_widths).argmax(1), boxes)
        )
        left_counts = shard_counts // 2
        splits = _find_split_points(
            keyed_df,
            boxes.sizes * left_counts / np.maximum(shard_counts, 1),
            tolerance_bytes,
        )
        is_right_child = F.col("place") >= _lookup_by_node(splits)
        children = keyed_df.withColumn(
            "node", 2 * F.col("node") + is_right_child.cast("int")
        )
        parents = points
        points = materialize(children.drop("place"), "points")
        release(parents)
        shard_counts = np.stack(
            [left_counts, shard_counts - left_counts], axis=1
        ).ravel()
    return points.withColumn(
        "shard", _lookup_by_node(np.cumsum(shard_counts) - shard_counts).cast("int")
    )


def _lookup_by_node(values: np.ndarray) -> Column:
    return lookup_literal_array(values, "node")


def _compute_bounding_boxes(
    points: DataFrame, num_nodes: int, num_dims: int
) -> _BoundingBoxes:
    axes = [F.get("point", axis) for axis in range(num_dims)]
    node_stats = points.groupBy("node").agg(
        F.sum("size"),
        F.array(*(F.nvl(F.min(axis), F.lit(0.0)) for axis in axes)),
        F.array(*(F.nvl(F.max(axis) - F.min(axis), F.lit(0.0)) for axis in axes)),
    )
    boxes = _BoundingBoxes(
        np.zeros(num_nodes),
        np.zeros((num_nodes, num_dims)),
        np.zeros((num_nodes, num_dims)),
    )
    for node, size, lows, widths in node_stats.collect():
        boxes.sizes[node], boxes.lows[node], boxes.widths[node] = size, lows, widths
    return boxes


def _place(axes: np.ndarray, boxes: _BoundingBoxes) -> Column:
    """Return a point's integer sort key along its node's split axis, below `_SORT_KEY_RANGE`."""
    nodes = np.arange(len(axes))
    distance = F.get("point", _lookup_by_node(axes).cast("int")) - _lookup_by_node(
        boxes.lows[nodes, axes]
    )
    normalized = F.try_divide(distance, _lookup_by_node(boxes.widths[nodes, axes]))
    quantized = F.coalesce(F.floor(normalized * (2**_COORDINATE_BITS - 1)), F.lit(0))
    return F.shiftleft(quantized, _GROUP_BITS + _ROW_BITS) + F.col("tie")


def _find_split_points(
    keyed_df: DataFrame, left_bytes: np.ndarray, tolerance_bytes: float
) -> np.ndarray:
    """Find the sort key in each node that has approximately `left_bytes` bytes below it."""
    splits, lows = np.zeros((2, len(left_bytes)), np.int64)
    # An empty search range means that the node's split point is final.
    highs = np.where(left_bytes > 0, _SORT_KEY_RANGE - 1, -1)
    left_bytes = left_bytes.copy()
    while num_active := np.count_nonzero(lows <= highs):
        num_bins = max(BINS_PER_LEVEL // num_active, BINS_PER_NODE)
        histograms = _compute_histograms(keyed_df, lows, highs, num_bins)
        highs[:] = -1
        for node, bins in histograms:
            min_keys, max_keys, sizes = bins.T
            cumulative_bytes = np.cumsum(sizes)
            split_bin = np.searchsorted(cumulative_bytes, left_bytes[node])
            excess = cumulative_bytes[split_bin] - left_bytes[node]
            deficit = sizes[split_bin] - excess
            min_key = min_keys[split_bin]
            max_key = max_keys[split_bin]
            splits[node] = min_key if deficit <= excess else max_key + 1
            if min_key < max_key and min(deficit, excess) > tolerance_bytes:
                lows[node], highs[node], left_bytes[node] = min_key, max_key, deficit
    return splits


def _compute_histograms(
    keyed_df: DataFrame, lows: np.ndarray, highs: np.ndarray, num_bins: int
) -> list[tuple[int, np.ndarray]]:
    """Return a histogram of each node's search range as sorted (min key, max key, bytes) bins."""
    sort_key = F.col("place")
    low = _lookup_by_node(lows)
    bin_width = _lookup_by_node((highs - lows).clip(0) // num_bins + 1)
    bin_stats = (
        keyed_df.filter(sort_key.between(low, _lookup_by_node(highs)))
        .groupBy("node", F.call_function("div", sort_key - low, bin_width).alias("bin"))
        .agg(F.min("place"), F.max("place"), F.sum("size"))
        .toArrow()
        .sort_by("bin")
    )
    table = np.column_stack(bin_stats.columns[2:])
    return [
        (node, table[indices])
        for node, indices in group_rows(bin_stats["node"].to_numpy())
    ]
