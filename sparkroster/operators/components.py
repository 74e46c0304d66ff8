"""Skew-resistant connected components with one shuffle per iteration.

Nodes are hash-partitioned, and each task receives all edges incident to its partition. The task
replaces each local component with a two-level tree: every node points to the first node of its own
partition (the local root), and local roots point to the first node overall. This distributes a
hub's edges across one local root per partition and spreads a giant component over all tasks.
Iteration stops when no tree changes, after a number of rounds roughly logarithmic in the longest
chain. Each iteration is written to shared storage, so executor loss costs at most one iteration.

Based on Kim, Han and Park, "UniCon: a unified star-operation to efficiently find connected
components on a cluster of commodity hardware", 2022.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.functions.arrays import min_component_labels, mix_hash64
from sparkroster.operators.joins import join_summary
from sparkroster.session import get_shuffle_partitions
from sparkroster.sources.storage import materialize_with_metrics, release

# A task holds its partition's edges in memory, so this target sets the minimum partition count.
EDGES_PER_PARTITION = 1_000_000

_TREES_SCHEMA = """node bigint, parent bigint, root bigint, node_part int, parent_part int,
    is_at_home boolean, has_moved boolean"""


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of the undirected (`a`, `b`) edges with its `component` and that
    component's `size`. A component is identified by its smallest node id."""
    labels_df = label_components(edges_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_summary(labels_df, components_df, ["label"]).select(
        "node", "component", "size"
    )


def label_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected (`a`, `b`) edges. Ids must be non-null 64-bit integers.

    Connected nodes share a `label`, which is the id of one of them.
    """
    checkpoint_df, metrics = materialize_with_metrics(
        edges_df.select(F.col("a").alias("node"), F.col("b").alias("parent")),
        "edges",
        edges=F.count("*"),
    )
    if not metrics["edges"]:
        return checkpoint_df.toDF("node", "label")
    num_partitions = _choose_num_partitions(
        metrics["edges"], get_shuffle_partitions(edges_df.sparkSession)
    )
    rebuild = partial(_rebuild_partition_trees, parts=num_partitions)

    # A map-side pass breaks up high-degree nodes before the first shuffle by node.
    trees_df = checkpoint_df.mapInArrow(
        partial(_rebuild_local_trees, parts=num_partitions), _TREES_SCHEMA
    )
    while True:
        endpoint_partition = F.explode(
            F.array_distinct(F.array("node_part", "parent_part"))
        )
        routed_df = trees_df.select("node", "parent", endpoint_partition.alias("part"))
        trees_df, metrics = materialize_with_metrics(
            routed_df.repartitionById(num_partitions, F.col("part")).mapInArrow(
                rebuild, _TREES_SCHEMA
            ),
            "trees",
            moves=F.count_if("has_moved"),
        )
        release(checkpoint_df)
        checkpoint_df = trees_df
        if not metrics["moves"]:
            return trees_df.filter("is_at_home").select(
                "node", F.col("root").alias("label")
            )


def _choose_num_partitions(num_edges: int, num_tasks: int) -> int:
    """Use one partition per task, unless memory requires more or load balancing fewer.

    Every partition may send a root one local root per partition. With more partitions than the
    cube root of the edge count, those rows would dominate the root's task.
    """
    return max(
        min(num_tasks, math.ceil(math.cbrt(num_edges))),
        num_edges // EDGES_PER_PARTITION,
    )


def _rebuild_local_trees(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_PARTITION:
            yield _build_trees(pa.Table.from_batches(buffer), parts, home=None)
            buffer = []
    if buffer:
        yield _build_trees(pa.Table.from_batches(buffer), parts, home=None)


def _rebuild_partition_trees(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    if buffer := list(batches):
        yield _build_trees(
            pa.Table.from_batches(buffer), parts, home=buffer[0]["part"][0].as_py()
        )


def _build_trees(edges: pa.Table, parts: int, home: int | None) -> pa.RecordBatch:
    """Replace the edges with a two-level tree per connected component."""
    endpoints = np.concatenate([edges["node"], edges["parent"]]).astype(np.int64)
    # Order by hash: in id order, a chain of increasing ids would double its edges every iteration.
    hashes, first_seen, inverse = np.unique(
        mix_hash64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_seen]
    partition_ids = (hashes % parts).astype(np.int32)
    low_idx, high_idx = np.sort(inverse.reshape(2, -1), axis=0)

    roots = min_component_labels(len(nodes), low_idx, high_idx)
    _, local_roots, subtree_idx = np.unique(
        roots * parts + partition_ids, return_index=True, return_inverse=True
    )
    parents = local_roots[subtree_idx]
    parents[local_roots] = roots[local_roots]

    parent_changed = np.zeros(len(nodes), bool)
    parent_changed[high_idx[(parents[high_idx] != low_idx) & (high_idx != low_idx)]] = (
        True
    )
    is_local = partition_ids == home
    # A root already appears in its children's rows, so only its own partition emits a row for it.
    is_root_with_children = np.bincount(roots, minlength=len(nodes)) > 1
    return pa.record_batch(
        {
            "node": nodes,
            "parent": nodes[parents],
            "root": nodes[roots],
            "node_part": partition_ids,
            "parent_part": partition_ids[parents],
            "is_at_home": is_local,
            "has_moved": parent_changed,
        }
    ).filter(is_local | ~is_root_with_children)
