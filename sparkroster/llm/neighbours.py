"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to one leaf. Queries probe
leaves in best-bin-first order. The number of probes is calibrated by computing exact neighbours
for a sample of queries by brute force, then probing more leaves until the target recall is met.

The leaves are concatenated and partitioned into equal-sized cells, so an oversized leaf is spread
over many cells, and a query is sent to a cell only once however many leaves it probes there. Each
task holds one cell and one block of the queries routed to it. Scores are exact.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkroster.functions.numbers import is_finite
from sparkroster.llm.buffers import group_rows, is_run_start, ranges
from sparkroster.llm.corpus import lookup_literal_array, lot
from sparkroster.llm.kmeans_tree import (
    KMeansTree,
    iter_leaves_best_first,
    find_leaves,
    build_tree,
)
from sparkroster.operators.joins import StoredLookup
from sparkroster.sources.storage import (
    materialize,
    materialize_with_metrics,
    release,
    create_small_df,
)

NEIGHBOURS = 20
RECALL = 0.95
# Maximum number of vectors used to fit the tree, which also bounds its size.
SAMPLE_VECTORS = 32_768
CALIBRATION_QUERIES = 256
# A query is shuffled once per cell it probes, and a cell once per block of queries routed to it.
CELL_VECTORS = 16_384
BLOCK_QUERIES = 4096

_QUERIES_PER_BATCH = 512
_SCORES_PER_BATCH = 2**20
_CANDIDATES_SCHEMA = (
    "query_row bigint, query_id bigint, vec_id bigint, leaf int, score double"
)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and each vector's materialized `vec_id`, `embedding`, `leaf` and unique `row`.

    `tree` is None for an empty index.
    """

    tree: KMeansTree | None
    vectors: DataFrame


def build_index(
    embeddings: DataFrame,
    sample_vectors: int = SAMPLE_VECTORS,
    branching: int = 16,
    leaf_size: int = 64,
) -> VectorIndex:
    """Index all valid (`vec_id`, `embedding`) rows, including those with null or duplicate ids.

    A vector is excluded if it is null or zero, has a null or non-finite component, or does not
    have the most common dimension. `leaf_size` is measured in sampled vectors.
    """
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(is_finite(value), F.lit(False))
    )
    valid_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        all_finite & F.exists("embedding", lambda value: value != 0)
    )
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return VectorIndex(
            None, valid_df.withColumns({"leaf": F.lit(0), "row": F.lit(0)})
        )
    valid_df = valid_df.filter(F.size("embedding") == most_common["length"])
    sample = _sample_vectors(valid_df, most_common["count"], sample_vectors)
    tree = build_tree(_to_matrix(sample["embedding"]), branching, leaf_size)

    @F.arrow_udf("int")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(find_leaves(tree, _to_matrix(vectors)))

    index_columns = {
        "leaf": assign_leaf("embedding"),
        "row": F.monotonically_increasing_id(),
    }
    return VectorIndex(
        tree, materialize(valid_df.withColumns(index_columns), "vectors")
    )


def find_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    cell_vectors: int = CELL_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query.

    `queries` are rows of `index.vectors`; a query never matches its own row. Returns `query_id`,
    a 1-based `rank`, `vec_id` and `score`. Ties are broken by ascending id, nulls last. If there
    are fewer than `k` other vectors, all are returned. Empty `queries` give an empty result.
    """
    queries, metrics = materialize_with_metrics(
        queries.select("row", "vec_id", "embedding"), "queries", count=F.count("*")
    )
    if not metrics["count"]:
        return create_small_df(queries.sparkSession, [], _RESULT_SCHEMA)
    leaf_sizes = np.zeros(len(index.tree.centres), np.int64)
    for leaf, size in index.vectors.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    query_sample = _sample_vectors(queries, metrics["count"], CALIBRATION_QUERIES)
    num_probes = calibrate_visits(index, query_sample, k, recall)
    logger.info(
        "each query visits %d of %d leaves", num_probes, np.count_nonzero(leaf_sizes)
    )

    router = _QueryRouter(index.tree, leaf_sizes, num_probes, k + 1, cell_vectors)
    vector_type = queries.schema["embedding"].dataType.simpleString()
    routed_queries = materialize(
        queries.mapInArrow(
            router.send,
            f"row bigint, vec_id bigint, embedding {vector_type}, cell bigint, leaves array<int>",
        ),
        "visitors",
    )
    release(queries)
    leaf_offset = F.pmod(F.xxhash64("row"), lookup_literal_array(leaf_sizes, "leaf"))
    partitioned_vectors = index.vectors.withColumn(
        "cell",
        F.floor(
            (lookup_literal_array(router.leaf_starts, "leaf") + leaf_offset)
            / cell_vectors
        ),
    )
    candidates = _search_cells(routed_queries, partitioned_vectors, k, block_queries)
    return _keep_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def calibrate_visits(
    index: VectorIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Return the fewest leaf probes at which mean recall minus standard error reaches `recall`."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = [(np.arange(len(queries)), np.arange(len(batch)))]
            vectors = pa.table(batch).sort_by("vec_id")
            yield from _search(queries, vectors, all_pairs, k).to_batches()

    ground_truth = _keep_top_k(
        index.vectors.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA), k
    )
    true_leaves = dict(
        ground_truth.groupBy("query_row").agg(F.collect_list("leaf")).collect()
    )
    if not true_leaves:
        return 1
    required_probes = []
    for row, query in zip(
        queries["row"].to_pylist(), _to_matrix(queries["embedding"]), strict=True
    ):
        leaf_ranks = {
            leaf: rank
            for rank, leaf in enumerate(iter_leaves_best_first(index.tree, query), 1)
        }
        required_probes.append([leaf_ranks[leaf] for leaf in true_leaves[row]])
    required_probes = np.array(required_probes)
    for num_probes in np.unique(required_probes).tolist():
        recalls = (required_probes <= num_probes).mean(axis=1)
        if recalls.mean() - recalls.std() / math.sqrt(len(recalls)) >= recall:
            break
    return num_probes


@dataclass(frozen=True)
class _QueryRouter:
    """Routes each query to the cells of its first `visits` leaves, adding more leaves if needed
    to cover at least `least_vectors` vectors."""

    tree: KMeansTree
    leaf_sizes: np.ndarray
    visits: int
    least_vectors: int
    cell_vectors: int

    @property
    def leaf_starts(self) -> np.ndarray:
        return np.cumsum(self.leaf_sizes) - self.leaf_sizes

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_cells = self.leaf_starts // self.cell_vectors
        cell_counts = (
            (self.leaf_starts + self.leaf_sizes - 1) // self.cell_vectors
            - first_cells
            + 1
        )
        for batch in batches:
            for queries in pa.table(batch).to_batches(_QUERIES_PER_BATCH):
                query_leaves = [
                    self._choose_leaves(query)
                    for query in _to_matrix(queries["embedding"])
                ]
                leaves = np.concatenate(query_leaves, dtype=np.int32)
                query_idx = np.repeat(
                    np.arange(len(query_leaves)), [*map(len, query_leaves)]
                )
                cells = ranges(first_cells[leaves], cell_counts[leaves])
                query_idx = np.repeat(query_idx, cell_counts[leaves])
                leaves = np.repeat(leaves, cell_counts[leaves])
                order = np.lexsort((cells, query_idx))
                cells, leaves = cells[order], leaves[order]
                run_starts = np.flatnonzero(
                    is_run_start(query_idx) | is_run_start(cells)
                )
                offsets = np.append(run_starts, len(cells)).astype(np.int32)
                yield (
                    queries.take(query_idx[run_starts])
                    .append_column("cell", pa.array(cells[run_starts]))
                    .append_column("leaves", pa.ListArray.from_arrays(offsets, leaves))
                )

    def _choose_leaves(self, query: np.ndarray) -> list[int]:
        ranked_leaves = iter_leaves_best_first(self.tree, query)
        leaves = list(islice(ranked_leaves, self.visits))
        for leaf in ranked_leaves:
            if self.leaf_sizes[leaves].sum() >= self.least_vectors:
                break
            leaves.append(leaf)
        return leaves


def _search_cells(
    routed_queries: DataFrame,
    partitioned_vectors: DataFrame,
    k: int,
    block_queries: int,
) -> DataFrame:
    """Hash-partition each cell's queries into blocks and search a replica of the cell per block."""
    block_counts = StoredLookup.of(
        routed_queries.groupBy("cell").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
    )
    routed_queries = block_counts.join(routed_queries, ["cell"], "inner").withColumn(
        "block", F.pmod(F.xxhash64("row"), F.col("blocks"))
    )
    partitioned_vectors = block_counts.join(
        partitioned_vectors, ["cell"], "inner"
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search_cell(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("vec_id")
        vector_idx_by_leaf = dict(group_rows(vectors["leaf"].to_numpy()))
        leaves = queries["leaves"].combine_chunks()
        query_idx = leaves.value_parent_indices().to_numpy()
        search_groups = [
            (query_idx[probe_idx], vector_idx_by_leaf[leaf])
            for leaf, probe_idx in group_rows(leaves.flatten().to_numpy())
            if leaf in vector_idx_by_leaf
        ]
        return _search(queries, vectors, search_groups, k)

    return (
        routed_queries.drop("blocks")
        .groupBy("cell", "block")
        .cogroup(partitioned_vectors.drop("blocks").groupBy("cell", "block"))
        .applyInArrow(search_cell, _CANDIDATES_SCHEMA)
    )


def _search(
    queries: pa.Table,
    vectors: pa.Table,
    search_groups: list[tuple[np.ndarray, ...]],
    k: int,
) -> pa.Table:
    """Return each query's top `k` matches in its search groups. `vectors` must be sorted by id."""
    query_matrix = _to_matrix(queries["embedding"])
    vector_matrix = _to_matrix(vectors["embedding"])
    query_rows = queries["row"].to_numpy()
    vector_rows = vectors["row"].to_numpy()
    top_scores = np.full((len(queries), k), -np.inf)
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_group, vector_group in search_groups:
        for query_batch in np.array_split(
            query_group, len(query_group) * len(vector_group) // _SCORES_PER_BATCH + 1
        ):
            # Unlike matmul, einsum sums in a fixed order, so equal vectors get identical scores.
            scores = np.einsum(
                "qd,vd->qv", query_matrix[query_batch], vector_matrix[vector_group]
            )
            scores[query_rows[query_batch, None] == vector_rows[vector_group]] = -np.inf
            merged = np.partition(
                np.hstack([top_scores[query_batch], scores]), -k, axis=1
            )
            top_scores[query_batch] = merged[:, -k:]
            cutoff = top_scores[query_batch, :1]
            ties = (scores == cutoff) & (cutoff > -np.inf)
            query_idx, vector_idx = np.nonzero(
                (scores > cutoff) | (ties & (ties.cumsum(axis=1) <= k))
            )
            candidates.append(
                (
                    query_batch[query_idx],
                    vector_group[vector_idx],
                    scores[query_idx, vector_idx],
                )
            )

    query_idx, vector_idx, scores = map(np.concatenate, zip(*candidates, strict=True))
    order = np.lexsort((vector_idx, -scores, query_idx))
    order = order[ranges(0, np.bincount(query_idx)) < k]
    return pa.table(
        {
            "query_row": query_rows[query_idx[order]],
            "query_id": queries["vec_id"].take(query_idx[order]),
            "vec_id": vectors["vec_id"].take(vector_idx[order]),
            "leaf": vectors["leaf"].take(vector_idx[order]),
            "score": scores[order],
        }
    )


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_row").orderBy(
        F.desc("score"), F.asc_nulls_last("vec_id")
    )
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k)


def _sample_vectors(vectors: DataFrame, total: int, size: int) -> pa.Table:
    """Deterministically sample at most `size` of `total` vectors, regardless of partitioning."""
    hashed = vectors.withColumn("lot", lot("vec_id", "embedding"))
    sample = (
        hashed.filter(F.col("lot") < 1.1 * size / total)
        .orderBy("lot")
        .limit(size)
        .toArrow()
    )
    # Identical rows share a hash, so the sample may be empty if the input is all duplicates.
    return sample if len(sample) else hashed.orderBy("lot").limit(1).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
