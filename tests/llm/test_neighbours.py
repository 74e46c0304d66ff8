"""Nearest-neighbour search has high recall, returns exact scores, and breaks ties by id."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkroster.llm.kmeans_tree import iter_leaves_best_first, find_leaves, build_tree
from sparkroster.llm.neighbours import build_index, calibrate_visits, find_neighbours
from sparkroster.llm.queries import nearest_neighbours
from sparkroster.sources.storage import create_small_df
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.rows import INFINITY, NAN

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors, step, count):
    """Yield exact `(query_id, rank, vec_id, score)` rows, using each vector's index as its id."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    for query_id in range(0, len(vectors), step):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        for rank, vec_id in enumerate(ranked_ids[:count], 1):
            yield query_id, rank, vec_id, float(scores[vec_id])


def make_clustered_vectors(size):
    rng = np.random.default_rng(0)
    return rng.normal(0, 1, (30, 16))[np.arange(size) % 30] + rng.normal(
        0, 0.1, (size, 16)
    )


def test_best_first_traversal_visits_every_leaf_once():
    vectors = make_clustered_vectors(2000)
    tree = build_tree(vectors, branching=4, leaf_size=20)
    visited = list(iter_leaves_best_first(tree, vectors[0]))
    assert len(visited) == len(set(visited)) >= 100
    assert set(find_leaves(tree, vectors)) <= set(visited)


def test_recall_against_brute_force_is_high_and_scores_are_exact(spark, large_dir):
    table = pq.read_table(Path(large_dir, "embeddings.parquet")).sort_by("vec_id")
    exact_rows = brute_force_neighbours(
        table["embedding"].to_pylist(), step=20, count=20
    )
    expected = {(query_id, vec_id): score for query_id, _, vec_id, score in exact_rows}
    actual = sorted(collect_rows(nearest_neighbours(spark, large_dir)))
    assert [rank for _, rank, *_ in actual] == [*range(1, 21)] * (len(expected) // 20)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    hits = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in expected
    }
    assert len(hits) >= 0.95 * len(expected)
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, rel=1e-12)


def test_calibrated_visits_grow_with_recall_and_stay_low_for_clustered_vectors(spark):
    rows = list(enumerate(make_clustered_vectors(3000).tolist()))
    index = build_index(
        create_small_df(spark, rows, SCHEMA), sample_vectors=1000, leaf_size=10
    )
    assert index.vectors.count() == 3000
    sample_queries = index.vectors.filter("vec_id < 60").toArrow()
    low_recall_visits, high_recall_visits = (
        calibrate_visits(index, sample_queries, 10, recall) for recall in (0.5, 0.95)
    )
    assert (
        low_recall_visits
        < high_recall_visits
        < 0.25 * index.vectors.select("leaf").distinct().count()
    )


def test_duplicate_vectors_are_split_across_cells_and_ties_break_by_id(shuffling_spark):
    vectors = np.random.default_rng(1).integers(1, 5, (600, 6)).astype(float)
    vectors[::3] = [4.1, 3.3, 4.7, 2.9, 3.1, 4.3]
    index = build_index(
        create_small_df(shuffling_spark, list(enumerate(vectors.tolist())), SCHEMA)
    )
    queries_df = index.vectors.filter("vec_id % 20 = 0")
    neighbours_df = find_neighbours(
        index, queries_df, 5, recall=1, cell_vectors=50, block_queries=8
    )
    assert_rows_equal(neighbours_df, brute_force_neighbours(vectors, step=20, count=5))


def test_excludes_invalid_vectors_but_keeps_null_and_duplicate_ids(spark):
    valid_rows = [(0, [1, 0]), (1, [2, 0]), (1, [2, 0]), (None, [2, 5]), (2, [-1, 0])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [1, INFINITY], [1, 1, 1]]
    df = create_small_df(
        spark, valid_rows + [(20, vector) for vector in invalid_vectors], SCHEMA
    )
    index = build_index(
        df.withColumns({name: F.lit(name) for name in ("row", "leaf", "lot")})
    )
    neighbours_df = find_neighbours(index, index.vectors.filter("vec_id % 20 = 0"))
    assert_rows_equal(
        neighbours_df,
        [(0, 1, 1, 2.0), (0, 2, 1, 2.0), (0, 3, None, 2.0), (0, 4, 2, -1.0)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])]], ids=["none", "null", "alone"]
)
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    index = build_index(create_small_df(spark, rows, SCHEMA))
    assert_rows_equal(find_neighbours(index, index.vectors), [])
