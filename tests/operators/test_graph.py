"""Graph operators match pure-Python reference implementations."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from sparkroster.operators import graph
from sparkroster.operators.components import connected_components
from sparkroster.operators.graph import resolve_roots
from sparkroster.sources.storage import create_small_df
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_max_rows_per_task


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_resolves_roots_and_depths_and_detects_cycles(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(0)
    parents = {node: rng.randrange(220) for node in range(200)}
    parents |= pairwise(rng.sample(range(1000, 1300), 300))
    parents |= pairwise([*range(2000, 2040), 2020])

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = resolve_roots(
        create_small_df(spark, list(parents.items()), "node bigint, parent bigint")
    )
    assert_rows_equal(
        roots_df,
        [
            (node, parent, *find_root_and_depth(node))
            for node, parent in parents.items()
        ],
    )


def test_resolve_roots_avoids_skew_from_high_degree_node(wide_spark, monkeypatch):
    original_hop, max_task_sizes = graph._hop, []

    def hop_spy(*args):
        max_task_sizes.append(get_max_rows_per_task(hop_df := original_hop(*args)))
        return hop_df

    monkeypatch.setattr(graph, "_hop", hop_spy)
    parent = F.when(F.col("id") % 3 == 0, -1).otherwise(-2 - F.col("id"))
    roots_df = resolve_roots(
        wide_spark.range(9000).select("id", parent).toDF("node", "parent")
    )
    assert roots_df.filter("root = parent AND depth = 1").count() == 9000
    assert max(max_task_sizes) < 1500


def test_connected_components_on_chain_star_and_sparse_random_graphs(spark):
    rng = Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges += pairwise(rng.sample(range(1000, 1400), 400))
    edges += [(leaf, 2500) for leaf in range(2000, 3000)]
    edges += [(-1, -1), (2**63 - 1, -(2**63))] * 2

    members = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = members[a] | members[b]
        members |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        components_df,
        [(node, min(component), len(component)) for node, component in members.items()],
    )


def test_connected_components_avoids_skew_from_high_degree_node(spark, monkeypatch):
    df_class = type(spark.range(1))
    partition_sizes = []
    original_repartition = df_class.repartitionById

    def repartition_spy(edges_df, *args):
        partition_sizes.append(
            [count for _, count in edges_df.groupBy("part").count().collect()]
        )
        return original_repartition(edges_df, *args)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    dst = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") + 3)
    edges_df = spark.range(30_000).select(F.col("id").alias("a"), dst.alias("b"))
    component_sizes_df = (
        connected_components(edges_df).select("component", "size").distinct()
    )
    assert_rows_equal(component_sizes_df, [(-1, 10_001), (1, 10_001), (2, 10_001)])
    assert len(partition_sizes) < 20
    assert all(max(counts) < 1.5 * sum(counts) / 8 for counts in partition_sizes)
