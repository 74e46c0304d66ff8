"""Shards are balanced by byte size, have contiguous slots, and cover axis-aligned regions."""

import zlib
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from sparkroster.llm.queries import document_shards
from sparkroster.llm.sharding import assign_shards, write_shards
from sparkroster.sources.storage import create_small_df
from tests.llm.support import create_corpus_df, make_edge_case_documents, read_corpus
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.rows import INFINITY, NAN


def bytes_per_shard(assignments):
    """Return each shard's total `size`, asserting that its slots are unique and contiguous."""
    shards = defaultdict(dict)
    for shard, slot, size in collect_rows(
        assignments.select(["shard", "slot", "size"])
    ):
        assert slot not in shards[shard]
        shards[shard][slot] = size
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    return {shard: sum(slots.values()) for shard, slots in shards.items()}


def test_document_shards_are_balanced_by_size(spark, large_dir):
    texts = {
        document.doc_id: document.text.encode() for document in read_corpus(large_dir)
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    report = document_shards(spark, large_dir).toArrow()
    assert_rows_equal(report.drop_columns(["shard", "slot"]), expected)
    sizes = [size for _, size, *_ in expected]
    expected_bytes = dict.fromkeys(range(24), sum(sizes) / 24)
    assert bytes_per_shard(report) == pytest.approx(expected_bytes, abs=max(sizes))


def test_grid_is_partitioned_into_quadrants_of_target_size(spark):
    grid_df = create_small_df(
        spark, list(product(range(10), range(0, 1000, 100))), "x int, y int"
    )
    sharded_df = assign_shards(
        grid_df, F.lit(4), [F.col("x"), F.col("y")], F.lit(0), target_bytes=100
    )
    bounds_df = sharded_df.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )
    assert_rows_equal(
        bounds_df,
        [
            (0, 0, 4, 0, 400),
            (1, 0, 4, 500, 900),
            (2, 5, 9, 0, 400),
            (3, 5, 9, 500, 900),
        ],
    )


def test_shards_stay_balanced_with_duplicate_null_and_non_finite_coordinates(
    shuffling_spark,
):
    rows = [(0.5, 10)] * 2000 + [
        (x, 20) for x in (None, NAN, INFINITY, -3.0, 8.0)
    ] * 100
    skewed_df = create_small_df(shuffling_spark, rows, "x double, size int")
    sharded_df = assign_shards(
        skewed_df, F.col("size"), [F.col("x")], F.col("x"), shards=3
    )
    assert bytes_per_shard(sharded_df) == pytest.approx(
        dict.fromkeys(range(3), 10_000), abs=30
    )


def test_write_shards_round_trips_edge_case_documents(spark, tmp_path):
    docs_df = create_corpus_df(spark, make_edge_case_documents(), clashing=True)
    sharded_df = assign_shards(
        docs_df, F.length("text"), [F.col("doc_id")], F.col("text"), shards=2
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 2
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(stored_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
