"""Ranking operators match the native window functions they replace."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkroster.functions.numbers import ntile_from_counts
from sparkroster.operators import skew
from sparkroster.operators.ranking import (
    find_cutoff,
    flag_top_n,
    top_ranked,
    with_rank_stats,
)
from sparkroster.sources.storage import create_small_df
from tests.support.compare import assert_rows_equal
from tests.support.rows import INFINITY


@pytest.fixture(scope="module")
def rows(shuffling_spark):
    """Return a DataFrame of varied values, including near-ties, infinity and one hot value."""
    rng = Random(0)
    values = [-7.5, -0.0, 0.0, 1000.0, 1000.25, 1000.5, *range(1, 40)]
    random_rows = [
        (rng.choice(["a", "b", None]), rng.choice(values), n % 50) for n in range(300)
    ]
    skewed_rows = [("a", 1000.25, n % 3) for n in range(300)]
    edge_cases = [("alone", 5.0, 1), ("endless", INFINITY, 1), ("endless", 1.0, 2)]
    schema = "team string, value float, id int"
    return create_small_df(
        shuffling_spark, random_rows + skewed_rows + edge_cases, schema
    ).repartition(4)


@pytest.mark.parametrize("group", [["team"], []], ids=["per_group", "whole_table"])
@pytest.mark.parametrize("harmless_rows", [10_000, 1], ids=["by_row", "by_value"])
def test_rank_stats_match_window_functions(rows, group, harmless_rows, monkeypatch):
    monkeypatch.setattr(skew, "HARMLESS_ROWS", harmless_rows)
    group_window = Window.partitionBy(*group)
    rank_window = group_window.orderBy(F.desc("value"))
    row_number_window = group_window.orderBy(F.desc("value"), "id")
    expected = {
        "rank": F.rank().over(rank_window),
        "dense_rank": F.dense_rank().over(rank_window),
        "position": F.row_number().over(row_number_window),
        "rows_through": F.count("*").over(rank_window),
        "sum_through": F.sum("value").over(rank_window),
        "group_size": F.count("*").over(group_window),
        "group_sum": F.sum("value").over(group_window),
    }
    ranked_df = with_rank_stats(rows, group, "value", ["id"])
    assert_rows_equal(
        ranked_df.select(*rows.columns, *expected), rows.withColumns(expected)
    )


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_ntile_from_counts_matches_native_ntile(spark, tiles):
    data = [
        (size, position) for size in range(1, 20) for position in range(1, size + 1)
    ]
    df = create_small_df(spark, data, "size bigint, position bigint")
    expected = F.ntile(tiles).over(Window.partitionBy("size").orderBy("position"))
    actual = ntile_from_counts(F.col("position"), F.col("size"), tiles)
    assert_rows_equal(df.withColumn("tile", actual), df.withColumn("tile", expected))


@pytest.mark.parametrize("places", [1, 5])
def test_top_ranked_keeps_every_tie(rows, places):
    rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc("value")))
    expected_df = rows.withColumn("rank", rank).filter(F.col("rank") <= places)
    assert_rows_equal(top_ranked(rows, ["team"], "value", places), expected_df)


@pytest.mark.parametrize("count", [0, 1, 2, 4, 9])
def test_flags_exactly_top_n_rows_with_duplicates(spark, count):
    values = [1, 2, 2, 2, 3]
    df = create_small_df(
        spark, [(value,) for value in values], "value int"
    ).repartition(3)
    flagged_df = flag_top_n(df, find_cutoff(df, F.struct("value"), count), "is_first")
    assert_rows_equal(
        flagged_df, [(value, index < count) for index, value in enumerate(values)]
    )
