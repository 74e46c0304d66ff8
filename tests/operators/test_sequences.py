"""Blocked windows match native windows over whole groups."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkroster.operators import skew
from sparkroster.operators.as_of import join_as_of
from sparkroster.operators.sequences import BlockedWindow, number_rows, ordered_window
from sparkroster.sources.storage import create_small_df
from tests.support.compare import assert_rows_equal


def make_sequence_rows(spark, size):
    """Build a DataFrame where one hot group spans many blocks and has long runs of null `mark`."""
    rng = Random(size)
    teams = ["hot"] * 12 + ["a", "b", "c", "z", None]
    rows = [
        (rng.choice(teams), n, n if rng.random() < 0.05 else None) for n in range(size)
    ]
    return create_small_df(spark, rows, "team string, step int, mark int").repartition(
        4
    )


def test_row_numbers_are_contiguous_with_duplicates(shuffling_spark):
    values = sorted([5] * 200 + list(range(100)))
    df = create_small_df(
        shuffling_spark, [(value,) for value in values], "value int"
    ).repartition(4)
    numbering = number_rows(df, ["value"], "number")
    assert numbering.size == len(values)
    assert_rows_equal(
        numbering.rows, [(value, number) for number, value in enumerate(values)]
    )


@pytest.mark.parametrize("size", [0, 1, 30, 500])
def test_blocked_window_matches_native_window(shuffling_spark, size):
    def build_window_columns(window):
        return {
            "next_step": F.lead("step", 2).over(window),
            "recent_sum": F.sum("step").over(window.rowsBetween(-7, -1)),
        }

    df = make_sequence_rows(shuffling_spark, size)
    blocked_window = (
        BlockedWindow.over(df, ["team"], ["step"])
        .with_nearby(build_window_columns, behind=7, ahead=2)
        .with_running_count("marks", F.isnotnull("mark"))
        .with_last_known("last_mark", F.col("mark"))
    )
    native_window = Window.partitionBy("team").orderBy("step")
    expected = {
        **build_window_columns(native_window),
        "marks": F.count("mark").over(native_window),
        "last_mark": F.last("mark", ignorenulls=True).over(native_window),
    }
    assert_rows_equal(blocked_window.result(), df.withColumns(expected))


def test_ordered_window_is_blocked_only_for_large_skewed_groups(spark):
    def is_blocked(num_rows, num_teams):
        df = spark.range(num_rows).withColumn("team", F.col("id") % num_teams)
        return isinstance(ordered_window(df, ["team"], ["id"]), BlockedWindow)

    assert is_blocked(num_rows=90_000, num_teams=3)
    assert not is_blocked(num_rows=900, num_teams=3)
    assert not is_blocked(num_rows=3_000_000, num_teams=100)


@pytest.mark.parametrize("harmless_rows", [10_000, 1], ids=["whole_keys", "blocked"])
def test_as_of_join_matches_brute_force_lookup(
    shuffling_spark, harmless_rows, monkeypatch
):
    monkeypatch.setattr(skew, "HARMLESS_ROWS", harmless_rows)
    rng = Random(0)
    keys = [1] * 6 + [2, 3, None]
    events = [(rng.choice([*keys, 4]), rng.randrange(60)) for _ in range(400)]
    versions = [
        (rng.choice(keys), rng.randrange(10, 50), serial, rng.choice(["x", "y", None]))
        for serial in range(40)
    ]

    def get_label_as_of(key, time):
        candidates = [row[1:] for row in versions if row[0] == key and row[1] <= time]
        return max(candidates)[-1] if candidates and key is not None else None

    joined_df = join_as_of(
        create_small_df(shuffling_spark, events, "key int, time int"),
        create_small_df(
            shuffling_spark, versions, "key int, time int, serial int, label string"
        ),
        key="key",
        time="time",
        tie_break="serial",
    )
    assert_rows_equal(
        joined_df, [(*event, get_label_as_of(*event)) for event in events]
    )
