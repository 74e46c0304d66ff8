"""Sessionization does not depend on how events are partitioned before merging."""

from random import Random

from pyspark.sql import functions as F

from sparkroster.operators.grouping import union_all
from sparkroster.operators.sessions import events_to_sessions, merge_sessions
from sparkroster.sources.storage import create_small_df
from tests.support.compare import assert_rows_equal
from tests.support.rows import at

GAP_SECONDS = 60


def test_merged_partial_sessions_match_single_pass_sessionization(spark):
    seconds = sorted(Random(0).choices(range(0, 9000, 20), k=200))
    sessions = []
    for second in seconds:
        if not sessions or second - sessions[-1][-1] > GAP_SECONDS:
            sessions.append([])
        sessions[-1].append(second)

    rows = [(1, at(seconds=second), index % 3) for index, second in enumerate(seconds)]
    events_df = create_small_df(spark, rows, "key int, at timestamp, part int")

    def merge(sessions_df):
        return merge_sessions(sessions_df, "key", "events", GAP_SECONDS)

    partial_dfs = [
        merge(
            events_to_sessions(
                events_df.filter(F.col("part") == part), "key", "at", "events"
            )
        )
        for part in range(3)
    ]
    expected = [
        (1, at(seconds=session[0]), at(seconds=session[-1]), len(session))
        for session in sessions
    ]
    assert_rows_equal(merge(union_all(partial_dfs)), expected)
