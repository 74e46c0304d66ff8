"""Approximate executor loss in a local session by unregistering shuffle output."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from sparkroster.sources.outputs import run_concurrently
from tests.support.compare import assert_rows_equal

SHUFFLE_LOSS_INTERVAL_SECONDS = 0.3
# Cap the injected losses so that every stage eventually completes, even on a slow machine.
NUM_SHUFFLE_LOSSES = 80


def assert_same_rows_under_shuffle_loss(
    spark: SparkSession, jobs: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Assert that each job returns the same rows when all shuffle output is repeatedly lost."""
    actions = {name: lambda job=job: job().toArrow() for name, job in jobs.items()}
    expected = run_concurrently(spark, actions)
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        for _ in range(NUM_SHUFFLE_LOSSES):
            if not stop_event.wait(SHUFFLE_LOSS_INTERVAL_SECONDS):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    threading.Thread(target=inject_shuffle_loss).start()
    try:
        actual = run_concurrently(spark, actions)
    finally:
        stop_event.set()
    for name, rows in actual.items():
        assert_rows_equal(rows, expected[name])
