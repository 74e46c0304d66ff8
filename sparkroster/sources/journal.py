"""Run journal that records one JSON line per step, whether the run succeeds or fails."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.sources.storage import join_path, create_small_df

JOURNAL_NAME = "processing_journal.jsonl"
SUCCESS = "success"
FAILED = "failed"


class Step:
    """Operation names logged for the steps of a batch run, in execution order."""

    READ = "read_input_data"
    QUALITY = "data_quality_checks"
    DERIVE = "basic_transformations"
    DEPARTMENTS = "aggregations_and_grouping"
    RANKINGS = "window_functions_example"
    NESTED = "complex_transformations"
    SEGMENTS = "filtering_and_joins"
    TRENDS = "time_series_analysis"
    SAVE = "save_outputs"
    WHOLE_RUN = "whole_run"


logger = logging.getLogger(__name__)


class RunJournal:
    """Buffers a run's entries and appends them to the journal when the run ends.

    Use it as a context manager around the run, and wrap each step in `step`. The `run_id` is
    derived from the start time, so later runs have higher ids.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, feed: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = output_dir
        self.feed = feed
        self.run_id = time.time_ns() // 1000
        self.entries: list[dict[str, Any]] = []

    def log(
        self, operation: str, status: str, details: dict[str, Any] | None = None
    ) -> None:
        """Add an entry. `details` can still be updated until the run ends."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        self.entries.append(
            {
                "timestamp": now.isoformat(timespec="microseconds"),
                "operation": operation,
                "status": status,
                "details": {} if details is None else details,
                "run_id": self.run_id,
                "line_no": len(self.entries) + 1,
                "feed": self.feed,
            }
        )
        logger.info("run %s: %s %s", self.run_id, operation, status)

    @contextmanager
    def step(self, operation: str) -> Iterator[dict[str, Any]]:
        """Log the enclosed block as one step, yielding a details dict to populate."""
        details: dict[str, Any] = {}
        try:
            yield details
        except BaseException as error:
            self.log(operation, FAILED, {"error": str(error)})
            raise
        self.log(operation, SUCCESS, details)

    def __enter__(self) -> "RunJournal":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self._store()
            return
        self.log(Step.WHOLE_RUN, FAILED, {"error": str(error)})
        try:
            self._store()
        except Exception:
            # Don't let a journal write failure mask the original error.
            logger.exception(
                "could not store the journal of failed run %s", self.run_id
            )

    def _store(self) -> None:
        lines = [(json.dumps(entry),) for entry in self.entries]
        journal_df = create_small_df(self.spark, lines, "value string")
        journal_df.write.mode("append").text(join_path(self.folder, JOURNAL_NAME))


def read_journal_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the journal entries of all runs in `output_dir`, using the `journal_lines` schema."""
    lines_df = spark.read.text(join_path(output_dir, JOURNAL_NAME))
    line_metadata = F.from_json("value", "run_id bigint, line_no int, feed string")
    return lines_df.select(line_metadata.alias("origin"), "value").select(
        "origin.*", F.col("value").alias("line_text")
    )
