"""Helpers for inspecting physical plans and row distribution across tasks."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_initial_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the initial physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution."""
    df.collect()
    return get_initial_plan(df).split("== Initial Plan ==")[0]


def get_max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows produced by any task in the final stage."""
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )
