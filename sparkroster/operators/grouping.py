"""Per-key reductions that use partial aggregation to shrink hot keys before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summary_aggregates(measure: str) -> list[Column]:
    """Return the aggregate expressions avg_MEASURE, max_MEASURE and min_MEASURE."""
    return [
        F.avg(measure).alias(f"avg_{measure}"),
        F.max(measure).alias(f"max_{measure}"),
        F.min(measure).alias(f"min_{measure}"),
    ]


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by `order_cols` (nulls sort first).

    Named `aggregates` are computed over all rows of each key and added as extra columns.
    """
    payload_cols = [column for column in df.columns if column not in keys]
    last_row = F.max_by(F.struct(*payload_cols), F.struct(*order_cols)).alias("_last")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    output_cols = [
        column if column in keys else f"_last.{column}" for column in df.columns
    ]
    return df.groupBy(*keys).agg(last_row, *agg_exprs).select(*output_cols, *aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
