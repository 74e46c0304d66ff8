"""Exact (selection-based) and approximate (sketch-based) percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkroster.functions.numbers import magnitude_band, percent_rank_from_counts
from sparkroster.operators.joins import join_summary

# A sketch's rank error is at most 1 / SKETCH_ACCURACY of the group's row count.
SKETCH_ACCURACY = 1000
GRID_HALVINGS = 7
_BAND = "_band"


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group with `group_size` and linearly interpolated percentiles pPERCENT.

    The built-in `percentile` collects all of a group's values in one task. Instead, a first pass
    counts rows per value band to find the few bands that contain a target position. A second pass
    aggregates the distinct values of those bands only.
    """
    banded_df = df.select(
        *group_cols, value_col, magnitude_band(value_col).alias(_BAND)
    )
    bounds = {percent: _neighbouring_positions(percent) for percent in percents}

    band_counts_df = banded_df.groupBy(*group_cols, _BAND).agg(
        F.count("*").alias("_rows")
    )
    target_bands_df = (
        _with_start_positions(band_counts_df, group_cols, _BAND)
        .withColumn("group_size", F.sum("_rows").over(Window.partitionBy(*group_cols)))
        .filter(
            F.greatest(
                *(
                    _contains_position(position)
                    for pair in bounds.values()
                    for position in pair
                )
            )
        )
        .select(*group_cols, _BAND, "group_size", F.col("_start").alias("_band_start"))
    )
    value_counts_df = (
        join_summary(banded_df, target_bands_df, [*group_cols, _BAND])
        .groupBy(*group_cols, _BAND, "group_size", "_band_start", value_col)
        .agg(F.count("*").alias("_rows"))
    )
    positions_df = _with_start_positions(
        value_counts_df, [*group_cols, _BAND], value_col
    ).withColumn("_start", F.col("_start") + F.col("_band_start"))

    def interpolate(percent: int) -> Column:
        lower, upper = (
            F.max(F.when(_contains_position(position), F.col(value_col).cast("double")))
            for position in bounds[percent]
        )
        fraction = (F.col("group_size") - 1) * percent % 100 / 100
        return (lower + (upper - lower) * fraction).alias(f"p{percent}")

    return positions_df.groupBy(*group_cols, "group_size").agg(
        *map(interpolate, percents)
    )


def _neighbouring_positions(percent: int) -> tuple[Column, Column]:
    position = (F.col("group_size") - 1) * percent / 100
    return F.floor(position), F.ceil(position)


def _with_start_positions(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add `_start`, the 0-based offset within the group: the sum of all preceding `_rows`."""
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    )
    return counts_df.withColumn("_start", running_count - F.col("_rows"))


def _contains_position(position: Column) -> Column:
    return (position - F.col("_start")).between(0, F.col("_rows") - 1)


def approx_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return `group_size` and an `estimate` (an actual input value) per group and `percentile`."""
    probabilities = [percent / 100 for percent in percents]
    estimates_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("group_size"),
        F.lit(list(percents)).alias("percentile"),
        F.percentile_approx(value_col, probabilities, SKETCH_ACCURACY).alias(
            "estimate"
        ),
    )
    return estimates_df.select(
        *group_cols, "group_size", F.inline(F.arrays_zip("percentile", "estimate"))
    )


def with_approx_percent_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add an approximate descending `percent_rank` with an absolute error of at most 0.01.

    Each group is summarized by a grid of evenly spaced quantiles, and each row is located in the
    grid by binary search. Rows are never sorted, and are not shuffled as long as the grids can be
    broadcast. Rounding to a whole number of rows makes the result exact for small groups.
    """
    num_points = 2**GRID_HALVINGS - 1
    probabilities = [(point + 0.5) / num_points for point in range(num_points)]
    grids_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("_size"),
        F.percentile_approx(value_col, probabilities, SKETCH_ACCURACY).alias("_grid"),
    )
    positions_df = join_summary(df, grids_df, group_cols).withColumn(
        "_passed", F.lit(0)
    )
    grid_index = F.col("_passed")
    group_size = F.col("_size")
    for exponent in reversed(range(GRID_HALVINGS)):
        step = 2**exponent
        is_at_or_above = F.get("_grid", grid_index + (step - 1)) <= F.col(value_col)
        positions_df = positions_df.withColumn(
            "_passed", grid_index + F.when(is_at_or_above, step).otherwise(0)
        )
    rows_above = F.least(
        F.rint(group_size * (num_points - grid_index) / num_points), group_size - 1
    )
    return positions_df.select(
        *df.columns, percent_rank_from_counts(rows_above, group_size).alias(output_col)
    )
