"""Exact descending rankings, within groups of any size or over a whole table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkroster.functions.numbers import magnitude_band, sum_or_zero
from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import join_null_safe, join_summary
from sparkroster.operators.sequences import number_rows
from sparkroster.operators.skew import skew_threshold
from sparkroster.sources.storage import materialize, materialize_with_metrics

_BAND = "_band"


def with_rank_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add rank statistics for a non-null numeric `value_col` per group; `group_cols` may be empty.

    The added columns are `rank`, `rows_through` and `sum_through` (over the rows with at least
    this value), `group_size` and `group_sum`. Passing `tie_break` columns also adds `dense_rank`
    and `position`, the row number with ties broken by those columns.

    Groups are bucketed into narrow value bands. A small table of band totals provides each band's
    offsets, so rows only need ranking within their band: one shuffle and one sort. For skewed
    bands, which exceed one task's share of the rows, distinct values are ranked and joined back.
    """
    band_keys = [*group_cols, _BAND]
    banded_df = df.withColumn(_BAND, magnitude_band(value_col))
    totals_df, metrics = materialize_with_metrics(
        _band_totals(banded_df, group_cols, value_col, count_values=bool(tie_break)),
        "bands",
        fullest=F.nvl(F.max("_band_rows"), F.lit(0)),
        rows=sum_or_zero("_band_rows"),
    )
    threshold = skew_threshold(df, metrics["rows"])
    if metrics["fullest"] <= threshold:
        ranked_df = join_null_safe(
            _rank_rows(banded_df, band_keys, value_col, tie_break), totals_df, band_keys
        )
    else:
        # Safe to broadcast: there are fewer skewed bands than tasks.
        skewed_df = F.broadcast(totals_df.filter(F.col("_band_rows") > threshold))
        by_row_df = _rank_rows(
            join_null_safe(banded_df, skewed_df, band_keys, "left_anti"),
            band_keys,
            value_col,
            tie_break,
        )
        by_value_df = _rank_values(
            join_null_safe(banded_df, skewed_df, band_keys, "left_semi"),
            band_keys,
            value_col,
            tie_break,
        )
        ranked_df = union_all(
            [
                join_null_safe(by_row_df, totals_df, band_keys),
                join_null_safe(by_value_df, skewed_df, band_keys),
            ]
        )

    rank_stats = {
        "rank": F.col("_rows_above") + F.col("_rank"),
        "rows_through": F.col("_rows_above") + F.col("_rows_through"),
        "sum_through": F.col("_sum_above") + F.col("_sum_through"),
    }
    if tie_break:
        rank_stats["dense_rank"] = F.col("_values_above") + F.col("_dense_rank")
        rank_stats["position"] = F.col("_rows_above") + F.col("_position")
    return ranked_df.withColumns(rank_stats).select(
        *df.columns, *rank_stats, "group_size", "group_sum"
    )


def _band_totals(
    banded_df: DataFrame, group_cols: Sequence[str], value_col: str, count_values: bool
) -> DataFrame:
    totals = {"rows": F.count("*"), "sum": F.sum(value_col)}
    if count_values:
        totals["values"] = F.count_distinct(value_col)
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc(_BAND))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        banded_df.groupBy(*group_cols, _BAND)
        .agg(*(total.alias(f"_band_{name}") for name, total in totals.items()))
        .select(
            *group_cols,
            _BAND,
            "_band_rows",
            F.sum("_band_rows").over(group_window).alias("group_size"),
            F.sum("_band_sum").over(group_window).alias("group_sum"),
            *(
                F.nvl(F.sum(f"_band_{name}").over(preceding_window), F.lit(0)).alias(
                    f"_{name}_above"
                )
                for name in totals
            ),
        )
    )


def _rank_rows(
    banded_df: DataFrame,
    band_keys: Sequence[str],
    value_col: str,
    tie_break: Sequence[str],
) -> DataFrame:
    desc_window = Window.partitionBy(*band_keys).orderBy(F.desc(value_col))
    tie_break_window = Window.partitionBy(*band_keys).orderBy(
        F.desc(value_col), *tie_break
    )
    return banded_df.withColumns(
        {
            "_position": F.row_number().over(tie_break_window),
            "_rank": F.rank().over(desc_window),
            "_dense_rank": F.dense_rank().over(desc_window),
            "_rows_through": F.count("*").over(desc_window),
            "_sum_through": F.sum(value_col).over(desc_window),
        }
    )


def _rank_values(
    banded_df: DataFrame,
    band_keys: Sequence[str],
    value_col: str,
    tie_break: Sequence[str],
) -> DataFrame:
    value_keys = [*band_keys, value_col]
    if tie_break:
        banded_df = number_rows(banded_df, [*value_keys, *tie_break], "_serial").rows
    else:
        banded_df = banded_df.withColumn("_serial", F.lit(0))
    desc_window = Window.partitionBy(*band_keys).orderBy(F.desc(value_col))
    value_ranks_df = (
        banded_df.groupBy(*value_keys)
        .agg(F.count("*").alias("_ties"), F.min("_serial").alias("_first_serial"))
        .withColumns(
            {
                "_dense_rank": F.row_number().over(desc_window),
                "_rows_through": F.sum("_ties").over(desc_window),
                "_sum_through": F.sum(
                    F.col(value_col).cast("double") * F.col("_ties")
                ).over(desc_window),
            }
        )
        .withColumn("_rank", F.col("_rows_through") - F.col("_ties") + 1)
    )
    position = F.col("_rank") + F.col("_serial") - F.col("_first_serial")
    return join_summary(banded_df, value_ranks_df, value_keys).withColumn(
        "_position", position
    )


def top_ranked(
    df: DataFrame, group_cols: Sequence[str], value_col: str, max_rank: int
) -> DataFrame:
    """Return rows whose `rank` by `value_col` in their group is at most `max_rank`, including ties.

    Only the top values are ranked. The row-number limit is applied before the shuffle, so each
    task emits at most `max_rank` rows per group regardless of the number of ties.
    """
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    top_values_df = (
        df.select(
            *group_cols, value_col, F.row_number().over(desc_window).alias("_place")
        )
        .filter(F.col("_place") <= max_rank)
        .groupBy(*group_cols, value_col)
        .agg(F.min("_place").cast("bigint").alias("rank"))
    )
    return join_summary(df, top_values_df, [*group_cols, value_col])


@dataclass(frozen=True)
class Cutoff:
    """The boundary of a table's top N rows, sorted ascending by the struct `key`.

    `last` is the key of the last included row. If excluded rows tie with it, `seats_left` is the
    number of rows with that key that belong in the top N.
    """

    key: Column
    last: Column | None
    seats_left: int | None = None


def find_cutoff(df: DataFrame, sort_key: Column, n: int) -> Cutoff:
    """Find the cutoff for the first `n` rows with a single top-k scan, which needs no shuffle."""
    keys_df = df.select(sort_key.alias("key"))
    sorted_keys = [row.key for row in keys_df.orderBy("key").limit(n + 1).collect()]
    top_keys = sorted_keys[:n]
    overflow_keys = sorted_keys[n:]
    if not top_keys:
        return Cutoff(sort_key, None)
    last_key = F.struct(*map(F.lit, top_keys[-1])).cast(
        keys_df.schema["key"].dataType.simpleString()
    )
    return Cutoff(
        sort_key,
        last_key,
        top_keys.count(top_keys[-1]) if top_keys[-1] in overflow_keys else None,
    )


def flag_top_n(df: DataFrame, cutoff: Cutoff, output_col: str) -> DataFrame:
    """Flag exactly the rows up to the cutoff, equivalent to a global `row_number() <= n`.

    This is a projection unless the cutoff splits rows with equal keys. In that case the tied rows
    are materialized with stable ids to decide which of them are included.
    """
    if cutoff.last is None:
        return df.withColumn(output_col, F.lit(False))
    flagged_df = df.withColumn(output_col, cutoff.key <= cutoff.last)
    if cutoff.seats_left is None:
        return flagged_df
    is_tied = cutoff.key == cutoff.last
    tied_df = materialize(
        df.filter(is_tied).withColumn("_serial", F.monotonically_increasing_id()),
        "tied",
    )
    tie_cutoff = find_cutoff(tied_df, F.struct("_serial"), cutoff.seats_left)
    return flagged_df.filter(~is_tied).unionByName(
        flag_top_n(tied_df, tie_cutoff, output_col).drop("_serial")
    )
