"""Pearson and exact Spearman correlations between measures, using pairwise-complete records.

Ranks depend on the pair because each pair excludes different records. To avoid sorting the records,
one scan counts each value per paired measure, cumulative sums over the distinct values produce the
ranks, and a second scan joins them back.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkroster.functions.numbers import is_finite, magnitude_band
from sparkroster.operators.joins import StoredLookup
from sparkroster.sources.outputs import run_concurrently
from sparkroster.sources.storage import materialize, release, create_small_df
from sparkroster.sources.tables import read_clean_employees

MEASURES = (
    "age",
    "salary",
    "rating",
    "bonus",
    "projects_completed",
    "satisfaction_score",
)


def correlate(records: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute `pair_count`, `pearson` and `spearman` for each pair of numeric columns.

    Each pair uses only records where both values are finite, and ties receive their average rank.
    The correlations are null unless both measures vary over those records.
    """
    doubles = [F.col(measure).cast("double") for measure in measures]
    values = records.select(
        *(F.when(is_finite(value), value) for value in doubles)
    ).toDF(*measures)
    pairs = list(combinations(measures, 2))
    observations = [
        F.struct(
            F.lit(pair_id).alias("pair"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
            F.col(f"_{a}_ranks")[b].alias("rank_a"),
            F.col(f"_{b}_ranks")[a].alias("rank_b"),
        )
        for pair_id, (a, b) in enumerate(pairs)
    ]
    # Compare min and max, since floating-point error can give a constant column nonzero variance.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlations = (
        _with_ranks(values)
        .select(F.inline(F.array(*observations)))
        .filter(F.isnotnull("a") & F.isnotnull("b"))
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(both_vary, _correlation("a", "b")).alias("pearson"),
            F.when(both_vary, _correlation("rank_a", "rank_b")).alias("spearman"),
        )
    )
    pair_names = create_small_df(
        records.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair int, measure_a string, measure_b string",
    )
    return (
        pair_names.join(correlations, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )


def _correlation(a: str, b: str) -> Column:
    """Compute Pearson correlation without `corr`, which fails on constant columns in ANSI mode."""
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)


def _with_ranks(values: DataFrame) -> DataFrame:
    """Add a `_<measure>_ranks` struct per column, holding its rank for each paired measure."""
    ranks = materialize(_rank_values(values), "ranks")
    rank_dfs = {
        name: ranks.filter(F.col("measure") == index).select(
            F.col("value").alias(name), F.col("ranks").alias(f"_{name}_ranks")
        )
        for index, name in enumerate(values.columns)
    }
    lookups = run_concurrently(
        values.sparkSession,
        {name: partial(StoredLookup.of, df) for name, df in rank_dfs.items()},
    )
    release(ranks)
    ranked = values
    for name, lookup in lookups.items():
        ranked = lookup.join(ranked, [name], "left", census=values)
    return ranked


def _rank_values(values: DataFrame) -> DataFrame:
    """Rank each measure's distinct values, using windows partitioned by narrow magnitude bands."""
    counts = {other: f"_with_{other}" for other in values.columns}
    value_counts = (
        values.select(
            *(
                F.isnotnull(other).alias(count_col)
                for other, count_col in counts.items()
            ),
            F.posexplode(F.array(*values.columns)).alias("measure", "value"),
        )
        .filter(F.isnotnull("value"))
        .groupBy("measure", "value")
        .agg(*(F.count_if(count_col).alias(count_col) for count_col in counts.values()))
        .withColumn("band", magnitude_band("value"))
    )
    band_window = Window.partitionBy("measure").orderBy("band")
    band_offsets = value_counts.groupBy("measure", "band").agg(
        *(
            (F.sum(F.sum(c)).over(band_window) - F.sum(c)).alias(f"{c}_below")
            for c in counts.values()
        )
    )
    value_window = Window.partitionBy("measure", "band").orderBy("value")
    ranks = [
        (F.col(f"{c}_below") + F.sum(c).over(value_window) - (F.col(c) - 1) / 2).alias(
            other
        )
        for other, c in counts.items()
    ]
    return value_counts.join(band_offsets, ["measure", "band"]).select(
        "measure", "value", F.struct(*ranks).alias("ranks")
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correlations among age, salary, rating, bonus, completed projects and satisfaction."""
    return correlate(read_clean_employees(spark, data_dir))
