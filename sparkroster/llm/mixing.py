"""Weighted source mixing by pivotal dependent rounding, using only built-in DataFrame functions.

A source sampled at 1.4 times its word count needs an expected 1.4 copies of each document. Rounding
these independently would add random error to the total. Instead, pairs of documents randomly
transfer fractional mass, preserving their expected word counts, until one has an integer copy count
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method",
1998). The other carries the residual to the next pair. Small blocks are rounded in parallel and
their residuals are merged by tree reduction, so a source of any size is spread across all tasks.

The final residual cannot be paired and tends to belong to a very long document. Long documents are
therefore rounded first, and short documents compensate for their rounding error.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.functions.numbers import sum_or_zero
from sparkroster.llm.corpus import WHITESPACE_CHARS, document_key, lot, text_or_empty
from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import join_null_safe, join_summary
from sparkroster.operators.sequences import number_rows, ordered_window
from sparkroster.sources.storage import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The output targets `share` times the corpus word count, with at most `max_copies` copies of any
    document. Each node of the reduction tree combines about `fan_in` fractions.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError("share must be at least 0, max_copies 1 and fan_in 2")


DEFAULT_MIX_CONFIG = MixConfig()


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources_df = materialize(docs.select("source").distinct(), "sources")
    numbered_df = number_rows(sources_df, [F.asc_nulls_last("source")], "turn").rows
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    weight_index = (F.col("turn") % len(cycle)).cast("int")
    return numbered_df.select("source", F.get(weights, weight_index).alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Compute per-document copy counts so each `source` contributes in proportion to its `weight`.

    A document's `size` is its word count. A source's `target` is capped at `max_copies` times its
    `source_size`, and the excess is redistributed to other sources by weight. A source's output is
    within half its mean document size of the target, or half its maximum document size if there
    are too few short documents to compensate. Null is treated as a regular source. Sources without
    a positive weight and null or blank texts get no copies. Duplicate rows are all counted.

    Returns one row per input row: `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.
    The result depends on the seed, but not on the order or partitioning of the rows.
    """
    plan_df = _with_copy_counts(docs, F.struct("doc_id", "source"), weights, config)
    return plan_df.select("row.*", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Resample the full rows of `docs` according to the copy counts from `plan_mix`."""
    plan_df = _with_copy_counts(docs, F.struct("*"), weights, config)
    return plan_df.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _with_copy_counts(
    docs: DataFrame, row: Column, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each document's `row` with its plan columns. Duplicates are rounded as one unit."""
    source = F.concat_ws("", F.isnull("source").cast("int"), "source")
    key = F.unhex(F.md5(F.concat(document_key(), source.cast("binary")))).alias("key")
    size = (
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+"))
        .cast("bigint")
        .alias("size")
    )
    units_df, metrics = materialize_with_metrics(
        docs.groupBy(key, "source", size).agg(F.count("*").alias("repeats")),
        "units",
        repeats=F.max("repeats"),
    )
    sources_df, max_blocks = _compute_source_targets(units_df, weights, config)
    totals_df = _round_copy_counts(
        join_summary(units_df, sources_df, ["source"]), max_blocks, config
    )
    window = ordered_window(
        docs.select(key, row.alias("row")), ["key"], ["key"], metrics["repeats"]
    )
    copies = F.call_function(
        "div", F.col("total") + F.col("turn") - 1, F.col("repeats")
    )
    return (
        window.with_running_count("turn", F.lit(True))
        .result_with(totals_df, ["key"])
        .withColumn("copies", copies)
    )


def _compute_source_targets(
    units_df: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return per-source sizes, `target` and number of `blocks`, plus the maximum block count."""
    word_count = F.sum(F.col("size") * F.col("repeats"))
    nonempty_count = F.sum(F.when(F.col("size") > 0, F.col("repeats")))
    sizes_df = units_df.groupBy("source").agg(
        word_count.alias("source_size"),
        F.nvl(word_count / nonempty_count, F.lit(0.0)).alias("mean_size"),
        F.ceil(F.count("*") / config.fan_in).alias("blocks"),
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df, metrics = materialize_with_metrics(
        join_null_safe(sizes_df, weights, ["source"], "left").withColumn(
            "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        ),
        "source-sizes",
        words=sum_or_zero("source_size"),
        widest=F.max("blocks"),
    )

    # Iterate because capping a source raises the other sources' targets, which may cap them too.
    cap = F.col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_words, uncapped_weight = sources_df.agg(
            sum_or_zero(F.when(is_capped, cap)),
            sum_or_zero(F.when(~is_capped, F.col("weight"))),
        ).first()
        required = (
            (config.share * metrics["words"] - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if required <= words_per_weight:
            target = F.least(F.col("weight") * words_per_weight, cap)
            return sources_df.withColumn("target", target), metrics["widest"] or 1
        words_per_weight = required


def _round_copy_counts(
    units_df: DataFrame, max_blocks: int, config: MixConfig
) -> DataFrame:
    """Add each unit's `total` copies. Each row gets its source's rate, rounded up or down."""

    def with_total(df: DataFrame, rate: Column) -> DataFrame:
        expected_copies = F.when(F.col("size") > 0, F.col("repeats") * rate).otherwise(
            0.0
        )
        rounded_up_df = _apply_dependent_rounding(
            df.withColumn("owed", expected_copies), max_blocks, config
        )
        return df.join(
            rounded_up_df.withColumn("extra", F.lit(1)), "key", "left"
        ).select(
            *units_df.columns,
            (F.floor(expected_copies) + F.nvl("extra", F.lit(0))).alias("total"),
        )

    is_long = F.col("size") > F.col("mean_size")
    rate = F.try_divide("target", "source_size")
    long_df = materialize(with_total(units_df.filter(is_long), rate), "long-units")
    short_target = F.first("target") - F.sum(F.col("size") * F.col("total"))
    short_size = F.first("source_size") - F.sum(F.col("size") * F.col("repeats"))
    rates_df = long_df.groupBy("source").agg(
        F.try_divide(short_target, short_size).alias("needed")
    )
    short_df = join_summary(units_df.filter(~is_long), rates_df, ["source"], "left")
    short_rate = F.least(F.greatest(F.nvl("needed", rate), F.floor(rate)), F.ceil(rate))
    return long_df.unionByName(with_total(short_df, short_rate))


def _apply_dependent_rounding(
    units_df: DataFrame, max_blocks: int, config: MixConfig
) -> DataFrame:
    """Return the `key` of each unit whose fractional copy count is rounded up."""
    mass = (F.col("owed") - F.floor("owed")) * F.col("size")
    fractions_df = units_df.filter(mass > 0).select(
        "source",
        F.pmod(F.xxhash64(F.lit(config.seed), "key"), F.col("blocks")).alias("block"),
        F.struct("size", "key", mass.alias("mass")).alias("fraction"),
    )
    rounded_up_dfs = []
    for level in count():
        # Process the largest documents first so that each block's residual tends to be small.
        sorted_fractions = F.sort_array(F.collect_list("fraction"), asc=False)
        blocks_df = materialize(
            fractions_df.groupBy("source", "block")
            .agg(sorted_fractions.alias("entrants"))
            .select(
                "source",
                "block",
                _round_pairwise("entrants", config.seed, level).alias("outcome"),
            ),
            "duels",
        )
        rounded_up_dfs.append(
            blocks_df.select(F.explode("outcome.winners").alias("key"))
        )
        fractions_df = blocks_df.select(
            "source",
            F.floor(F.col("block") / config.fan_in).alias("block"),
            "outcome.fraction",
        )
        if max_blocks == 1:
            break
        max_blocks = math.ceil(max_blocks / config.fan_in)
    # Round each source's final residual to the nearest integer.
    residual_df = fractions_df.select("fraction.*").filter(
        2 * F.col("mass") >= F.col("size")
    )
    return union_all([*rounded_up_dfs, residual_df.select("key")])


def _round_pairwise(fractions_col: str, seed: int, level: int) -> Column:
    """Reduce an array of fractions to the rounded-up keys (`winners`) and one residual `fraction`.

    A fraction's `mass` is its fractional copy count multiplied by its document's `size`.
    """

    def make_state(keys: Column, residual: Column, mass: Column) -> Column:
        fraction = residual.withField("mass", mass)
        return F.struct(keys.alias("winners"), fraction.alias("fraction"))

    def round_pair(acc: Column, current: Column) -> Column:
        residual, keys = acc["fraction"], acc["winners"]
        mass = residual["mass"] + current["mass"]

        def transfer_mass(dst: Column, src: Column) -> Column:
            rounded_up = make_state(
                F.concat(keys, F.array(dst["key"])), src, mass - dst["size"]
            )
            return F.when(mass >= dst["size"], rounded_up).otherwise(
                make_state(keys, dst, mass)
            )

        gain = F.least(residual["size"] - residual["mass"], current["mass"])
        loss = F.least(residual["mass"], current["size"] - current["mass"])
        residual_gains = (
            lot(F.lit(seed), F.lit(level), current["key"]) * (gain + loss) < loss
        )
        return F.when(residual_gains, transfer_mass(residual, current)).otherwise(
            transfer_mass(current, residual)
        )

    first = F.get(fractions_col, 0)
    initial_state = make_state(F.array().cast("array<binary>"), first, first["mass"])
    return F.aggregate(
        F.slice(fractions_col, 2, F.size(fractions_col)), initial_state, round_pair
    )
