"""One-to-one matching of requests to offers, without enumerating candidate pairs.

A block is the set of rows that share a blocking key (the `circle` column), and a row may belong to
many. Each iteration sorts the requests and offers within every block and proposes the n-th request
to the n-th offer. Each row accepts at most one proposal; unmatched rows go to the next iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import join_null_safe
from sparkroster.operators.sequences import ordered_window
from sparkroster.sources.storage import materialize, materialize_with_metrics, release


def blocking_keys(*match_cols: Column, any_of: Column | None = None) -> Column:
    """Build blocking keys shared by rows that match on all `match_cols` and an element of `any_of`.

    Nulls never match.
    """
    elements = (
        F.array(F.lit(0))
        if any_of is None
        else F.array_distinct(F.array_compact(any_of))
    )
    keys = F.transform(elements, lambda element: F.xxhash64(element, *match_cols))
    for column in match_cols:
        keys = F.when(column.isNotNull(), keys)
    return keys


def match_requests_to_offers(
    df: DataFrame, tiers: Sequence[Sequence[Column]]
) -> DataFrame:
    """Return matched (`request`, `offer`) pairs, each side identified by its unique `ticket`.

    `is_offer` distinguishes offers from requests, and rows with lower `precedence` sort first. A
    tier is a list of `blocking_keys` expressions, closest match first. The next tier starts only
    when no block in the current one has both an unmatched request and an unmatched offer. Block
    size affects how rows are partitioned, but never which rows are matched.
    """
    match_dfs = [df.select("ticket", "ticket").toDF("request", "offer").limit(0)]
    for tier in tiers:
        unmatched_df = _explode_blocking_keys(df, tier)
        pairs_df = union_all(match_dfs)
        for seed in count():
            previous_df = unmatched_df
            unmatched_df, metrics = materialize_with_metrics(
                _filter_unmatched_entries(previous_df, pairs_df),
                "entries",
                left=F.count("*"),
            )
            release(previous_df)
            if not metrics["left"]:
                break
            pairs_df = materialize(
                _propose_pairs(unmatched_df, metrics["left"], seed), "pairs"
            )
            match_dfs.append(pairs_df)
        release(unmatched_df)
    return union_all(match_dfs)


def _explode_blocking_keys(df: DataFrame, tier: Sequence[Column]) -> DataFrame:
    """Return one row per ticket and blocking key; `distance` is the index of its rule in `tier`."""
    keys_df = df.select("*", F.posexplode(F.array(*tier)).alias("distance", "circles"))
    return keys_df.select(
        "ticket",
        "is_offer",
        "precedence",
        "distance",
        F.explode("circles").alias("circle"),
    ).withColumn("circle", F.xxhash64("distance", "circle"))


def _filter_unmatched_entries(entries_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Keep unmatched entries in blocks that still contain both a request and an offer."""
    matched_df = pairs_df.select(F.explode(F.array("request", "offer")).alias("ticket"))
    unmatched_df = entries_df.join(matched_df, "ticket", "left_anti")
    has_both_sides = F.bool_or("is_offer") & ~F.bool_and("is_offer")
    blocks_df = (
        unmatched_df.groupBy("circle")
        .agg(has_both_sides.alias("has_both"))
        .filter("has_both")
    )
    return join_null_safe(unmatched_df, blocks_df, ["circle"], "left_semi")


def _propose_pairs(entries_df: DataFrame, num_entries: int, seed: int) -> DataFrame:
    """Run one matching iteration over `num_entries` entries, producing at least one pair."""
    # Order each block differently, otherwise the same rows would receive all the proposals.
    hashed_df = entries_df.withColumn(
        "lot", F.xxhash64(F.lit(seed), "circle", "ticket")
    )
    window = ordered_window(
        hashed_df, ["circle", "is_offer"], ["precedence", "lot"], num_entries
    )
    is_offer = F.col("is_offer")
    ticket = F.col("ticket")
    proposals_df = (
        window.with_running_count("turn", F.lit(True))
        .result()
        .groupBy("distance", "circle", "turn")
        .agg(
            F.max(F.when(~is_offer, ticket)).alias("request"),
            F.max(F.when(is_offer, ticket)).alias("offer"),
            F.sum("precedence").alias("precedence"),
            F.min("lot").alias("lot"),
        )
        .dropna()
    )
    best_proposal = F.min(
        F.struct("distance", "precedence", "lot", "request", "offer")
    ).alias("best")
    for side in ("request", "offer"):
        proposals_df = proposals_df.groupBy(side).agg(best_proposal).select("best.*")
    return proposals_df.select("request", "offer")
