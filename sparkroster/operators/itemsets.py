"""Co-occurrence counts over baskets.

A basket is a sorted array of distinct `items`, with its occurrence count in `copies`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import join_summary
from sparkroster.sources.storage import materialize


def to_baskets(df: DataFrame, items: Column) -> DataFrame:
    """Return one basket per distinct value of `items`, so duplicates are expanded only once."""
    return df.groupBy(items.alias("items")).agg(F.count("*").alias("copies"))


def count_items(baskets_df: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each `item`."""
    return _count_by(
        baskets_df.select(F.explode("items").alias("item"), "copies"), "item"
    )


def count_pairs(baskets_df: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each pair of items `first` < `second`.

    Pairs are generated within each row and streamed into a partial aggregation, which avoids a
    self-join.
    """
    exploded_df = baskets_df.select("*", F.posexplode("items").alias("index", "first"))
    pairs_df = exploded_df.select(
        "first", F.explode(_slice_after("items", "index")).alias("second"), "copies"
    )
    return _count_by(pairs_df, "first", "second")


def frequent_itemsets(
    baskets_df: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find every sorted `itemset` of 2 to `max_size` items in at least `min_baskets` `baskets`.

    Itemsets grow one item at a time (Agrawal and Srikant's Apriori). Only frequent itemsets are
    extended, and only by items that also form a frequent itemset in place of the last item, which
    avoids enumerating all combinations of a large basket. Spark ML's FP-growth has no size limit
    and would enumerate every subset of a large basket that meets the minimum support.
    """
    if max_size < 2:
        raise ValueError("an itemset has at least two items")
    is_frequent = F.col("baskets") >= min_baskets
    pairs_df = count_pairs(baskets_df).select(
        F.array("first", "second").alias("itemset"), "baskets"
    )
    frequent_dfs = [materialize(pairs_df.filter(is_frequent), "itemsets")]
    prefixes_df = _extend_itemsets(
        baskets_df.withColumn("itemset", F.slice("items", 1, 0))
    )
    for _ in range(max_size - 2):
        prefixes_df = _extend_itemsets(
            _keep_frequent_extensions(prefixes_df, frequent_dfs[-1])
        )
        counts_df = _count_by(_extend_itemsets(prefixes_df), "itemset")
        frequent_dfs.append(materialize(counts_df.filter(is_frequent), "itemsets"))
    return union_all(frequent_dfs)


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("copies").alias("baskets"))


def _slice_after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def _extend_itemsets(prefixes_df: DataFrame) -> DataFrame:
    """Extend each `itemset` by each of its `items`, keeping the later items as candidates."""
    return prefixes_df.select("*", F.posexplode("items").alias("index", "item")).select(
        F.concat("itemset", F.array("item")).alias("itemset"),
        _slice_after("items", "index").alias("items"),
        "copies",
    )


def _keep_frequent_extensions(
    prefixes_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """Prune `items` to those that extend the row's `itemset` to an itemset in `frequent_df`."""
    extensions_df = frequent_df.groupBy(
        F.slice("itemset", 1, F.size("itemset") - 1).alias("itemset")
    ).agg(F.collect_list(F.element_at("itemset", -1)).alias("allowed"))
    return join_summary(
        prefixes_df.filter(F.size("items") > 1), extensions_df, ["itemset"]
    ).select("itemset", F.array_intersect("items", "allowed").alias("items"), "copies")
