"""Frequent itemsets match a brute-force count of every combination."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from sparkroster.operators.itemsets import to_baskets, frequent_itemsets
from sparkroster.sources.storage import create_small_df
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(("min_baskets", "max_size"), [(1, 2), (4, 5)])
def test_frequent_itemsets(shuffling_spark, min_baskets, max_size):
    rng = Random(0)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(0, 6))) for _ in range(120)]
    baskets += [list("uvwxyz")] * 4 + [list("abcdefghijklmnop")]
    support_counts = Counter(
        itemset
        for items in baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(items, size)
    )
    df = create_small_df(
        shuffling_spark, [(items,) for items in baskets], "held array<string>"
    )
    itemsets_df = frequent_itemsets(
        to_baskets(df, F.col("held")), min_baskets, max_size
    )
    assert_rows_equal(
        itemsets_df,
        [entry for entry in support_counts.items() if entry[1] >= min_baskets],
    )
