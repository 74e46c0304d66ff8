"""Tests for Pearson and Spearman correlations against a hand-computed example."""

import statistics

from sparkroster.plans.workforce.correlations import correlate
from tests.support.compare import assert_rows_equal
from tests.support.rows import INFINITY, NAN, make_employee, create_dataframe


def test_ranks_pairwise_complete_rows_and_returns_null_for_constant_columns(spark):
    ages = [20, 30, 30, 90, 25, 26, 27]
    bonuses = [5.0, 1.0, 8.0, 9.0, None, NAN, INFINITY]
    records = [
        make_employee(1, age=a, bonus=b, salary=0.1)
        for a, b in zip(ages, bonuses, strict=True)
    ]
    pearson = statistics.correlation(ages[:4], bonuses[:4])
    spearman = statistics.correlation([1, 2.5, 2.5, 4], [2, 1, 3, 4])
    assert_rows_equal(
        correlate(create_dataframe(spark, records), ["age", "salary", "bonus"]),
        [
            ("age", "salary", 7, None, None),
            ("age", "bonus", 4, pearson, spearman),
            ("salary", "bonus", 4, None, None),
        ],
    )
