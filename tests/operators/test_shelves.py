"""Lookups on a table sorted by bucket push their filter down to the Parquet scan."""

from sparkroster.operators.shelves import (
    sort_by_bucket,
    filter_by_buckets,
    collect_buckets,
    with_bucket,
)
from sparkroster.sources.storage import materialize
from tests.support.compare import collect_rows
from tests.support.plans import get_initial_plan


def test_bucket_filter_is_selective_and_pushed_down(spark):
    bucketed_df = materialize(
        sort_by_bucket(with_bucket(spark.range(50_000), "id")), "shelved"
    )
    [buckets] = bucketed_df.filter("id IN (3, 40000)").agg(collect_buckets()).first()
    filtered_df = filter_by_buckets(bucketed_df, buckets).select("id")
    assert {(3,), (40_000,)} <= set(collect_rows(filtered_df))
    assert filtered_df.count() < 200
    assert "PushedFilters: [In(shelf" in get_initial_plan(filtered_df, "formatted")
    assert filter_by_buckets(bucketed_df, []).isEmpty()
