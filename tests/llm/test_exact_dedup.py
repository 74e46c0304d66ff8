"""Tests that exact deduplication matches the reference SQL and compares content, not just hashes."""

from pyspark.sql import functions as F

from sparkroster.catalog import get_reference_sql
from sparkroster.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from sparkroster.llm.queries import exact_duplicate_groups
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    Document,
    create_corpus_df,
    make_documents,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal


def test_report_matches_reference_sql_on_sample_and_edge_case_documents(
    spark, mixed_dir
):
    groups_df = exact_duplicate_groups(spark, mixed_dir)
    assert_matches_sql(groups_df, get_reference_sql(exact_duplicate_groups), mixed_dir)


def test_merges_salted_hot_keys_and_separates_hash_collisions(shuffling_spark):
    texts = ["a b", "cd"] * 300 + ["a  b", "e", "f", "e "]
    groups_df = group_exact_duplicates(
        create_corpus_df(shuffling_spark, make_documents(texts)), digest=F.length
    )
    expected_groups = {"ab": (600, 301), "cd": (1, 300), "e": (603, 2), "f": (602, 1)}
    expected = [
        (doc_id, *expected_groups[text.replace(" ", "")])
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"),
        [
            (doc_id, keep_id, size, doc_id == keep_id)
            for doc_id, keep_id, size in expected
        ],
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    retained_docs = [
        Document(2, "x y"),
        Document(4, " "),
        Document(None, "alone"),
        Document(2, "other"),
    ]
    dropped_docs = [
        Document(1, "xy"),
        Document(3, "x\ty"),
        Document(None, "x y"),
        Document(0, None),
    ]
    docs_df = create_corpus_df(spark, retained_docs * 2 + dropped_docs, clashing=True)
    assert_rows_equal(
        drop_exact_duplicates(docs_df),
        [(*document, *CONFLICTING_COLUMNS) for document in retained_docs],
    )
