"""Data skew tests: duplicates making up a third of the corpus are spread across tasks without broadcasting."""

from random import Random

import pytest

from sparkroster.llm import near_dedup
from sparkroster.llm.mixing import assign_cyclic_weights, mix_sources
from sparkroster.llm.substring_dedup import remove_duplicate_substrings
from sparkroster.operators import skew
from tests.llm.support import Document, create_corpus_df, make_documents, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_max_rows_per_task

DUPLICATE_COUNT = 600
DUPLICATED_DOCUMENT = Document(-1, generate_text(Random(-1), 100))
OTHER_DOCUMENTS = make_documents(
    generate_text(Random(seed), 12) for seed in range(2 * DUPLICATE_COUNT)
)


@pytest.fixture
def docs(wide_spark):
    return create_corpus_df(
        wide_spark, [DUPLICATED_DOCUMENT] * DUPLICATE_COUNT + OTHER_DOCUMENTS
    ).repartition(12)


def test_near_dedup_distributes_large_class_across_tasks(docs, monkeypatch):
    original_materialize = near_dedup.materialize
    max_task_row_counts = []

    def count_and_materialize(df, label):
        if label == "classes":
            max_task_row_counts.append(get_max_rows_per_task(df))
        return original_materialize(df, label)

    monkeypatch.setattr(near_dedup, "materialize", count_and_materialize)
    duplicates_df = near_dedup.group_near_duplicates(docs).filter(
        f"class_size = {DUPLICATE_COUNT}"
    )
    assert_rows_equal(
        duplicates_df.groupBy("kept").count(), [(True, 1), (False, DUPLICATE_COUNT - 1)]
    )
    assert (
        max(*max_task_row_counts, get_max_rows_per_task(duplicates_df))
        < DUPLICATE_COUNT / 2
    )


def test_mixing_distributes_duplicate_rows_across_tasks(docs, monkeypatch):
    monkeypatch.setattr(skew, "HARMLESS_ROWS", 10)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs))
    assert_rows_equal(
        mixed_df, [DUPLICATED_DOCUMENT] * DUPLICATE_COUNT + OTHER_DOCUMENTS
    )
    assert get_max_rows_per_task(mixed_df) < DUPLICATE_COUNT / 2


def test_substring_dedup_distributes_duplicate_rows_across_tasks(docs):
    cleaned_df = remove_duplicate_substrings(docs)
    assert_rows_equal(
        cleaned_df,
        [DUPLICATED_DOCUMENT._replace(text="")] * DUPLICATE_COUNT + OTHER_DOCUMENTS,
    )
    assert get_max_rows_per_task(cleaned_df) < DUPLICATE_COUNT / 2
