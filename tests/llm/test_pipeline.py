"""Pipeline stages filter documents correctly, including edge cases, and handle empty input."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from sparkroster.llm import queries
from sparkroster.sources.storage import materialize
from tests.llm.support import (
    SYLLABLES,
    Document,
    create_corpus_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_rows


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(3)
    clean_docs = [
        Document(
            doc_id, generate_text(rng, 200, lang), lang, rng.choice(["web", "news"])
        )
        for doc_id, lang in enumerate(list(SYLLABLES) * 20, 100)
    ]
    exact_duplicate = Document(200, clean_docs[0].text.replace(" ", "\n"))
    near_duplicate = Document(201, replace_random_words(rng, clean_docs[0].text, 2))
    docs_df = create_corpus_df(
        spark,
        [*clean_docs, exact_duplicate, near_duplicate, *make_edge_case_documents()],
        clashing=True,
    )

    def count_doc_ids(df):
        return Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))

    *selection_stages, (_, packing_stage) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in selection_stages:
        output_df = materialize(stage(spark, docs_df, ""), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name], docs_df = (
            count_doc_ids(docs_df) - count_doc_ids(output_df),
            output_df,
        )
    assert dropped_ids["language_id"].keys() >= {1, 2, 3, 4, None}
    assert all(
        doc_id is None or 0 < doc_id < 100 for doc_id in dropped_ids["language_id"]
    )
    assert dropped_ids["exact_dedup"] >= Counter([200, 5, 5, None])
    assert dropped_ids["near_dedup"] == Counter([201, 2**63 - 1])
    assert max(count_doc_ids(docs_df).values()) > 1
    assert count_doc_ids(
        packing_stage(spark, docs_df, "").filter("piece = 0")
    ) == count_doc_ids(docs_df)


@pytest.mark.parametrize(
    "job",
    [
        queries.document_shards,
        queries.near_duplicate_classes,
        queries.packed_sequences,
        queries.secret_findings,
        queries.exact_duplicate_groups,
        queries.language_predictions,
        queries.license_findings,
        queries.source_mix,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, no_documents_dir, job):
    assert_rows_equal(job(spark, no_documents_dir), [])
