"""Tests for language identification: gradient correctness, full-text coverage and holdout accuracy."""

import zlib
from random import Random

import numpy as np
import pytest

from sparkroster.llm.gru import (
    PADDING,
    Network,
    compute_gradients,
    init_network,
    predict,
)
from sparkroster.llm.language_id import (
    CHUNK_BYTES,
    find_language_spans,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from sparkroster.llm.queries import language_predictions
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    Document,
    create_corpus_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_corpus,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, collect_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def has_letter(document):
    return any(character.isalpha() for character in document.text or "")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    documents = [
        Document(1, generate_text(rng, 40, lang), lang) for lang in list(SYLLABLES) * 20
    ]
    return train_language_model(
        create_corpus_df(spark, documents + make_edge_case_documents(), clashing=True),
        steps=60,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in init_network(3, 4, rng)))
    windows = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, 5)
    windows[4:, 0] = PADDING

    def compute_loss():
        label_probs = predict(network, windows)[:, labels, np.arange(5)]
        return -np.log(label_probs[windows != PADDING]).mean()

    for weights, gradient in zip(
        network, compute_gradients(network, windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_predictions_are_accurate_on_holdout_documents(spark, sample_dir):
    lang_by_id = {
        document.doc_id: document.lang for document in read_corpus(sample_dir)
    }
    predictions = collect_rows(language_predictions(spark, sample_dir))
    assert [held_out for _, held_out, *_ in predictions] == list(
        map(is_held_out, lang_by_id)
    )
    is_correct = [
        lang_pred == lang_by_id[doc_id]
        for doc_id, held_out, lang_pred, _ in predictions
        if held_out
    ]
    assert np.mean(is_correct) > 0.95


def test_holdout_documents_are_excluded_from_training(spark, tmp_path):
    documents = [
        Document(doc_id, "some text", "hidden" if is_held_out(doc_id) else "aa")
        for doc_id in range(20)
    ]
    predictions_df = language_predictions(spark, write_corpus(tmp_path, documents))
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("aa", 1.0)] * 20)


def test_score_matches_byte_fraction_of_dominant_language(spark, model):
    rng = Random(1)
    prefix = generate_text(rng, 3000, "aa")
    body = generate_text(rng, 7000, "cc")
    body_fraction = len(body.encode()) / len(f"{prefix} {body}".encode())
    prediction = identify_languages(
        create_corpus_df(spark, make_documents([f"{prefix} {body}"])), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "cc",
        pytest.approx(body_fraction, abs=0.03),
    )


def test_spans_align_with_language_boundaries(spark, model):
    rng = Random(3)
    segments = [f"{generate_text(rng, 400, lang)} " for lang in ("aa", "cc", "aa")]
    spans_df = find_language_spans(
        create_corpus_df(spark, make_documents(["".join(segments)] * 7)), model
    )
    boundaries = np.cumsum([len(segment.encode()) for segment in segments])
    for (spans,) in collect_rows(spans_df.select("language_spans")):
        assert [span["lang"] for span in spans] == ["aa", "cc", "aa"]
        assert [span["end"] for span in spans] == pytest.approx(
            boundaries, abs=CHUNK_BYTES
        )


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), make_documents([None, ""]), []]
)
def test_spans_fully_cover_texts_with_letters(spark, model, documents):
    rows = find_language_spans(
        create_corpus_df(spark, documents, clashing=True), model
    ).collect()
    assert len(rows) == len(documents)
    for row in rows:
        boundaries = [0, *(span.end for span in row.language_spans)]
        assert [span.start for span in row.language_spans] == boundaries[:-1]
        assert boundaries[-1] == (len(row.text.encode()) if has_letter(row) else 0)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        create_corpus_df(spark, make_edge_case_documents(), clashing=True), model
    ).collect()
    assert len(predictions) == len(make_edge_case_documents())
    for prediction in predictions:
        if has_letter(prediction):
            assert prediction.lang_pred in SYLLABLES
            assert 1 / 3 <= prediction.score <= 1
        else:
            assert (prediction.lang_pred, prediction.score) == ("und", 0)


def test_filter_keeps_high_confidence_rows_with_all_columns(spark, model):
    rng = Random(2)
    monolingual_docs = make_documents(
        generate_text(rng, 30, lang) for lang in SYLLABLES
    )
    segments = (generate_text(rng, 400, lang).encode()[:2000] for lang in SYLLABLES)
    multilingual_text = b" ".join(segments).decode(errors="ignore")
    docs_df = create_corpus_df(
        spark,
        monolingual_docs * 2 + make_documents([multilingual_text, "123", "", None]),
        clashing=True,
    )
    assert_rows_equal(
        filter_by_language_score(docs_df, model),
        [(*document, *CONFLICTING_COLUMNS) for document in monolingual_docs * 2],
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    documents = [Document(1, "words", None), Document(2, "123", "aa")]
    docs_df = create_corpus_df(spark, documents)
    untrained_model = train_language_model(docs_df)
    assert_rows_equal(
        identify_languages(docs_df, untrained_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(filter_by_language_score(docs_df, untrained_model), documents[:1])
    assert_rows_equal(
        find_language_spans(docs_df, untrained_model).select("language_spans"),
        [([],)] * 2,
    )
