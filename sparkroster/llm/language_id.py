"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled documents. For inference, each full text is
split into short windows that are processed in batches, so time and memory scale with total bytes
rather than with the longest document. The network predicts language probabilities for every byte,
which are averaged to score a document. Pooling over short chunks instead locates language changes
within a text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.llm.buffers import RaggedArray, to_ragged_bytes, is_run_start, ranges
from sparkroster.llm.corpus import lot
from sparkroster.llm.gru import PADDING, Network, init_network, predict, train
from sparkroster.operators.joins import join_summary
from sparkroster.sources.storage import materialize_with_metrics

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 8192
# Length of the training excerpt taken at a random offset in each sampled document.
EXCERPT_BYTES = 1024
WINDOW_BYTES = 64
CHUNK_BYTES = 4 * WINDOW_BYTES
MIN_SCORE = 0.4

_LEARNING_RATE = 0.04
_TRAINING_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 640


class LanguageModel(NamedTuple):
    """A network and the language label of each output class."""

    languages: list[str]
    network: Network


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    hidden_size: int = 16,
    steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` of at most `sample_size` rows.

    The sample is stratified evenly by language and is independent of row order. Rows with no
    language or no letters are ignored; if none remain, the model has no languages. `hidden_size`
    is the state size per direction. Increase it and `steps` to handle dozens of languages.
    """
    sample = _draw_sample(labelled_df, sample_size, seed)
    languages = sorted(set(sample["lang"].to_pylist()))
    rng = np.random.default_rng(seed)
    network = init_network(len(languages), hidden_size, rng)
    if len(languages) > 1:
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        batches = _generate_training_batches(
            to_ragged_bytes(sample["excerpt"]), labels, rng
        )
        train(
            network,
            batches,
            np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist(),
        )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's most likely language as `lang_pred` and its probability as `score`.

    Predictions use only the text, and ties are broken by language sort order. Null texts and texts
    with no letters get `und` and a score of 0, as do all texts if the model has no languages.
    """
    scored_df = docs.select(
        F.struct("*").alias("row"), _predict_language(model).alias("guess")
    )
    row = F.col("row").withField("lang_pred", F.col("guess.language"))
    return scored_df.select(
        row.withField("score", F.col("guess.score")).alias("row")
    ).select("row.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text contains a letter and whose top language score is at least `min_score`.

    If the model has no languages it cannot score texts, so only the letter check applies.
    """
    valid_df = docs.filter(_has_letter())
    return (
        valid_df.filter(_predict_language(model)["score"] >= min_score)
        if model.languages
        else valid_df
    )


def find_language_spans(
    docs: DataFrame, model: LanguageModel, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add `language_spans`, an ordered array of single-language spans (`start`, `end`, `lang`).

    Offsets are in UTF-8 bytes, ends are exclusive, and the spans cover the whole text. Boundaries
    have a resolution of `chunk_bytes`. Texts that `identify_languages` labels `und` have no spans.
    """
    spans_type = "array<struct<start: bigint, end: bigint, lang: string>>"
    if not model.languages:
        return docs.withColumn("language_spans", F.array().cast(spans_type))

    @F.arrow_udf(spans_type)
    def find_spans_udf(column: pa.Array) -> pa.Array:
        texts = to_ragged_bytes(column)
        # Merge the remainder into the last chunk, as it may be too short to classify on its own.
        counts = np.maximum(texts.lengths // chunk_bytes, texts.lengths > 0)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        starts = ranges(0, counts) * chunk_bytes
        bounds = np.append(texts.offsets[text_ids] + starts, len(texts.values))
        classes = pool_probabilities(
            model.network, RaggedArray(texts.values, bounds)
        ).argmax(axis=1)
        run_starts = np.flatnonzero(is_run_start(text_ids) | is_run_start(classes))
        ends = starts[run_starts] + np.diff(
            bounds[run_starts], append=len(texts.values)
        )
        fields = [
            starts[run_starts],
            ends,
            pa.array(model.languages).take(classes[run_starts]),
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids[run_starts], np.arange(len(counts) + 1)).astype(
                np.int32
            ),
            pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
        )

    return docs.withColumn(
        "language_spans", find_spans_udf(_text_bytes_if_has_letter())
    )


def pool_probabilities(network: Network, texts: RaggedArray) -> np.ndarray:
    """Mean-pool the per-byte class probabilities of each text. Empty texts get all zeros."""
    counts = -(-texts.lengths // WINDOW_BYTES)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts = texts.offsets[text_ids] + ranges(0, counts) * WINDOW_BYTES
    sums = np.zeros((len(counts), len(network.bias)))
    for offset in range(0, len(text_ids), _INFERENCE_BATCH_SIZE):
        batch = slice(offset, offset + _INFERENCE_BATCH_SIZE)
        windows = _extract_windows(texts, text_ids[batch], starts[batch])
        probabilities = predict(network, windows)
        probabilities *= (windows != PADDING)[:, None]
        np.add.at(sums, text_ids[batch], probabilities.sum(axis=0).T)
    return sums / np.maximum(texts.lengths, 1)[:, None]


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _text_bytes_if_has_letter() -> Column:
    return F.when(_has_letter(), F.col("text")).otherwise("").cast("binary")


def _predict_language(model: LanguageModel) -> Column:
    """Return a struct column with the text's most likely `language` and its `score`."""
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
        )

    @F.arrow_udf("language string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        pooled = pool_probabilities(model.network, to_ragged_bytes(texts))
        scores = np.minimum(pooled.max(axis=1), 1)
        classes = np.where(scores > 0, pooled.argmax(axis=1), len(model.languages))
        languages = pa.array([*model.languages, UNDETERMINED]).take(classes)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    return predict_udf(_text_bytes_if_has_letter())


def _draw_sample(labelled_df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Collect a stratified sample of up to `sample_size` distinct rows of `lang` and `excerpt`."""
    max_offset = F.greatest(F.octet_length("text") - EXCERPT_BYTES, F.lit(0))
    start = F.pmod(F.hash("text"), max_offset + 1) + 1
    excerpts_df = labelled_df.filter(F.isnotnull("lang") & _has_letter()).select(
        "lang",
        lot(F.lit(seed), "text").alias("lot"),
        F.substring(F.col("text").cast("binary"), start, EXCERPT_BYTES).alias(
            "excerpt"
        ),
    )
    counts_df, metrics = materialize_with_metrics(
        excerpts_df.groupBy("lang").agg(F.approx_count_distinct("lot").alias("texts")),
        "languages",
        languages=F.count("*"),
    )
    return (
        join_summary(excerpts_df, counts_df, ["lang"])
        .filter(F.col("lot") * F.col("texts") * metrics["languages"] < sample_size)
        .distinct()
        .orderBy("lot", "lang")
        .limit(sample_size)
        .toArrow()
    )


def _generate_training_batches(
    excerpts: RaggedArray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (windows, labels) batches indefinitely. Windows near an excerpt's end are padded."""
    while True:
        text_ids = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        starts = rng.integers(
            np.maximum(excerpts.lengths[text_ids] - WINDOW_BYTES // 4, 1)
        )
        yield _extract_windows(
            excerpts, text_ids, excerpts.offsets[text_ids] + starts
        ), labels[text_ids]


def _extract_windows(
    texts: RaggedArray, text_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    windows = texts.values.take(positions, mode="clip").astype(np.intp)
    windows[positions >= texts.offsets[text_ids + 1]] = PADDING
    return windows
