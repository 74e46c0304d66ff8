"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from sparkroster.llm.buffers import (
    RaggedArray,
    to_ragged_bytes,
    lengths_to_offsets,
    ranges,
    slice_batches,
)
from sparkroster.llm.corpus import valid_utf8_text
from sparkroster.llm.vocabulary import broadcast_vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
# Token ids are stored in binary columns as little-endian uint32.
ID_TYPE = np.dtype("<u4")

# A worker's word-to-ids cache stops accepting new entries once it reaches this size.
CACHE_BYTES = 2**25
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_CACHE_CHUNKS = 256
_SLICE_BYTES = 2**23
_WORDS_PER_STRING = 256
# `tokenizers` uses about 150 bytes per token, so text is encoded in chunks of roughly this length.
_STRETCH_CHARACTERS = 2**14
# Matches the last character of a run of letters or digits, plus the next character.
_RUN_END = re.compile(r"[^\W_][\W_]|[^\W\d_]\d")
# Lookup table of the bytes that may start a Unicode whitespace character in UTF-8.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the ids into pieces of at most `max_tokens`.

    Only a document's first piece can be shorter. Null or empty text yields one piece containing just
    `end_id`. Duplicate rows are preserved, and special token strings are encoded as ordinary text.
    Returns `doc_id`, `piece`, `start` (token offset in the document), `length` and binary `ids`.
    """
    get_encoder = broadcast_vocabulary(
        docs.sparkSession, tokenizer_file, CachingEncoder
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoded = get_encoder().encode(to_ragged_bytes(batch["text"]))
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            piece_counts = encoded.lengths // max_tokens + 1
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = ranges(0, piece_counts)
            stops = (encoded.lengths % max_tokens + 1)[
                doc_indices
            ] + piece_indices * max_tokens
            lengths = np.minimum(stops, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "ids": RaggedArray(ids, lengths_to_offsets(lengths)).to_binary(),
                }
            )

    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


class CachingEncoder:
    """A `tokenizers` wrapper that caches token ids per word when this cannot change the output.

    Plain byte-level BPE never merges across the last whitespace before a word, so a text can be
    split there and encoded by concatenating the ids of its words. It also never merges past the end
    of a run of letters or digits, which is where long texts without whitespace are split. All other
    models encode each text in full.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._goes_by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each UTF-8 text."""
        if not self._goes_by_word:
            return self._encode_whole(texts)
        is_boundary = _is_word_start(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        ids = to_ragged_bytes(self._look_up(words.dictionary).take(words.indices))
        offsets = (
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // ID_TYPE.itemsize
        )
        return RaggedArray(ids.values.view(ID_TYPE), offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`, encoding only the cache misses."""
        matches = pc.index_in(self._memo["word"], words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(to_ragged_bytes(new_words)).to_binary()
        ids = pa.concat_arrays(
            [*self._memo["ids"].filter(matches.is_valid()).chunks, new_ids]
        )
        if self._memo.nbytes < CACHE_BYTES:
            self._memo = pa.concat_tables(
                [self._memo, pa.table([new_words, new_ids], _CACHE_SCHEMA)]
            )
            if self._memo["word"].num_chunks > _CACHE_CHUNKS:
                self._memo = self._memo.combine_chunks()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode words in concatenated batches for speed, then split the ids by byte offset."""
        can_concatenate = _is_word_start(words)[words.offsets]
        can_concatenate[::_WORDS_PER_STRING] = False
        ids = self._encode_whole(
            RaggedArray(words.values, words.offsets[~can_concatenate])
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )

    def _encode_whole(self, texts: RaggedArray) -> RaggedArray:
        rows = [self._encode_string(row.tobytes().decode()) for row in texts.rows()]
        return RaggedArray(
            np.concatenate([np.empty(0, ID_TYPE), *rows]),
            lengths_to_offsets([*map(len, rows)]),
        )

    def _encode_string(self, text: str) -> np.ndarray:
        # A batch size of one limits `tokenizers` to the single core allocated to the task.
        encode = self._tokenizer.encode_batch_fast
        chunks = self._stretches(text) if self._goes_by_word else [text]
        encodings = (encode([chunk], add_special_tokens=False)[0] for chunk in chunks)
        return np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )

    def _stretches(self, text: str) -> Iterator[str]:
        start, search_pos = 0, _STRETCH_CHARACTERS
        while run_end := _RUN_END.search(text, search_pos):
            boundary = search_pos = run_end.start() + 1
            # Confirm with the pre-tokenizer, since its Unicode version may differ from Python's.
            if len(self._tokenizer.pre_tokenizer.pre_tokenize_str(run_end[0])) > 1:
                yield text[start:boundary]
                start = boundary
                search_pos = boundary + _STRETCH_CHARACTERS
        yield text[start:]


def _is_word_start(texts: RaggedArray) -> np.ndarray:
    """Flag each space or newline followed by non-whitespace. The mask includes the end offset."""
    data = texts.values
    is_start = np.zeros(len(data) + 1, bool)
    separator_indices = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_start[separator_indices] = ~_MAY_BE_WHITESPACE[data[separator_indices + 1]]
    is_start[texts.offsets - 1] = False
    return is_start


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )
