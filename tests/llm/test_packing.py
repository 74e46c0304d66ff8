"""Packing preserves all tokens, respects sequence capacity, and is optimal given enough search."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkroster.llm import tokens
from sparkroster.llm.bin_completion import best_fit_decreasing, pack
from sparkroster.llm.buffers import to_ragged_bytes
from sparkroster.llm.packing import assemble_sequences, pack_pieces
from sparkroster.llm.queries import packed_sequences
from sparkroster.llm.tokens import (
    ID_TYPE,
    TOKENIZER_FILE,
    CachingEncoder,
    tokenize_into_pieces,
)
from sparkroster.llm.vocabulary import vocabulary_path
from sparkroster.sources.storage import create_small_df
from tests.llm.support import (
    create_corpus_df,
    make_documents,
    generate_text,
    read_corpus,
)
from tests.support.compare import assert_rows_equal, collect_rows


def encode_with_reference_tokenizer(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def optimal_bin_count(lengths, capacity):
    """Return the optimal bin count by bitmask DP, minimizing (bins, last bin load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        members = [i for i in range(len(lengths)) if subset >> i & 1]
        candidates = [(*best[subset ^ 1 << i], lengths[i]) for i in members]
        best.append(
            min(
                (
                    (num_bins, load + length)
                    if load + length <= capacity
                    else (num_bins + 1, length)
                )
                for num_bins, load, length in candidates
            )
        )
    return best[-1][0]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(file):
    rng = Random(0)
    parts = [*"  \n\t\r\x1c\x85\xa0 　aé你😀1.'", "'s", "the", "<|endoftext|>", "\n\n"]
    encoder = CachingEncoder(vocabulary_path(file).read_bytes())
    for batch_size in (1, 2, 3000, 3000):
        texts = ["".join(rng.choices(parts, k=n % 15)) for n in range(batch_size)]
        encoded = encoder.encode(to_ragged_bytes(pa.array(texts)))
        assert [
            row.tolist() for row in encoded.rows()
        ] == encode_with_reference_tokenizer(texts, file)


@pytest.mark.parametrize("stretch", [0, 3, 500])
def test_text_without_spaces_is_chunked_without_changing_token_ids(
    monkeypatch, stretch
):
    rng = Random(stretch)
    parts = [
        *"你好。、aé😀1²Ⅷ_.'\t\u3000\u0301\U0002ebf0",
        "'s",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=20_000)), "z" * 600, ""]
    monkeypatch.setattr(tokens, "_STRETCH_CHARACTERS", stretch)
    encoder = CachingEncoder(vocabulary_path(TOKENIZER_FILE).read_bytes())
    assert max(map(len, encoder._stretches(texts[0]))) < stretch + 100
    encoded = encoder.encode(to_ragged_bytes(pa.array(texts)))
    assert [row.tolist() for row in encoded.rows()] == encode_with_reference_tokenizer(
        texts
    )


def test_pack_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = Random(0), 0
    for _ in range(400):
        max_length = rng.choice([45, 60, 100])
        lengths = [rng.randint(12, max_length) for _ in range(rng.randint(1, 11))]
        bins = pack(lengths, 100, effort=10**6)
        assert sorted(length for bin in bins for length in bin) == sorted(lengths)
        assert max(map(sum, bins)) <= 100
        assert len(bins) == optimal_bin_count(lengths, 100)
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 100))
    assert num_improved >= 3


def test_pack_falls_back_to_best_fit_when_search_budget_is_exhausted():
    lengths = [5, 4, 4, 3, 2, 2]
    assert pack(lengths, 10, effort=0) == [[5, 4], [4, 3, 2], [2]]
    assert pack(lengths, 10, effort=10) == [[5, 3, 2], [4, 4, 2]]


def test_packed_sequences_contain_every_piece_once_and_are_nearly_full(
    spark, mixed_dir
):
    documents, expected = read_corpus(mixed_dir), []
    encoded_docs = encode_with_reference_tokenizer(
        document.text for document in documents
    )
    for document, token_ids in zip(documents, encoded_docs, strict=True):
        token_ids = np.array([*token_ids, 0], ID_TYPE)
        for piece, stop in enumerate(
            range(len(token_ids) % 2048 or 2048, len(token_ids) + 1, 2048)
        ):
            start = max(stop - 2048, 0)
            checksum = zlib.crc32(token_ids[start:stop])
            expected.append((document.doc_id, piece, start, stop - start, checksum))
    packed = packed_sequences(spark, mixed_dir).toArrow()
    assert_rows_equal(packed.drop_columns(["sequence_id", "offset"]), expected)

    sequences = defaultdict(list)
    for sequence_id, *span in sorted(
        collect_rows(packed.select(["sequence_id", "offset", "length"]))
    ):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        offsets, lengths = zip(*spans, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= 2048
    assert len(sequences) <= math.ceil(sum(packed["length"].to_pylist()) / 2048) + 2


def test_documents_round_trip_when_packed_in_multiple_groups(shuffling_spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(0, 12)) for _ in range(200)]
    pieces_df = tokenize_into_pieces(
        create_corpus_df(shuffling_spark, make_documents(texts), clashing=True),
        end_id=7,
    )
    pieces_df = pieces_df.withColumns(
        {name: F.lit(name) for name in ("row", "offset", "serial", "turn")}
    )
    unpacked = {}
    for _, token_bytes, doc_ids, offsets in collect_rows(
        assemble_sequences(pack_pieces(pieces_df, 64, 50))
    ):
        assert len(token_bytes) <= 64 * ID_TYPE.itemsize
        parts = np.split(np.frombuffer(token_bytes, ID_TYPE), offsets[1:])
        unpacked |= {
            doc_id: part.tolist() for doc_id, part in zip(doc_ids, parts, strict=True)
        }
    assert unpacked == {
        doc_id: [*token_ids, 7]
        for doc_id, token_ids in enumerate(encode_with_reference_tokenizer(texts))
    }


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_small_df(spark, [(1, 0, 9)], "doc_id int, piece int, length int"), 8
        )
