"""Detect credentials in text using known patterns and tokenization efficiency.

A BPE vocabulary encodes natural language and code as multi-character tokens, but needs nearly one
token per character for a random string. A low characters-per-token ratio therefore identifies keys
of any format. Checksums and identifiers can tokenize just as poorly without being secret, so they
are first excluded by pattern.
"""

import base64
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.llm.corpus import valid_utf8_text
from sparkroster.llm.vocabulary import broadcast_vocabulary

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Random alphanumeric strings average about 1.4 characters per token; prose averages 3 to 4.
MAX_CHARS_PER_TOKEN = 1.9
MIN_RANDOM_LENGTH = 20
RANDOM = "random"
MASK = "[SECRET]"


class SecretPattern(NamedTuple):
    """A secret format: prefix regex `lead`, then `least` or more matches of `characters`."""

    lead: str
    characters: str
    least: int


# Values assigned to sensitive names, cloud access key ids, and long hexadecimal strings.
KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        8,
    ),
    "access": SecretPattern("AKIA", "[A-Z0-9]", 12),
    "hex": SecretPattern("", "[0-9a-f]", 32),
}
SECRET_KINDS = (*KNOWN_PATTERNS, RANDOM)

# Public identifiers that look random by design but are not secrets.
_PUBLIC_ID_PATTERN = re.compile(
    r"""
      (?:0x)?[0-9a-fA-F-]+                                  # checksums, commits, UUIDs, numbers
    | (?i:md5|sha-?(?:1|224|256|384|512)|blake[23][bs]?)-.+ # integrity attributes
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                           # ULIDs
    | Qm[1-9A-HJ-NP-Za-km-z]{44} | baf[a-z2-7]{56}          # content identifiers
    """,
    re.VERBOSE,
)
# One separator-delimited segment of an identifier or path.
_NAME_PART = re.compile(
    r"""
      [0-9a-f]*+ | [A-Z]++[0-9]*+
    | [a-z]*+[0-9]{0,4}+ (?:[A-Z]{1,5}+[a-z]{2,}+[0-9]{0,4}+|As|At|By|Id|In|Is|Of|On|Or|To)*+
    """,
    re.VERBOSE,
)
_SEPARATOR = re.compile("[+/_-]")
# Tokenize long strings in chunks of this length to keep the running time linear.
_CHUNK_SIZE = 256
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(
    docs: DataFrame,
    vocabulary_file: str = VOCABULARY_FILE,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    min_random_length: int = MIN_RANDOM_LENGTH,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding in the full text.

    Offsets are in code points and `end` is exclusive. Findings are sorted by start, then in
    `SECRET_KINDS` order; findings of different kinds may overlap. Null or empty text has no
    findings. Rows are scanned independently, so null ids, duplicate rows and empty input need no
    special handling.
    """
    get_encoding = broadcast_vocabulary(
        docs.sparkSession, vocabulary_file, load_encoding
    )
    patterns = {
        **KNOWN_PATTERNS,
        RANDOM: SecretPattern("", "[A-Za-z0-9+/_-]", min_random_length),
    }

    def is_random(string: str) -> bool:
        return (
            not is_false_positive(string)
            and chars_per_token(string, get_encoding()) < max_chars_per_token
        )

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for kind, pattern in patterns.items():
            for row, match in _find_matches(texts, pattern):
                if kind != RANDOM or is_random(match[0]):
                    findings[row].append((kind, *match.span()))
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in findings], _SPANS_TYPE
        )

    return docs.withColumn("secrets", scan(valid_utf8_text()))


def redact_secrets(
    scanned_docs: DataFrame, kinds: Collection[str] = SECRET_KINDS, mask: str = MASK
) -> DataFrame:
    """Mask findings of the given `kinds` in the `text` of rows returned by `find_secrets`.

    Overlapping findings are replaced by a single `mask`. Text without findings, including null,
    is unchanged. The `secrets` column is dropped because its offsets are no longer valid.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), secrets.to_pylist(), strict=True)
        return pa.array(
            [text and _mask_spans(text, spans, mask) for text, spans in rows],
            pa.string(),
        )

    selected_secrets = F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))
    redacted = redact(
        F.when(F.size(selected_secrets) > 0, valid_utf8_text()), selected_secrets
    )
    return scanned_docs.withColumn("text", F.coalesce(redacted, "text")).drop("secrets")


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Build an encoding from a tiktoken rank file, which has one token and its rank per line."""
    entries = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def chars_per_token(string: str, encoding: tiktoken.Encoding) -> float:
    """Return the average number of characters per token in a non-empty string."""
    chunks = (
        string[start : start + _CHUNK_SIZE]
        for start in range(0, len(string), _CHUNK_SIZE)
    )
    return len(string) / sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


def is_false_positive(string: str) -> bool:
    """Return whether the string looks like a digest, public id, identifier name or path."""
    return bool(_PUBLIC_ID_PATTERN.fullmatch(string)) or all(
        map(_NAME_PART.fullmatch, _SEPARATOR.split(string))
    )


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            unmasked_parts.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return mask.join([*unmasked_parts, text[cursor:]])


def _find_matches(
    texts: pa.Array, pattern: SecretPattern
) -> Iterator[tuple[int, re.Match]]:
    """Yield each row's leftmost non-overlapping matches, skipping values that are too short."""
    # Prefilter with Arrow's fast automaton-based regex, which rejects most texts but has no offsets.
    has_match = pc.match_substring_regex(
        texts, f"{pattern.lead}{pattern.characters}{{{pattern.least}}}"
    )
    # A short value after a prefix must still match so that it consumes the text it covers.
    min_length = 1 if pattern.lead else pattern.least
    regex = re.compile(
        f"{pattern.lead}({pattern.characters}{{{min_length},}})", re.ASCII
    )
    for row in np.flatnonzero(has_match).tolist():
        for match in regex.finditer(texts[row].as_py()):
            if len(match[1]) >= pattern.least:
                yield row, match
