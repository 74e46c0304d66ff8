"""Helpers for building test corpora. All words, languages and sources are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "re", "ing", "ed", "ly", "st", "ou", "wh"],
    "bb": ["sch", "ein", "ung", "ü", "ge", "ch", "tz", "en", "keit", "ß", "pf"],
    "cc": ["eau", "é", "que", "oi", "le", "ç", "ment", "aire", "ou", "on", "eux"],
}
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """key row size label node digest content salt weight copies turn length score shard
    slot data spot words start end kept guess offset serial lot count point tie""".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


class Document(NamedTuple):
    """One row of a corpus."""

    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_documents(texts: Iterable[str | None]) -> list[Document]:
    """Create one document per text, with sequential IDs starting at 0."""
    return [Document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[Document]:
    """Create edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, and ties."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000, "bb")
    return [
        Document(1, None),
        Document(2, ""),
        Document(3, " \t\n\x0b\x0c\r"),
        Document(4, "12 345 !?"),
        Document(None, None, None, None),
        Document(None, generate_text(rng, 90, "cc"), "cc", None),
        Document(None, duplicate_text),
        *[Document(5, duplicate_text)] * 3,
        Document(5, generate_text(rng, 100), None, ""),
        Document(6, "a b"),
        Document(7, "a\nb"),
        Document(8, "ab"),
        Document(9, "a b 😀 İK <|endoftext|> \x00 你好", "cc", "Ünï"),
        Document(2**63 - 1, long_text, "bb", "books"),
        Document(-(2**63), replace_random_words(rng, long_text, 40), "bb", "books"),
        Document(10, "z" * 5000, None),
        Document(11, "MIT License; " * 300, None),
    ]


def create_corpus_df(
    spark: SparkSession, documents: Sequence[Document], clashing: bool = False
) -> DataFrame:
    """Create a three-partition DataFrame of documents, adding `CONFLICTING_COLUMNS` if `clashing` is set."""
    docs_df = spark.createDataFrame(_to_arrow_table(documents)).repartition(3)
    return (
        docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else docs_df
    )


def write_corpus(data_dir: Path, documents: Sequence[Document]) -> str:
    """Write documents round-robin to three Parquet files and return the data directory."""
    table_dir = data_dir / "documents.parquet"
    table_dir.mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            _to_arrow_table(documents[part::3]), table_dir / f"part-{part}.parquet"
        )
    return str(data_dir)


def read_corpus(data_dir: str) -> list[Document]:
    """Read all documents from a data directory."""
    table = pq.read_table(Path(data_dir, "documents.parquet"), columns=_SCHEMA.names)
    return [Document(**row) for row in table.to_pylist()]


def _to_arrow_table(documents: Sequence[Document]) -> pa.Table:
    return pa.Table.from_pylist([document._asdict() for document in documents], _SCHEMA)
