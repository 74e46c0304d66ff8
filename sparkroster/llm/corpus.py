"""Helpers for reading a corpus and joining narrow intermediate results back to full documents."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding` from the `embeddings` table, keeping the stored precision."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return a non-null 16-byte hash of the document's id and text.

    Used as the join key instead of `doc_id`, which may be null or shared by different texts.
    """
    return F.unhex(
        F.md5(F.concat_ws(":", F.xxhash64("text"), F.col("doc_id").cast("string")))
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` per `key` in `selected_keys`, shuffling the documents once."""
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(selected_keys, "key", "left_semi")
        .select("row.*")
    )


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def lookup_literal_array(values: np.ndarray, index: Column | str) -> Column:
    """Look up `index` in a small array that is embedded in the query plan as a single literal."""
    array_type = "array<double>" if values.dtype.kind == "f" else "array<bigint>"
    return F.get(F.from_json(F.lit(json.dumps(values.tolist())), array_type), index)
