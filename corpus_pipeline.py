"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. That output is materialized as Parquet on
shared storage, so losing an executor recomputes at most the current stage. Every stage except the
last preserves its input columns, regardless of their names. All stages process texts of any length
without truncation, accept null ids, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from sparkroster.llm.corpus import read_documents
from sparkroster.llm.exact_dedup import drop_exact_duplicates
from sparkroster.llm.language_id import filter_by_language_score, train_language_model
from sparkroster.llm.mixing import assign_cyclic_weights, mix_sources
from sparkroster.llm.near_dedup import drop_near_duplicates
from sparkroster.llm.queries import is_holdout, pack_documents
from sparkroster.sources.storage import materialize, release


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. Unlabelled and duplicate rows are scored
    like any other row.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_holdout()))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Keeps the longest document in each group, breaking ties by lowest id. Identical rows collapse
    to one, and null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one lowest-id row per near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, using cyclic weights 1, 2, 3.

    Null is treated as a separate source, duplicate rows are all counted, and texts with no words
    are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy to a training sequence; null text is one token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous)
    return docs
