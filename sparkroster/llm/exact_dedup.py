"""Exact deduplication using a skew-resistant, three-stage aggregation.

1. Each task combines its own duplicates map-side, before the shuffle.
2. The partial results are aggregated by digest and salt. Only hot digests are salted, so for all
   others this stage is final and their content is shuffled only once.
3. The best rows of each hot digest's salted groups are merged.

Every stage groups by both the full content and its digest, so different texts are never merged,
even if their digests collide.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.llm.corpus import (
    WHITESPACE_CHARS,
    document_key,
    select_documents,
    text_or_empty,
)
from sparkroster.operators.skew import HotKeys
from sparkroster.session import get_shuffle_partitions
from sparkroster.sources.storage import materialize

# A digest is hot at 1/SALTS_PER_TASK of one task's share of rows, and gets a salt per multiple.
SALTS_PER_TASK = 8
# Use a salt per this many duplicates even with few tasks, as they are collected into one row.
COPIES_PER_SALT = 100_000
# Bounds the size of the broadcast table of hot digests.
MAX_SALTS = 2**20

Expression = Callable[[Column], Column]


def without_blanks(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from the text."""
    return F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the content's UTF-8 bytes as a lowercase hex string."""
    return F.sha2(content, 256)


def group_exact_duplicates(
    docs: DataFrame, normalize: Expression = without_blanks, digest: Expression = sha256
) -> DataFrame:
    """Group documents with identical normalized text, treating null text as empty.

    Each group keeps the row whose original text has the most characters, breaking ties by lowest
    `doc_id` with nulls last. Exactly one row is kept even if a tie remains.

    Returns one row per input row (none for empty input) with `doc_id`, its `document_key` as `key`,
    the kept row's ID as `keep_id`, `group_size`, `kept` and the content's `digest`.
    """
    salted_df = materialize(_aggregate_salted(docs, normalize, digest), "salted-groups")
    canonical_df = (
        salted_df.filter(F.isnotnull("salt"))
        .groupBy("digest", "content")
        .agg(
            F.min("best").alias("winner"),
            F.sum("size").alias("group_size"),
            F.collect_list("best.salted_group").alias("salted_groups"),
        )
        .select(
            "winner", "group_size", F.explode("salted_groups").alias("salted_group")
        )
    )
    groups_df = salted_df.join(
        canonical_df, F.col("best.salted_group") == F.col("salted_group"), "left"
    )
    canonical = F.coalesce("winner", "best")
    return groups_df.select(
        "digest",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "size").alias("group_size"),
        (canonical["salted_group"] == F.col("best.salted_group")).alias("has_won"),
        F.posexplode("members").alias("place", "member"),
    ).select(
        "member.doc_id",
        "member.key",
        "keep_id",
        "group_size",
        (F.col("has_won") & (F.col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Expression = without_blanks
) -> DataFrame:
    """Deduplicate `docs`, returning the full rows that `group_exact_duplicates` keeps."""
    return select_documents(
        docs, group_exact_duplicates(docs, normalize).filter("kept")
    )


def _aggregate_salted(
    docs: DataFrame, normalize: Expression, digest: Expression
) -> DataFrame:
    """Run stages 1 and 2 as the partial and final phases of a single aggregation.

    Each salted group collects its `members` with the `best` first. Salting bounds the list's size.
    """
    member = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        document_key().alias("key"),
    )
    content_df = docs.select(
        member.alias("member"), normalize(text_or_empty()).alias("content")
    )
    content_df = content_df.withColumn("digest", digest(F.col("content")))
    num_salts = max(
        get_shuffle_partitions(docs.sparkSession) * SALTS_PER_TASK,
        docs.count() // COPIES_PER_SALT,
    )
    hot_digests = HotKeys.of(content_df, ["digest"], min(num_salts, MAX_SALTS))
    # Salt by partition ID so that duplicates within a task are combined before the shuffle.
    aggregated_df = (
        hot_digests.mark(content_df)
        .withColumn("salt", F.spark_partition_id() % F.col("hot_shares"))
        .groupBy("digest", "salt", "content")
        .agg(
            F.sort_array(F.collect_list("member")).alias("members"),
            F.count("*").alias("size"),
        )
    )
    best_member = F.get("members", 0).withField(
        "salted_group", F.monotonically_increasing_id()
    )
    return aggregated_df.withColumns(
        {"best": best_member, "content": F.when(F.isnotnull("salt"), F.col("content"))}
    )
