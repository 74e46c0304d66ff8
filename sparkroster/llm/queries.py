"""Jobs that run each operator on a data directory with production settings and return a summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.llm.corpus import (
    document_key,
    lot,
    read_documents,
    read_embeddings,
    text_or_empty,
)
from sparkroster.llm.exact_dedup import group_exact_duplicates
from sparkroster.llm.language_id import identify_languages, train_language_model
from sparkroster.llm.license_rules import BASE_RULES, CONFIDENCE
from sparkroster.llm.license_scan import find_licenses
from sparkroster.llm.mixing import assign_cyclic_weights, plan_mix
from sparkroster.llm.near_dedup import group_near_duplicates
from sparkroster.llm.neighbours import build_index, find_neighbours
from sparkroster.llm.packing import pack_pieces
from sparkroster.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from sparkroster.llm.sharding import assign_shards
from sparkroster.llm.substring_dedup import MIN_LENGTH, deduplicate_substrings
from sparkroster.llm.tokens import tokenize_into_pieces
from sparkroster.operators.joins import join_null_safe

# Storage overhead per document beyond its text: the size of its id in bytes.
ROW_OVERHEAD = 8


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Partition documents into shards of similar byte size by language, length and script.

    Source is not a sharding dimension, so duplicates from different sources share a shard.
    """
    text_bytes = F.octet_length(text_or_empty())
    doc_features = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        (text_bytes + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.try_divide(text_bytes, F.length("text")).alias("bytes_per_character"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    dimensions = [lot("lang"), F.log("size"), F.col("bytes_per_character")]
    return assign_shards(
        doc_features,
        F.col("size"),
        dimensions,
        group=F.col("text_crc32"),
        shards=shards,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return group_near_duplicates(read_documents(spark, data_dir)).drop("key")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into the fewest training sequences the search can find."""
    return pack_documents(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and random strings in each document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*KNOWN_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which copy of each document's text is kept, ignoring whitespace differences."""
    return group_exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def is_holdout() -> Column:
    """Return true for a deterministic third of the ids, held out to evaluate model accuracy."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~is_holdout()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_step: int = 20
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of `query_step`."""
    index = build_index(read_embeddings(spark, data_dir))
    return find_neighbours(
        index, index.vectors.filter(F.col("vec_id") % query_step == 0)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes.

    Name matches for the base license families are always counted and labelled, even when a
    higher-priority detection suppresses them. `score` is the top-priority detection's confidence.
    """
    base = F.filter("detections", lambda detection: detection["rule"] < len(BASE_RULES))
    unsuppressed = F.filter("detections", lambda detection: ~detection["is_suppressed"])
    confidence = F.create_map(
        *(F.lit(value) for entry in CONFIDENCE.items() for value in entry)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        format_labels(base["label"]).alias("base_labels"),
        format_labels(F.concat(base["label"], unsuppressed["label"])).alias("labels"),
        F.nvl(confidence[F.array_max("detections.priority")], F.lit(0.0)).alias(
            "score"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document when sources are mixed with cyclic weights 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Report how much of each document is removed by deduplicating long repeated substrings."""
    docs = read_documents(spark, data_dir)
    dedup_stats = deduplicate_substrings(docs, min_length).select(
        "key",
        F.size("spans").alias("n_spans"),
        F.length("kept").alias("n_kept"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    originals = docs.select(
        "doc_id",
        document_key().alias("key"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    return join_null_safe(originals, dedup_stats, ["key"], "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.nvl("n_kept", "n_bytes")).alias("n_removed"),
        F.nvl("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.nvl("kept_sha256", "text_sha256").alias("kept_sha256"),
    )
