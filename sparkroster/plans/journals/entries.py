"""Parse raw journal lines into typed entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.json_values import (
    allow_duplicate_keys,
    json_integer,
    json_field,
    json_string,
    extract_object_fields,
    parse_with_checksum,
)
from sparkroster.functions.text import parse_utc_time
from sparkroster.sources.journal import SUCCESS
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.tables import read_table

LINE_KEY = ("run_id", "line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `is_entry` and, for entries, `logged_at`, `operation`, `status` and variant `details`.

    An entry is a single well-formed JSON object with string operation and status fields and a valid
    timestamp. Duplicate lines are kept so that callers can deduplicate after pruning columns.
    """
    allow_duplicate_keys(lines.sparkSession)
    string_fields = ("timestamp", "operation", "status")
    entry_fields = ("logged_at", "operation", "status", "details")
    is_entry = (
        F.isnotnull("logged_at") & F.isnotnull("operation") & F.isnotnull("status")
    )
    # Each step has its own column, and the final generator blocks predicate pushdown, so each
    # line is parsed only once no matter how often its fields are referenced.
    return (
        lines.withColumn("_sealed", parse_with_checksum("line_text"))
        .withColumn(
            "_members",
            extract_object_fields("_sealed", "line_text", [*string_fields, "details"]),
        )
        .withColumns(
            {name: json_string(F.col("_members")[name]) for name in string_fields}
        )
        .withColumn("logged_at", parse_utc_time(F.col("timestamp")))
        .withColumn("details", F.col("_members.details"))
        .select(*lines.columns, F.inline(F.array(F.struct(*entry_fields))))
        .withColumn("is_entry", is_entry)
        .withColumns(
            {name: F.when(F.col("is_entry"), F.col(name)) for name in entry_fields}
        )
    )


def detail_count(name: str) -> Column:
    """Return the field `name` from `details` if it is a JSON integer, otherwise null."""
    return json_integer(json_field("details", name)).alias(name)


def error_text() -> Column:
    """Return the error message from `details` if it is a JSON string, otherwise null."""
    return json_string(json_field("details", "error")).alias("error_text")


def is_success_of(operation: str) -> Column:
    """Check whether the entry reports that `operation` succeeded."""
    return (F.col("operation") == operation) & (F.col("status") == SUCCESS)


def build_typed_journal(lines: DataFrame) -> DataFrame:
    """Return deduplicated lines, with typed columns for entries and raw text for invalid lines."""
    typed = parse_lines(lines).select(
        *LINE_KEY,
        "feed",
        "logged_at",
        "operation",
        "status",
        detail_count("records"),
        error_text(),
        F.to_json("details").alias("details"),
        F.when(~F.col("is_entry"), F.col("line_text")).alias("line_text"),
        "is_entry",
    )
    return typed.distinct()


def journal_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw journals into a typed table and quarantine malformed lines.

    A single pass writes both partitions: entries to `journal.parquet/is_entry=true` and
    quarantined lines to `is_entry=false`.
    """
    typed = build_typed_journal(read_table(spark, data_dir, "journal_lines"))
    stored = OutputFolder.at(spark, output_dir).write(
        "journal", typed, partition_by=["is_entry"]
    )
    return stored.select(
        *LINE_KEY,
        "is_entry",
        "logged_at",
        "operation",
        "status",
        "records",
        "error_text",
    )
