"""File-level lineage: the source file of each valid record, and kept/dropped counts per file."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import is_clean
from sparkroster.operators.records import drop_invalid
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.tables import read_table


def add_lineage_columns(source_df: DataFrame, run_label: str) -> DataFrame:
    """Add `source_file` and `run_label` to rows that come directly from a file scan."""
    # Spark URI-encodes the file name. Escape literal '+' so it is not decoded as a space.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return source_df.withColumns(
        {"source_file": F.url_decode(encoded_name), "run_label": F.lit(run_label)}
    )


def summarize_source_files(tagged_df: DataFrame) -> DataFrame:
    """Return the read, kept and dropped row counts and the id range for each source file."""
    metrics = {
        "rows_read": F.count("*"),
        "rows_kept": F.count_if(is_clean()),
        "rows_dropped": F.count_if(~is_clean()),
        "min_id": F.min("id"),
        "max_id": F.max("id"),
    }
    return (
        tagged_df.groupBy("source_file", "run_label")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("source_file", *metrics, "run_label")
    )


def input_file_lineage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_label: str | None = None,
) -> DataFrame:
    """Write the clean records with lineage columns and a per-file summary; return the summary."""
    label = run_label or f"run-{uuid.uuid4().hex}"
    tagged_df = add_lineage_columns(read_table(spark, data_dir, "employees"), label)
    outputs = OutputFolder.at(spark, output_dir).write_all(
        {
            "tagged_employees": drop_invalid(tagged_df),
            "input_file_lineage": summarize_source_files(tagged_df),
        }
    )
    return outputs["input_file_lineage"]
