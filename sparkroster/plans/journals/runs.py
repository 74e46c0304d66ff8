"""Per-run summaries, audits and metrics derived from the journal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.plans.journals.entries import (
    LINE_KEY,
    detail_count,
    is_success_of,
    parse_lines,
)
from sparkroster.sources.journal import FAILED, Step
from sparkroster.sources.tables import read_table

# Record counts that must reconcile within a run, mapped to the operation that reports each.
RECORD_COUNTS = {
    "records": Step.READ,
    "original_count": Step.QUALITY,
    "cleaned_count": Step.QUALITY,
    "removed_count": Step.QUALITY,
    "records_flattened": Step.NESTED,
}


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Summarize each run's line counts, `outcome`, first `failed_operation` and record counts.

    Each record count comes from the first successful entry of the operation that reports it.
    """
    has_failed = F.col("status") == FAILED

    def first_value_where(column: str, condition: Column) -> Column:
        return F.min_by(column, F.when(condition, F.col("line_no")))

    outcome = (
        F.when(F.bool_or(has_failed), "failed")
        .when(F.bool_or(is_success_of(Step.SAVE)), "complete")
        .otherwise("unfinished")
    )
    return (
        parse_lines(lines)
        .select(
            *LINE_KEY,
            "is_entry",
            "operation",
            "status",
            *map(detail_count, RECORD_COUNTS),
        )
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count_if("is_entry").alias("entry_count"),
            F.count_if(~F.col("is_entry")).alias("bad_line_count"),
            outcome.alias("outcome"),
            first_value_where("operation", has_failed).alias("failed_operation"),
            *(
                first_value_where(name, is_success_of(step)).alias(name)
                for name, step in RECORD_COUNTS.items()
            ),
        )
    )


def audit_runs(lines: DataFrame) -> DataFrame:
    """Return each run's outcome and whether its record counts reconcile (null if any is absent)."""
    read, original, cleaned, removed, flattened = (
        F.col(name).cast("decimal(20,0)") for name in RECORD_COUNTS
    )
    discrepancy = (
        F.abs(read - original)
        + F.abs(original - cleaned - removed)
        + F.abs(flattened - cleaned)
    )
    counts_agree = (discrepancy == 0).alias("counts_agree")
    return summarize_runs(lines).select(
        "run_id", "entry_count", "bad_line_count", "outcome", counts_agree
    )


def journal_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each past run completed and whether its record counts reconcile."""
    return audit_runs(read_table(spark, data_dir, "journal_lines"))


def get_latest_run(lines: DataFrame) -> DataFrame:
    """Return the journal lines of the most recently started run."""
    return lines.filter(F.col("run_id") == lines.agg(F.max("run_id")).scalar())


def list_metrics(lines: DataFrame) -> DataFrame:
    """Return one row per metric in the details of a run's entries, excluding string values.

    Nested fields are named OBJECT.FIELD. A step without metrics gets a single placeholder metric,
    'none'.
    """

    def get_object_entries(value: Column | str) -> Column:
        return F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))

    def flatten_detail(detail: Column) -> Column:
        nested = F.transform(
            get_object_entries(detail["value"]),
            lambda child: child.withField(
                "key", F.concat_ws(".", detail["key"], child["key"])
            ),
        )
        return F.coalesce(nested, F.array(detail))

    metrics = F.filter(
        F.flatten(F.transform(get_object_entries("details"), flatten_detail)),
        lambda leaf: F.schema_of_variant(leaf["value"]) != "STRING",
    )
    return (
        parse_lines(lines)
        .filter("is_entry")
        .select("line_no", "operation", "status", F.inline_outer(metrics))
        .select(
            F.col("line_no").alias("step"),
            "operation",
            "status",
            F.coalesce("key", F.lit("none")).alias("metric"),
            F.col("value").try_cast("double").alias("metric_value"),
        )
    )
