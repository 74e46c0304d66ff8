"""Critical checks that determine record validity, and non-blocking range and format checks."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import is_clean, is_in_range, metadata_value
from sparkroster.operators.grouping import union_all
from sparkroster.operators.records import drop_invalid, select_invalid
from sparkroster.rules import CRITICAL_COLUMNS, EXPECTED_RANGES, LEVEL_RANGE
from sparkroster.sources.journal import RunJournal, Step
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.tables import read_table

_ZIP_CODE_PATTERN = r"\A[0-9]{5}\z"


def quality_metrics() -> list[Column]:
    """Return the quality report's aggregate expressions, for use in `agg` or `observe`."""
    row_count = F.count("*")
    return [
        row_count.alias("original_count"),
        F.count_if(is_clean()).alias("cleaned_count"),
        F.count_if(~is_clean()).alias("removed_count"),
        *(
            F.try_divide(F.count_if(F.isnull(column)), row_count).alias(
                f"null_fraction_{column}"
            )
            for column in CRITICAL_COLUMNS
        ),
        F.count_if(F.isnan("salary")).alias("nan_salary_count"),
    ]


def format_quality_details(report: Mapping[str, Any]) -> dict[str, Any]:
    """Format `quality_metrics` results for the journal; `null_percentages` range from 0 to 1."""
    counts = {
        key: report[key] for key in ("original_count", "cleaned_count", "removed_count")
    }
    null_fractions = {
        column: report[f"null_fraction_{column}"] for column in CRITICAL_COLUMNS
    }
    return {**counts, "null_percentages": null_fractions}


def build_quality_report(records: DataFrame) -> DataFrame:
    """Build a single-row summary of how many records pass or fail the critical checks, and why."""
    return records.agg(*quality_metrics())


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the quality report for raw records and log its metrics to the run journal."""
    output = OutputFolder.at(spark, output_dir)
    journal = RunJournal(spark, output.path, feed=data_dir)
    with journal, journal.step(Step.QUALITY) as details:
        report = build_quality_report(read_table(spark, data_dir, "employees"))
        published = output.write("data_quality_report", report)
        details.update(format_quality_details(published.first()))
    return published


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid records to `clean` and invalid records, with failure reasons, to `quarantine`."""
    raw = read_table(spark, data_dir, "employees")
    outputs = OutputFolder.at(spark, output_dir).write_all(
        {"clean": drop_invalid(raw), "quarantine": select_invalid(raw)}
    )
    routed = union_all(
        df.withColumn("destination", F.lit(name)) for name, df in outputs.items()
    )
    return routed.select(*CRITICAL_COLUMNS, "destination", "reasons")


def value_rules() -> dict[str, Column]:
    """Return predicates by rule name: true if valid, false if invalid, null if missing."""
    min_level, max_level = LEVEL_RANGE
    return {
        **{column: is_in_range(column) for column in EXPECTED_RANGES},
        "level": metadata_value("level").isin(
            [str(n) for n in range(min_level, max_level + 1)]
        ),
        "zip_code": F.col("address.zip_code").rlike(_ZIP_CODE_PATTERN),
    }


def count_violations(records: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count checked values and violations per rule in a single scan."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(is_valid).alias("checked_count"),
            F.count_if(~is_valid).alias("violation_count"),
        )
        for name, is_valid in rules.items()
    ]
    return records.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that fail range or format checks."""
    return count_violations(read_table(spark, data_dir, "employees"), value_rules())
