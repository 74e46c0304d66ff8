"""Run attempt history for an output folder, used to verify recovery from failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.operators.sequences import number_rows
from sparkroster.plans.journals.runs import summarize_runs
from sparkroster.sources.journal import FAILED, SUCCESS, read_journal_lines
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.storage import glob_paths

_FLATTENED_DATASET = "flattened_employee_data"


def list_attempts(output: OutputFolder) -> DataFrame:
    """Return one row per attempt in the journal, in order, with its status and record counts.

    If the last attempt succeeded, its `flattened_rows` is the current row count of the flattened
    dataset, which should equal its `cleaned_count`.
    """
    runs_df = summarize_runs(read_journal_lines(output.spark, output.path))
    attempts = number_rows(runs_df, ["run_id"], "earlier_attempts")
    attempt_number = (F.col("earlier_attempts") + 1).cast("int")
    succeeded = F.col("outcome") == "complete"
    flattened_count = F.lit(0).cast("bigint")
    if glob_paths(output.spark, output.path_of(_FLATTENED_DATASET)):
        flattened_count = (
            output.read(_FLATTENED_DATASET, "id bigint").agg(F.count("*")).scalar()
        )
    return attempts.rows.select(
        attempt_number.alias("attempt"),
        F.when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
        "failed_operation",
        F.col("records").alias("records_read"),
        "cleaned_count",
        F.when(succeeded & (attempt_number == attempts.size), flattened_count).alias(
            "flattened_rows"
        ),
    )
