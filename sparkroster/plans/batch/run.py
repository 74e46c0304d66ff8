"""The batch pipeline: reads raw employee records and writes eight datasets and a run journal."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkroster.operators.grouping import union_all
from sparkroster.operators.ranking import Cutoff
from sparkroster.operators.records import (
    add_derived_columns,
    drop_invalid,
    flatten_metadata,
)
from sparkroster.plans.journals.runs import get_latest_run, list_metrics
from sparkroster.plans.logins.last_seen import count_by_login_hour
from sparkroster.plans.mentoring.seniors import compute_senior_cutoff, flag_seniors
from sparkroster.plans.pay.rankings import rank_in_department
from sparkroster.plans.quality.conformance import require_columns
from sparkroster.plans.quality.validation import format_quality_details, quality_metrics
from sparkroster.plans.skills.statistics import summarize_skills
from sparkroster.plans.workforce.departments import summarize_departments
from sparkroster.plans.workforce.hiring import count_monthly_hires
from sparkroster.plans.workforce.segments import (
    select_high_performers,
    select_underperformers,
)
from sparkroster.rules import CRITICAL_COLUMNS, DEFAULT_RULES, Rules
from sparkroster.sources.journal import RunJournal, Step, read_journal_lines
from sparkroster.sources.outputs import OutputFolder, start_together
from sparkroster.sources.tables import read_employee_records, table_path

_ANALYSIS_STEPS = (
    Step.DEPARTMENTS,
    Step.RANKINGS,
    Step.NESTED,
    Step.SEGMENTS,
    Step.TRENDS,
)


class _DatasetResult(NamedTuple):
    """A computed dataset's count metric, with either the written DataFrame or the write error."""

    details: dict[str, int]
    stored: DataFrame | Exception


@dataclass(frozen=True)
class _DatasetSpec:
    """An output of `step`. The count of rows matching `counted` is logged as metric `detail`."""

    step: str
    detail: str
    analysis: Callable[[DataFrame], DataFrame]
    counted: str = "true"

    def save(
        self, records: DataFrame, output: OutputFolder, name: str
    ) -> _DatasetResult:
        """Compute and write the dataset in one job. Raise compute errors; return write errors."""
        result_df = self.analysis(records)
        count_expr = F.count_if(F.expr(self.counted)).alias(self.detail)
        observation = Observation()
        try:
            write_result = output.write(
                name, result_df.observe(observation, count_expr)
            )
        except Exception as error:
            # Recompute with the noop sink: if that succeeds, the error came from the output sink.
            write_result, observation = error, Observation()
            result_df.observe(observation, count_expr).write.format("noop").mode(
                "overwrite"
            ).save()
        return _DatasetResult(observation.get, write_result)


def _build_dataset_specs(
    senior_cutoff: Cutoff, rules: Rules, with_rankings: bool
) -> dict[str, _DatasetSpec]:
    """Return the specs for a run's output datasets, keyed by name."""
    specs = {
        "department_aggregations": _DatasetSpec(
            Step.DEPARTMENTS,
            "records",
            lambda df: summarize_departments(df).sort("department"),
        ),
        "skill_statistics": _DatasetSpec(
            Step.NESTED, "skill_stats_count", summarize_skills
        ),
        "flattened_employee_data": _DatasetSpec(
            Step.NESTED, "records_flattened", flatten_metadata
        ),
        "high_performers": _DatasetSpec(
            Step.SEGMENTS,
            "high_performers_count",
            partial(select_high_performers, rules=rules),
        ),
        "underperformers": _DatasetSpec(
            Step.SEGMENTS,
            "underperformers_count",
            partial(select_underperformers, rules=rules),
        ),
        "employee_with_mentor_flags": _DatasetSpec(
            Step.SEGMENTS,
            "senior_employees_count",
            lambda df: flag_seniors(df, senior_cutoff, rules),
            counted="is_senior_employee",
        ),
        "hiring_trends": _DatasetSpec(
            Step.TRENDS, "hiring_trends_records", count_monthly_hires
        ),
        "login_patterns": _DatasetSpec(
            Step.TRENDS, "login_patterns_records", count_by_login_hour
        ),
    }
    if with_rankings:
        specs["department_rankings"] = _DatasetSpec(
            Step.RANKINGS, "records", rank_in_department
        )
    return specs


def run_batch(
    input_path: str,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
    with_rankings: bool = False,
) -> dict[str, DataFrame]:
    """Clean the records at `input_path`, then write and return all output datasets.

    Existing datasets are overwritten, so a failed run can be recovered by rerunning it. The journal
    is appended to on both success and failure, and errors propagate to the caller. `with_rankings`
    adds `department_rankings` as a ninth dataset.

    Metrics need no extra Spark jobs: quality metrics are observed on the column-pruned scan that
    computes the senior cutoff, and all other counts on the writes. Nothing is cached: each write
    reads only the columns it needs, which is cheaper than caching the wide table.

    All datasets are computed concurrently, and each step is logged once its datasets have finished.
    A transformation error fails that step, while a write error fails `save_outputs`.
    """
    spark = output.spark
    with RunJournal(spark, output.path, feed=input_path) as journal:
        with journal.step(Step.READ) as read_details:
            require_columns(spark.read.parquet(input_path), CRITICAL_COLUMNS)
            raw_df = read_employee_records(spark, input_path)

        with journal.step(Step.QUALITY) as details:
            observation = Observation()
            senior_cutoff = compute_senior_cutoff(
                drop_invalid(raw_df.observe(observation, *quality_metrics())), rules
            )
            details.update(format_quality_details(observation.get))
            read_details["records"] = details["original_count"]

        with journal.step(Step.DERIVE):
            records = add_derived_columns(drop_invalid(raw_df), rules)

        specs = _build_dataset_specs(senior_cutoff, rules, with_rankings)
        write_results = {}
        write_tasks = {
            name: partial(spec.save, records, output, name)
            for name, spec in specs.items()
        }
        with start_together(spark, write_tasks) as futures:
            for step in _ANALYSIS_STEPS:
                with journal.step(step) as details:
                    for name in (name for name in specs if specs[name].step == step):
                        counts, write_results[name] = futures[name].result()
                        details.update(counts)

        with journal.step(Step.SAVE) as details:
            for write_result in write_results.values():
                if isinstance(write_result, Exception):
                    raise write_result
            details.update(total_outputs=len(write_results), output_path=output.path)
    return write_results


def count_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `dataset` with its `row_count`."""
    return union_all(
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in datasets.items()
    )


def workforce_batch_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch on the employee table and return the row count of each output dataset."""
    output = OutputFolder.at(spark, output_dir)
    return count_datasets(run_batch(table_path(data_dir, "employees"), output))


def run_journal_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch and return every metric it logged, read back from the journal."""
    output = OutputFolder.at(spark, output_dir)
    run_batch(table_path(data_dir, "employees"), output)
    return list_metrics(get_latest_run(read_journal_lines(spark, output.path)))
