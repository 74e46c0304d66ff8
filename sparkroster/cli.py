"""Command-line interface. A failed command reports its error and exits with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from sparkroster.catalog import Job, get_all_jobs
from sparkroster.plans.batch.generate import (
    run_batch_on_synthetic_data,
    write_synthetic_employees,
)
from sparkroster.plans.batch.run import count_datasets, run_batch
from sparkroster.rules import DEFAULT_RULES, Rules, load_rules
from sparkroster.session import build_session
from sparkroster.sources.generator import DEFAULT_SEED, DEFAULT_SIZE
from sparkroster.sources.outputs import FORMAT_OPTIONS, OutputFolder, publish

SAMPLE_ROWS = 5
PREVIEW_ROWS = 20

# `add_argument` kwargs for a job's optional parameters, keyed by type annotation.
_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Rules: {"type": load_rules, "help": "TOML file that overrides limits and labels"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sparkroster").setLevel(logging.INFO)
    command = options.pop("command")
    command(build_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands and per-job options."""
    parser = argparse.ArgumentParser(
        "sparkroster", description="Workforce analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    batch = _add_command(commands, "batch", _batch)
    batch.add_argument(
        "--input", dest="input_path", required=True, help="Parquet file or folder"
    )
    batch.add_argument(
        "--output", required=True, help="folder for the datasets and the journal"
    )
    batch.add_argument(
        "--format", dest="file_format", choices=FORMAT_OPTIONS, default="parquet"
    )
    batch.add_argument(
        "--with-rankings", action="store_true", help="also write the salary ranks"
    )
    batch.add_argument(
        "--rules", default=DEFAULT_RULES, **_OPTION_KWARGS_BY_TYPE[Rules]
    )

    for name, handler in (
        ("generate", _generate),
        ("generate-and-run", _generate_and_run),
    ):
        generate = _add_command(commands, name, handler)
        generate.add_argument("--output", required=True, help="folder to write to")
        generate.add_argument(
            "--size", type=int, default=DEFAULT_SIZE, help="number of records"
        )
        generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
        generate.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="UTC time that last sign-ins count back from (default: now)",
        )

    jobs = commands.add_parser(
        "job", help="Run one job over a data folder."
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        _add_job_options(_add_command(jobs, name, job), job)
    return parser


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=handler)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument(
        "--data-dir", required=True, help="folder of the NAME.parquet tables"
    )
    parser.add_argument(
        "--output", help="folder to write to (default: working storage)"
    )
    for name, param in list(inspect.signature(job).parameters.items())[2:]:
        if name != "output_dir":
            kwargs = {
                "help": "default: %(default)s",
                **_OPTION_KWARGS_BY_TYPE[param.annotation],
            }
            parser.add_argument(
                "--" + name.replace("_", "-"), default=param.default, **kwargs
            )


def _batch(
    spark: SparkSession, input_path: str, output: str, file_format: str, **options
) -> None:
    """Clean employee records and write the result datasets and the run journal."""
    folder = OutputFolder(spark, output, file_format)
    for name in run_batch(input_path, folder, **options):
        print(folder.path_of(name))


def _generate(
    spark: SparkSession, output: str, size: int, seed: int, as_of: datetime
) -> None:
    """Write a synthetic employee table and show its size, schema and first rows."""
    folder = OutputFolder(spark, output)
    employees = write_synthetic_employees(folder, size, seed, as_of)
    print(f"{employees.count()} records in {folder.path_of('employees')}")
    employees.printSchema()
    employees.show(SAMPLE_ROWS, truncate=False)


def _generate_and_run(
    spark: SparkSession, output: str, size: int, seed: int, as_of: datetime
) -> None:
    """Write a synthetic employee table, run the batch on it and list the datasets."""
    datasets = run_batch_on_synthetic_data(
        OutputFolder(spark, output), size, seed, as_of
    )
    count_datasets(datasets).show(truncate=False)


def _run_job(
    spark: SparkSession, job: Job, data_dir: str, output: str | None, **options
) -> None:
    """Run a job and preview its result, publishing it unless the job writes its own output."""
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, output_dir=output, **options)
    else:
        result = publish(job(spark, data_dir, **options), job.__name__, output)
    result.show(PREVIEW_ROWS)
