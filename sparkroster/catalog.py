"""Job discovery for the CLI and schedulers.

A job is any public function in the job packages whose first parameters are `spark` and `data_dir`,
so new jobs don't need to be registered.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from sparkroster import models, plans, streaming

Job = Callable[..., DataFrame]

_SHARED_TERMS = Path(plans.__file__).with_name("shared_terms.sql")


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in alphabetical order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return dict(
        sorted(job for module in modules for job in get_module_jobs(module).items())
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query for the job's default output, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    return f"{_SHARED_TERMS.read_text()}SELECT * FROM (\n{path.read_text()})"
