"""Job discovery. A job is any `run_` function defined in one of the job packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "colophon.plans",
    "colophon.graph",
    "colophon.learning",
    "colophon.streaming",
)
_JOB_PREFIX = "run_"


def get_job_name(job: Job) -> str:
    return job.__name__.removeprefix(_JOB_PREFIX)


def discover_jobs(packages: Sequence[str] = _JOB_PACKAGES) -> dict[str, Job]:
    """Return all jobs keyed by name. Each takes `(spark, source)` plus optional arguments."""
    jobs = {}
    for package in map(importlib.import_module, packages):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(_JOB_PREFIX) and job.__module__ == module_info.name:
                    jobs[get_job_name(job)] = job
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return DuckDB SQL over the input tables that matches the job's result with default arguments.

    Reference queries document and test the jobs, which never execute them. Returns None for jobs
    without one: approximations, models and most iterative jobs.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    query_path = files(package) / "sql" / f"{get_job_name(job)}.sql"
    if not query_path.is_file():
        return None
    views_path = files("colophon.plans") / "sql" / "common_views.sql"
    return f"WITH\n{views_path.read_text()}SELECT * FROM (\n{query_path.read_text()})"
