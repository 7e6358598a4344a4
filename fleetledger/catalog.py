"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from fleetledger import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all public `(spark, source) -> DataFrame` functions in `plans` and `streaming`, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name.update(
                discover_jobs(importlib.import_module(module_info.name))
            )
    return dict(sorted(jobs_by_name.items()))


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's `(spark, source) -> DataFrame` functions, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _is_job(function)
    }


def read_reference_sql(job: Job) -> str | None:
    """Read `<job>.sql` from the job's package, or return None if it does not exist.

    The query defines the expected result for the job's default parameters. It uses the DuckDB dialect and favours
    clarity over scalability. It serves as documentation and as a test oracle; no job executes it.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "source"] and signature.return_annotation == "DataFrame"
    )
