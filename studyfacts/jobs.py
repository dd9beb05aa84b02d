"""Job discovery for the command line and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from studyfacts import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def get_all_jobs() -> Jobs:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in ``module`` that take ``(spark, data_dir)`` and return a DataFrame."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )
