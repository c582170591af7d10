"""Registry of all jobs that run on an input directory, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "models",
    "plans",
    "ingest",
    "quality",
    "dashboard",
    "analytics",
    "incremental",
    "learning",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module. Each takes a SparkSession and input directory."""
    modules = [
        importlib.import_module(f"tillhouse.{package}.jobs") for package in JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
