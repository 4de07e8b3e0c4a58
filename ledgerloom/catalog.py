"""Job registry. A job is a function `run_<name>(spark, inputs, ...)` in one of the job packages."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "fraud",
    "ingest",
    "insights",
    "models",
    "network",
    "plans",
    "streaming",
    "upkeep",
)
_JOB_FUNCTION_PREFIX = "run_"


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all job functions and return them keyed by job name, in module order."""
    packages = (import_module(f"ledgerloom.{name}") for name in _JOB_PACKAGES)
    modules = (
        import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in iter_modules(package.__path__)
    )
    return {
        name.removeprefix(_JOB_FUNCTION_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_JOB_FUNCTION_PREFIX)
        and function.__module__ == module.__name__
    }
