"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Jobs = dict[str, Callable[..., DataFrame]]

_PLAN_MODULES = "ticks candles history store datasets lookups trading monitoring streams training serving".split()


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    *(importlib.import_module(f"tickloom.plans.{name}") for name in _PLAN_MODULES)
)
