"""Registry of jobs that can be run by name from the CLI."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("modelyard.plans", "modelyard.streaming")
_registry: dict[str, Callable[..., DataFrame]] = {}


def entry_point(job: Job) -> Job:
    """Register a function taking ``(spark, data_dir, **options)`` as a CLI command and return it unchanged."""
    _registry[job.__name__] = job
    return job


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_registry.items()))
