"""Registry of jobs that can be run by name against a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tidelog import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Discover the functions listed in each job module's ``JOBS`` and return them by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_tables(job: Job) -> bool:
    """Return whether the job writes its own tables to an ``output`` directory."""
    return "output" in inspect.signature(job).parameters
