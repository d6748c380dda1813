"""Discover the built-in jobs and look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stopwise import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return this package's public functions that take ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return jobs


def get_job_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with its default parameters, if it has one."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
