"""Job registry.

A job is a function ``(spark, source, **parameters) -> DataFrame``. ``source`` is a directory of
Parquet tables or any ``Tables``. Jobs that persist tables across runs take an ``output`` directory.
If it is omitted, the tables are written to scratch space and last until the application exits.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("payops.plans", "payops.streaming", "payops.models")
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register the function as a job, exposing it as a CLI subcommand of the same name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
