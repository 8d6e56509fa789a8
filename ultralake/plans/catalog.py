"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ultralake.plans import (
    audits,
    checks,
    cleaning,
    dashboard,
    landing,
    models,
    profiling,
    reports,
    warehouse,
)

JOB_MODULES = (
    warehouse,
    landing,
    cleaning,
    profiling,
    audits,
    checks,
    reports,
    dashboard,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
