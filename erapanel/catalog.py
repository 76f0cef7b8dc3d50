"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from erapanel.plans import (
    evaluation,
    experiments,
    lifecycle,
    modeling,
    preparation,
    profiling,
    scoring,
    signals,
)
from erapanel.streaming import jobs as streaming

_MODULES = (
    preparation,
    profiling,
    modeling,
    lifecycle,
    scoring,
    evaluation,
    experiments,
    signals,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
