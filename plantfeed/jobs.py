"""Registry of runnable jobs.

A job is a function that takes a SparkSession and an input table directory and returns a DataFrame.
Its keyword-only arguments become options of ``python -m plantfeed``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plantfeed.plans", "plantfeed.streaming")
_JOBS: dict[str, Job] = {}
_JOB_OPTION_SOURCES: dict[str, Job] = {}


def job(function: Job | None = None, *, options_of: Job | None = None) -> Callable:
    """Register a function as a CLI job under its own name.

    If the job forwards its ``**options`` to another function, pass that function as ``options_of``.
    """
    if function is None:
        return partial(job, options_of=options_of)
    _JOBS[function.__name__] = function
    _JOB_OPTION_SOURCES[function.__name__] = options_of or function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def job_options(name: str) -> list[inspect.Parameter]:
    """Return a registered job's keyword-only parameters, with resolved type annotations."""
    parameters = inspect.signature(
        _JOB_OPTION_SOURCES[name], eval_str=True
    ).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
