"""Registry of jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from loanlab.plans import (
    cleaning,
    encoding,
    evaluation,
    explanation,
    exploration,
    full_run,
    intake,
    modelling,
    serving,
    splitting,
)
from loanlab.streaming import intake as live_intake
from loanlab.streaming import monitoring, scoring

Job = Callable[..., DataFrame]

JOB_MODULES = (
    full_run,
    intake,
    exploration,
    cleaning,
    encoding,
    splitting,
    modelling,
    explanation,
    evaluation,
    serving,
    live_intake,
    scoring,
    monitoring,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose only positional parameters are a session and an input path."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(member).args
        in (["spark", "data_dir"], ["spark", "exports"])
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in their typical execution order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }
