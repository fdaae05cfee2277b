"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from noonarc.plans import (
    audits,
    calibration,
    daily,
    findings,
    ingest,
    modelling,
    scoring,
    streams,
)

JOB_GROUPS = (scoring, ingest, daily, findings, modelling, calibration, audits, streams)


def get_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {name: job for module in JOB_GROUPS for name, job in get_jobs(module).items()}
