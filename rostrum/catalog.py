"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rostrum.plans import (
    clusters,
    corpus,
    keywords,
    records,
    saved,
    similarity,
    streams,
    suite,
    themes,
    topics,
    usage,
    weights,
)

JOB_MODULES = (
    records,
    corpus,
    weights,
    keywords,
    usage,
    themes,
    similarity,
    clusters,
    topics,
    streams,
    suite,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

# These jobs depend on the saved output of an upstream job.
FOLLOW_UPS = {
    job.__name__: job for job in (saved.place_speeches, saved.exclusive_topic_terms)
}

COMMANDS = JOBS | FOLLOW_UPS


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(COMMANDS[name]).splitlines()[0].replace("``", "`")
