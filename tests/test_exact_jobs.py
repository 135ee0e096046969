"""Tests that every exact job matches its reference SQL query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from rostrum.catalog import JOBS
from rostrum.plans import streams_sql, themes_sql
from tests.support.background import started_together
from tests.support.compare import assert_matches_sql


def find_job_sql(job: str) -> str | None:
    module = f"{JOBS[job].__module__}_sql"
    return (
        getattr(import_module(module), job.upper(), None) if find_spec(module) else None
    )


SQL_BY_JOB = {job: statement for job in JOBS if (statement := find_job_sql(job))} | {
    "stream_load_exports": streams_sql.EXPORT_TALLY,
    "stream_theme_lift": themes_sql.THEME_LIFT,
    "stream_sitting_themes": streams_sql.SITTING_THEMES,
    "stream_term_statistics": streams_sql.TERM_STATISTICS,
    "stream_party_keywords": streams_sql.PARTY_KEYWORDS,
    "stream_corrections": streams_sql.CORRECTED_STATES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def compare(job: str, folder: str) -> None:
        assert_matches_sql(JOBS[job](spark, folder), folder, SQL_BY_JOB[job])

    with started_together(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_its_sql(comparisons, job, tables):
    comparisons[job, tables].result()
