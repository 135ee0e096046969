"""End-to-end pipeline that loads the CSV exports and writes one directory per report."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rostrum.plans import clusters, keywords, records, saved, similarity, themes, topics
from rostrum.session import run_concurrently
from rostrum.sources.files import join_path, commit, read_commit_note, is_committed
from rostrum.sources.inputs import Inputs, Location, Source
from rostrum.sources.reports import Reports
from rostrum.sources.scratch import scratch_block
from rostrum.sources.small import create_small_table

ReportJob = Callable[[SparkSession, Location, str], DataFrame]

# Maps each of the seven analyses to its report jobs.
ANALYSES: dict[str, tuple[ReportJob, ...]] = {
    "topic trends": (topics.topic_trends,),
    "subjects": (clusters.cluster_reports_from_saved_vectors,),
    "member similarity": (similarity.member_similarity,),
    "keyword drift": (keywords.member_keyword_drift,),
    "crisis shift": (keywords.party_keyword_shift, keywords.leader_keyword_shift),
    "themes": (themes.theme_reports,),
    "party affinity": (similarity.member_party_affinity,),
}

# Maps an upstream job to (report to read, downstream job). Both jobs write to the same directory.
FOLLOW_UPS: dict[ReportJob, tuple[str, ReportJob]] = {
    topics.topic_trends: ("topic_terms", saved.exclusive_topic_terms),
}

_SUMMARY = "analysis string, report string, status string, result_rows bigint"


def run_all_analyses(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    at_once: int = 4
) -> DataFrame:
    """Load the exports and run all seven analyses, skipping reports that are already committed.

    Each report is written to a subdirectory of ``output``. Returns one row per report with its row count
    and ``status``: ``written`` by this run, or ``kept`` from an earlier one. Committed reports are not
    recomputed, so new inputs require a new ``output``.
    """
    source = Inputs(spark, source).source
    reports = Reports(spark, output)
    load_summary = (
        "load",
        *_run_if_uncommitted(records.load_speech_exports, source, reports),
    )
    loaded_source = replace(
        source,
        corpus=join_path(
            reports.path(records.load_speech_exports.__name__), "speeches"
        ),
    )

    steps = [(analysis, job) for analysis, jobs in ANALYSES.items() for job in jobs]
    report_summaries = run_concurrently(
        spark,
        lambda step: (step[0], *_run_if_uncommitted(step[1], loaded_source, reports)),
        steps,
        at_once,
    )
    return create_small_table(spark, [load_summary, *report_summaries], _SUMMARY)


def _run_if_uncommitted(
    job: ReportJob, source: Source, reports: Reports
) -> tuple[str, str, int]:
    """Run a job unless its output is already committed. The commit note stores the row count."""
    spark = reports.spark
    output_dir = reports.path(job.__name__)
    if is_committed(spark, output_dir):
        return job.__name__, "kept", int(read_commit_note(spark, output_dir))
    with scratch_block(spark):
        row_count = job(spark, source, output_dir).count()
        if job in FOLLOW_UPS:
            report_name, downstream_job = FOLLOW_UPS[job]
            downstream_job(spark, join_path(output_dir, report_name), output_dir)
    commit(spark, output_dir, str(row_count))
    return job.__name__, "written", row_count
