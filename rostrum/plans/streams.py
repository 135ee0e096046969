"""Streaming jobs that incrementally update a persisted result.

Each job processes the available files in micro-batches of at most ``batch_files`` and returns the current result.
Rerunning with the same ``output`` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from rostrum.operators.topics import TrainingSet, fit_topics, topic_documents
from rostrum.sources.exports import read_export_lines
from rostrum.sources.files import write_once
from rostrum.sources.inputs import Inputs, Location
from rostrum.sources.reports import Reports
from rostrum.streaming.base import StreamJob
from rostrum.streaming.corrections import CorrectionLog
from rostrum.streaming.exports import ExportIngest
from rostrum.streaming.replay import (
    BATCH_FILES,
    count_files,
    files_per_batch,
    replay_table,
)
from rostrum.streaming.terms import PartyKeywords, TermStatistics
from rostrum.streaming.themes import SittingThemes, ThemeLift
from rostrum.streaming.topics import TopicScoring


def stream_load_exports(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    batch_files: int = BATCH_FILES
) -> DataFrame:
    """Incrementally ingest CSV exports, validating each line and counting lines by file and status."""
    job = ExportIngest(spark, Reports(spark, output).folder)
    export_dir = Inputs(spark, source).export_folder(job.path("arrivals"))
    file_count = count_files(spark, export_dir, batch_files)
    return job.catch_up(
        read_export_lines(spark, export_dir, files_per_batch(file_count, batch_files))
    )


def stream_theme_lift(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    batch_files: int = BATCH_FILES
) -> DataFrame:
    """Incrementally update each party's share and lift per theme."""
    inputs = Inputs(spark, source)
    job = ThemeLift(spark, Reports(spark, output).folder, inputs.lexicon())
    return _process_backlog(job, inputs.corpus_path(), batch_files)


def stream_sitting_themes(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    batch_files: int = BATCH_FILES
) -> DataFrame:
    """Incrementally update theme counts per sitting, including speeches that arrive years late."""
    inputs = Inputs(spark, source)
    job = SittingThemes(spark, Reports(spark, output).folder, inputs.lexicon())
    return _process_backlog(job, inputs.corpus_path(), batch_files)


def stream_term_statistics(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    batch_files: int = BATCH_FILES
) -> DataFrame:
    """Incrementally update the corpus vocabulary and its inverse document frequencies."""
    job = TermStatistics(spark, Reports(spark, output).folder)
    return _process_backlog(job, Inputs(spark, source).corpus_path(), batch_files)


def stream_party_keywords(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    batch_files: int = BATCH_FILES
) -> DataFrame:
    """Incrementally update each party's top terms by TF-IDF weight."""
    job = PartyKeywords(spark, Reports(spark, output).folder)
    return _process_backlog(job, Inputs(spark, source).corpus_path(), batch_files)


def stream_corrections(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    batch_files: int = BATCH_FILES
) -> DataFrame:
    """Maintain the latest state of each corrected speech, handling late, duplicate and out-of-order changes."""
    job = CorrectionLog(spark, Reports(spark, output).folder)
    return _process_backlog(
        job, Inputs(spark, source).path("speech_corrections"), batch_files
    )


def stream_topic_scoring(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    batch_files: int = BATCH_FILES
) -> DataFrame:
    """Assign topics to incoming speeches. The first run fits and saves the ``model``; later runs reuse it."""
    inputs = Inputs(spark, source)
    reports = Reports(spark, output)
    stop_rules = inputs.stop_rules("topic")

    def fit_and_save_model(path: str, mode: str) -> None:
        fit_topics(TrainingSet.of(topic_documents(inputs.speeches(), stop_rules))).save(
            spark, path, mode
        )

    write_once(spark, reports.path("model"), fit_and_save_model)
    job = TopicScoring(spark, reports.folder, reports.path("model"), stop_rules)
    return _process_backlog(
        job, inputs.corpus_path(), batch_files, spread_by="speech_id"
    )


def _process_backlog(
    job: StreamJob, table: str, batch_files: int, spread_by: str | None = None
) -> DataFrame:
    return job.catch_up(
        replay_table(job.spark, table, job.path("arrivals"), batch_files, spread_by)
    )
