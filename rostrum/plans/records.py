"""Jobs that load, export and correct the records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from rostrum.functions.dates import sitting_year
from rostrum.functions.vectors import idf
from rostrum.operators.corpus import repartition_small_scan, with_row_id
from rostrum.operators.weights import document_count, drop_markers
from rostrum.schemas import TEXT_COLUMNS
from rostrum.sources.corpus import read_corpus_csv, write_corpus_csv
from rostrum.sources.exports import (
    get_accepted_records,
    read_export_lines,
    get_rejected_lines,
    validate_lines,
)
from rostrum.sources.inputs import Inputs, Location
from rostrum.sources.reports import Reports
from rostrum.sources.scratch import stage
from rostrum.sources.store import CorpusStore


def load_speech_exports(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Load CSV exports into a speech table, quarantining malformed and incomplete records.

    Writes accepted records to ``speeches`` with generated IDs, and rejected records to ``quarantine``
    with the rejection reason. Returns the file name, status and fields of every line.
    """
    reports = Reports(spark, output)
    folder = Inputs(spark, source).export_folder()
    validated = stage(
        validate_lines(read_export_lines(spark, folder)), "validated-lines"
    )
    accepted = reports.table("speeches", with_row_id(get_accepted_records(validated)))
    rejected = reports.table("quarantine", get_rejected_lines(validated))
    lines = accepted.withColumn("status", lit("accepted")).unionByName(
        rejected, allowMissingColumns=True
    )
    return lines.select(
        "file_name", "status", *TEXT_COLUMNS, sitting_year().alias("sitting_year")
    )


def corpus_csv_round_trip(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Export the corpus to ``speeches`` as CSV, preserving multiline text, and read it back."""
    reports = Reports(spark, output)
    write_corpus_csv(
        repartition_small_scan(Inputs(spark, source).records()),
        reports.path("speeches"),
        reports.mode,
    )
    return read_corpus_csv(spark, reports.path("speeches"))


def apply_corrections(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the stored corpus and return the current snapshot.

    The first run stores the speeches under ``output``. Later runs merge corrections incrementally.
    """
    return _build_corrected_store(spark, source, output).speeches()


def refresh_term_statistics(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored document frequencies, tokenising only the corrected speeches.

    Shares its store with :func:`apply_corrections`. ``df_before`` is the document frequency before any corrections.
    """
    store = _build_corrected_store(spark, source, output)
    before = store.frequencies(0).withColumnRenamed("doc_freq", "df_before")
    after = store.frequencies(store.last_edition())
    joined = drop_markers(after).join(before, "term", "left").fillna({"df_before": 0})
    return joined.filter(greatest("df_before", "doc_freq") > 0).select(
        "term",
        "df_before",
        col("doc_freq").alias("df_after"),
        idf(document_count(after), "doc_freq").alias("idf_after"),
    )


def _build_corrected_store(
    spark: SparkSession, source: Location, output: str | None
) -> CorpusStore:
    inputs = Inputs(spark, source)
    store = CorpusStore(spark, Reports(spark, output).folder)
    store.load(inputs.records())
    store.merge(inputs.table("speech_corrections"))
    return store
