"""Jobs that clean, sample, filter and profile the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, format_string, lit

from rostrum.functions.dates import period_for_year, sitting_year, era_index
from rostrum.functions.text import clean_text, tokenize
from rostrum.operators.corpus import (
    concat_documents,
    corpus_counts,
    document_parts,
    drop_incomplete,
    flag_tracked,
    sample_corpus,
    repartition_small_scan,
    with_year,
)
from rostrum.operators.ranking import rank_report
from rostrum.operators.themes import compute_group_share
from rostrum.sources.inputs import Inputs, Location
from rostrum.sources.reports import Reports, slugify_label
from rostrum.sources.text_files import write_text_files


def clean_speech_text(spark: SparkSession, source: Location) -> DataFrame:
    """Strip punctuation and very short words from every raw speech, including incomplete records."""
    return repartition_small_scan(Inputs(spark, source).records()).select(
        "speech_id", clean_text("speech").alias("cleaned")
    )


def speech_tokens(spark: SparkSession, source: Location) -> DataFrame:
    """Tokenise every usable speech with both the default and the letters-only tokeniser."""
    speeches = Inputs(spark, source).speeches()
    return speeches.select(
        "speech_id",
        tokenize("speech").alias("tokens"),
        tokenize("speech", "letters").alias("letter_tokens"),
    )


def sample_speeches(
    spark: SparkSession, source: Location, *, fraction: float = 0.5
) -> DataFrame:
    """Draw a reproducible random sample of the records to reduce model training cost."""
    sample = sample_corpus(Inputs(spark, source).records(), fraction)
    return sample.select("speech_id", "member_name", "sitting_date", "political_party")


def corpus_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Count records, usable speeches, speakers and parties per year, with era and period labels.

    Records with a null year are grouped into a separate row, so the counts reconcile with the source table.
    """
    records = Inputs(spark, source).records().withColumn("sitting_year", sitting_year())
    return corpus_counts(records, ["sitting_year"]).select(
        "sitting_year",
        era_index("sitting_year").alias("era"),
        period_for_year("sitting_year").alias("period"),
        "records",
        "usable",
        "members",
        "parties",
    )


def party_participation(spark: SparkSession, source: Location) -> DataFrame:
    """Rank parties by their share of all usable speeches, the baseline for the theme reports."""
    speeches = drop_incomplete(Inputs(spark, source).records())
    return rank_report(compute_group_share(speeches, "political_party"), ["speeches"])


def tracked_speeches(spark: SparkSession, source: Location) -> DataFrame:
    """Select speeches by tracked parties, leaders and members, with a flag for each match condition."""
    inputs = Inputs(spark, source)
    return flag_tracked(
        drop_incomplete(inputs.records()),
        inputs.values("tracked_parties"),
        inputs.values("tracked_leaders"),
        inputs.rows("name_fragments"),
    )


def member_year_documents(spark: SparkSession, source: Location) -> DataFrame:
    """Concatenate speeches into one document per member and year, ordered by speech ID."""
    speeches = with_year(drop_incomplete(Inputs(spark, source).records()))
    return concat_documents(speeches, ["member_name", "sitting_year"], "clean_speech")


def member_year_document_parts(
    spark: SparkSession, source: Location, *, span: int = 10_000
) -> DataFrame:
    """Build member-year documents in ordered chunks of bounded size, for texts too large for a single value."""
    speeches = with_year(drop_incomplete(Inputs(spark, source).records()))
    return document_parts(
        speeches, ["member_name", "sitting_year"], "clean_speech", span=span
    )


def export_member_year_texts(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Export one plain text file of any size per member and year, with a manifest for verification.

    Files are written to ``texts`` and match the output of :func:`member_year_documents`. The ``manifest``
    table lists each file's path relative to ``output``, its number of ``speeches``, its size and its SHA-256.
    """
    reports = Reports(spark, output)
    keys = ["member_name", "sitting_year"]
    file_name = format_string(
        "%04d-%s.txt", "sitting_year", slugify_label("member_name")
    )
    speeches = with_year(drop_incomplete(Inputs(spark, source).records())).withColumn(
        "file_name", file_name
    )
    files = write_text_files(
        speeches, reports.path("texts"), "clean_speech", "speech_id", keys
    )
    manifest = files.withColumn("file_name", concat(lit("texts/"), "file_name"))
    return reports.table("manifest", manifest.withColumnRenamed("texts", "speeches"))
