"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where ``TABLES`` is the directory containing the
``documents`` and ``benchmark`` tables. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is that
directory. Every stage except the last preserves its input columns, regardless of their names or null values.
Empty input produces empty output, and long texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rostrum.llm.bpe import Tokenizer, round_trip
from rostrum.llm.decontamination import drop_contaminated
from rostrum.llm.documents import text_or_empty, with_struct_fields
from rostrum.llm.jaccard import drop_near_duplicates
from rostrum.llm.line_templates import drop_template_lines
from rostrum.llm.repetition import RepetitionRules, drop_repetitive
from rostrum.session import build_session
from rostrum.sources.inputs import Inputs
from rostrum.sources.scratch import IterationCheckpoint, scratch_block


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive or too-short documents, including null and empty texts. Does not deduplicate rows."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop documents that become too short, and recompute ``n_chars``.

    A template's lines are retained in the document with the lowest id, including all rows tied on that id.
    Null and empty texts pass through, and duplicate rows have the same lines removed.
    """
    cleaned_docs = drop_template_lines(docs, min_words=RepetitionRules().min_words)
    return cleaned_docs.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Ties on id are broken by the lowest text digest. Null and empty texts pass through.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Keeps null and empty texts and does not deduplicate."""
    return drop_contaminated(docs, Inputs(spark, sf_dir).table("benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    encoded = with_struct_fields(
        docs.select("doc_id", "text"), round_trip(Tokenizer.load())
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        "n_tokens",
        (col("decoded") == text_or_empty()).alias("lossless"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet in the shared directory. The stage's scratch tables
    and the previous checkpoint are then released.
    """
    docs = Inputs(spark, sf_dir).table("documents")
    checkpoint = IterationCheckpoint(spark, "pipeline")
    for _, stage_fn in STAGES:
        with scratch_block(spark):
            docs, _ = checkpoint.advance(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
