"""Read the speech table from Parquet, the catalog or CSV with a header, and export it as CSV."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.operators.corpus import project_corpus, with_row_id
from rostrum.schemas import SPEECH_SCHEMA, TEXT_COLUMNS
from rostrum.sources.files import iter_data_file_names
from rostrum.sources.scratch import stage

CATALOG_PREFIX = "table:"

# Quotes are escaped by doubling, so backslashes are literal. Setting lineSep explicitly stops the parser from
# normalising line breaks inside a field.
_MULTILINE_CSV = {
    "header": True,
    "multiLine": True,
    "quoteAll": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so limit the size of exported files.
_RECORDS_PER_FILE = 100_000


def read_corpus(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read speeches from a Parquet table, ``table:<catalog name>`` or CSV with a header.

    CSV columns are resolved by name and read as nullable strings; ``multiline`` selects the dialect of
    :func:`write_corpus_csv`. ``column_mapping`` maps canonical column names to source names where they differ.
    If the input has no ``speech_id`` column, ids are generated and the result is staged to keep them stable.
    """
    if path.startswith(CATALOG_PREFIX):
        records = spark.table(path.removeprefix(CATALOG_PREFIX))
    elif _is_csv(spark, path):
        records = spark.read.options(
            **(_MULTILINE_CSV if multiline else {"header": True})
        ).csv(path)
    else:
        records = spark.read.parquet(path)

    source_names = {name: name for name in SPEECH_SCHEMA.names} | dict(
        column_mapping or {}
    )
    text_columns = {name: source_names[name] for name in TEXT_COLUMNS}
    if source_names["speech_id"] in records.columns:
        return project_corpus(
            records,
            {
                "speech_id": col(source_names["speech_id"]).cast("bigint"),
                **text_columns,
            },
        )
    return stage(with_row_id(project_corpus(records, text_columns)), "numbered-corpus")


def write_corpus_csv(
    speeches: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Export speeches as CSV with a header, preserving quotes, line breaks and leading and trailing whitespace."""
    writer = speeches.select(SPEECH_SCHEMA.names).write.mode(mode)
    writer.options(**_MULTILINE_CSV, maxRecordsPerFile=_RECORDS_PER_FILE).csv(path)


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_corpus_csv`. Empty strings become null; malformed records raise an error."""
    return (
        spark.read.schema(SPEECH_SCHEMA)
        .options(**_MULTILINE_CSV, mode="FAILFAST")
        .csv(path)
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    file_name = next(iter_data_file_names(spark, path), path.rsplit("/", 1)[-1])
    return "csv" in file_name.lower().split(".")[1:]
