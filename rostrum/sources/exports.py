"""Read, write and strictly validate CSV export files with one record per line.

Spark's CSV reader repairs malformed lines heuristically, and an unclosed quote can consume subsequent lines.
Exports are therefore read as text, and each line is validated independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    url_decode,
    when,
)

from rostrum.functions.columns import any_of, bind_once
from rostrum.schemas import RECORD_SCHEMA, REQUIRED_COLUMNS, TEXT_COLUMNS
from rostrum.sources.files import list_names

HEADER = ",".join(TEXT_COLUMNS)

# Matches a field and its trailing comma, anchored at the end of the previous match. A field is either fully
# quoted, with backslash escapes, or contains no commas or quotes.
_FIELD_PATTERN = r'(?s)\G("(?:[^"\\]+|\\.)*+"|[^,"]*+),'

_LINES_PER_PART = 20_000


def write_export_files(
    lines: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Restore files from an archive table with ``line_id`` (unique), ``file_name``, ``line_no`` and ``raw_line``.

    Each file becomes a ``file_name=<name>`` partition, split by id range so that large files are written in parallel.
    """
    partitioned = lines.repartition(
        "file_name", floor(col("line_id") / _LINES_PER_PART)
    )
    sorted_lines = partitioned.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "raw_line"
    )
    sorted_lines.write.mode(mode).partitionBy("file_name").text(path)


def read_export_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read every line in a folder as ``file_name`` and ``raw_line``, streaming if ``files_per_batch`` is set.

    The folder contains either plain files or the output of :func:`write_export_files`. A leading
    byte-order mark is stripped from each file.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.read
    )
    if any(name.startswith("file_name=") for name in list_names(spark, folder)):
        reader, name = reader.schema("value string, file_name string"), coalesce(
            "file_name", lit("")
        )
    else:
        name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return reader.text(folder).select(
        name.alias("file_name"), col("value").alias("raw_line")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and header lines, and parse the rest into five fields, a ``status`` and a ``reason``.

    A line is ``malformed`` unless it has exactly five fields, ``incomplete`` if a required field is empty,
    and otherwise ``accepted``. Empty fields are null, as are all fields of a malformed line.
    """
    line = col("raw_line")
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    # The inline generator ensures each line is parsed once, however many columns and filters use the result.
    parsed = lines.filter(~line.isin("", HEADER)).select(
        "file_name",
        line,
        inline(array(bind_once(fields, lambda matches: _parse_line(line, matches)))),
    )
    null_checks = {name: col("record")[name].isNull() for name in REQUIRED_COLUMNS}
    reason = coalesce(
        "fault",
        *(when(is_null, f"missing {name}") for name, is_null in null_checks.items()),
    )
    status = (
        when(isnotnull("fault"), "malformed")
        .when(any_of(null_checks.values()), "incomplete")
        .otherwise("accepted")
    )
    return parsed.select(
        "file_name", status.alias("status"), "record.*", line, reason.alias("reason")
    )


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the parsed fields and file name of each accepted line."""
    return validated.filter(col("status") == "accepted").select(
        *TEXT_COLUMNS, "file_name"
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text, rejection reason and any parsed fields."""
    return validated.filter(col("status") != "accepted")


def _parse_line(line: Column, fields: Column) -> Column:
    parse_error = when(
        array_join(fields, ",") != line, "misplaced or unclosed quote"
    ).when(size(fields) != len(TEXT_COLUMNS), format_string("%d fields", size(fields)))
    record = struct(
        *(_unquote_field(fields[i]) for i in range(len(TEXT_COLUMNS)))
    ).cast(RECORD_SCHEMA)
    return struct(
        parse_error.alias("fault"), when(parse_error.isNull(), record).alias("record")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(~field.startswith('"'), field)
        .when(field.contains("\\"), regexp_replace(unquoted, r'\\(["\\])', "$1"))
        .otherwise(unquoted)
    )
