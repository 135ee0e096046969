"""Content-based document keys, and helpers that add results to documents while preserving their other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    unhex,
)

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Zero-based, half-open ranges: [start, end).
SPANS_TYPE = "array<struct<start: int, end: int>>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words. Splitting on a literal character is several times faster than regex extraction."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of a string's SHA-256 hash, or empty bytes for null."""
    return unhex(coalesce(substring(sha2(value, 256), 1, 32), lit("")))


def text_key() -> Column:
    """Return a non-null key that rows share if and only if their texts are equal."""
    return digest(col("text"))


def row_key(text_hash: Column | None = None) -> Column:
    """Return a non-null key that rows share if and only if both ``doc_id`` and text are equal.

    As a join key, it avoids skew from duplicate texts and stays correct when ids are null or duplicated.
    """
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return concat(text_key() if text_hash is None else text_hash, doc_id.cast("binary"))


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in docs.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    name = unique_column_name(docs, "_result")
    packed = docs.withColumn(name, struct_col)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def join_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Left join documents on ``join_key`` to ``results``, whose ``key`` column must be unique.

    ``columns`` returns the columns to add or replace, and ``keep`` filters the updated rows. Both receive the
    matching result as a struct, or null if there is no match. Staging ``results`` lets Spark split skewed keys.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_finding")
    packed = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(result_col),
    )
    joined = (
        docs.withColumn(key_col, join_key)
        .join(packed, key_col, "left")
        .withColumns(dict(columns(col(result_col))))
    )
    return (joined.filter(keep(col(result_col))) if keep else joined).drop(
        key_col, result_col
    )
