"""Filter, label and aggregate speeches."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from rostrum.functions.columns import ColumnOrName, any_of, as_column
from rostrum.functions.dates import (
    CRISIS_PERIODS,
    ERA_YEARS,
    Periods,
    era_start_year,
    period_for_year,
    sitting_day,
    sitting_year,
    era_index,
)
from rostrum.functions.matching import has_name_parts, matches_any
from rostrum.schemas import REQUIRED_COLUMNS
from rostrum.sources.files import has_min_total_size

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def repartition_small_scan(scan: DataFrame, key: str = "speech_id") -> DataFrame:
    """Repartition a scan by a unique key if its files are too small to guarantee one row group per core."""
    spark = scan.sparkSession
    files = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    return (
        scan
        if not files or has_min_total_size(spark, files, cores * _ROW_GROUP_BYTES)
        else scan.repartition(cores, key)
    )


def project_corpus(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select each column or expression in ``mapping``, aliased to its key."""
    return df.select(*(as_column(value).alias(name) for name, value in mapping.items()))


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings are not treated as null."""
    for name in required:
        df = df.filter(isnotnull(name))
    return df


def with_row_id(df: DataFrame, name: str = "speech_id") -> DataFrame:
    """Prepend a unique 64-bit id column. Write the result before reusing it to keep the ids stable."""
    return df.select(monotonically_increasing_id().alias(name), "*")


def in_sample(fraction: float | Column, seed: int, key: str = "speech_id") -> Column:
    """Return a predicate that is true with probability ``fraction`` and depends only on the seed and key."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32 < fraction


def sample_corpus(
    df: DataFrame, fraction: float = 0.5, seed: int = 1234, key: str = "speech_id"
) -> DataFrame:
    """Return a reproducible random sample, independent of row order and file layout."""
    return df.filter(in_sample(fraction, seed, key))


def with_year(speeches: DataFrame) -> DataFrame:
    """Add ``sitting_year`` and drop speeches without a year."""
    return _with_non_null_column(speeches, "sitting_year", sitting_year())


def with_era(speeches: DataFrame, width: int = ERA_YEARS) -> DataFrame:
    """Add ``year_from``, the first year of the era, and drop speeches without a year."""
    return _with_non_null_column(
        speeches, "year_from", era_start_year(sitting_year(), width=width)
    )


def with_day(speeches: DataFrame) -> DataFrame:
    """Add ``sitting_day`` and drop speeches without a valid date."""
    return _with_non_null_column(speeches, "sitting_day", sitting_day())


def label_periods(speeches: DataFrame, periods: Periods = CRISIS_PERIODS) -> DataFrame:
    """Add ``period`` and drop speeches outside all periods."""
    return _with_non_null_column(
        speeches, "period", period_for_year(sitting_year(), periods)
    )


def filter_segments(
    speeches: DataFrame, segments: Iterable[int], width: int = ERA_YEARS
) -> DataFrame:
    """Keep speeches whose era index is in ``segments``."""
    return speeches.filter(era_index(sitting_year(), width=width).isin(list(segments)))


def filter_entities(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows where ``column`` equals one of the values."""
    return df.filter(matches_any(column, "exact", values))


def filter_contains_any(
    df: DataFrame, column: str, substrings: Iterable[str]
) -> DataFrame:
    """Keep rows where ``column`` contains any of the substrings, e.g. to match a party's coalitions."""
    return df.filter(matches_any(column, "substring", substrings))


def filter_name_parts(
    df: DataFrame, column: str, groups: Iterable[Sequence[str]]
) -> DataFrame:
    """Keep rows whose name contains every fragment of at least one group."""
    return df.filter(has_name_parts(column, groups))


def drop_empty_docs(df: DataFrame, tokens: ColumnOrName = "tokens") -> DataFrame:
    """Set the ``tokens`` column and drop rows with no tokens.

    A plain filter would be pushed below the projection and tokenise every text twice.
    """
    return df.withColumn(
        "tokens",
        explode(F.filter(array(tokens), lambda doc_tokens: size(doc_tokens) > 0)),
    )


def union_segments(
    dfs: Mapping[object, DataFrame], column: str = "segment"
) -> DataFrame:
    """Union DataFrames that have the same columns, tagging each row with its DataFrame's key."""
    tagged = (df.withColumn(column, lit(key)) for key, df in dfs.items())
    return reduce(lambda acc, df: acc.unionByName(df), tagged)


def flag_tracked(
    speeches: DataFrame,
    parties: Sequence[str],
    leaders: Sequence[str],
    name_groups: Iterable[Sequence[str]],
) -> DataFrame:
    """Return the ids of speeches by tracked parties, leaders or selected members, with a flag per condition."""
    conditions = {
        "party_contains": matches_any("political_party", "substring", parties),
        "party_equals": matches_any("political_party", "exact", parties),
        "is_leader": matches_any("member_name", "exact", leaders),
        "is_chosen": has_name_parts("member_name", name_groups),
    }
    flags = (
        coalesce(condition, lit(False)).alias(name)
        for name, condition in conditions.items()
    )
    return speeches.filter(any_of(conditions.values())).select("speech_id", *flags)


def corpus_counts(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count all ``records``, ``usable`` records, and distinct ``members`` and ``parties`` with a usable record."""
    is_usable = isnotnull("member_name") & isnotnull("clean_speech")
    speaker_counts = records.groupBy(*scope, "member_name", "political_party").agg(
        count("*").alias("rows"), count_if(is_usable).alias("usable_rows")
    )
    has_usable_rows = col("usable_rows") > 0
    return speaker_counts.groupBy(*scope).agg(
        zeroifnull(F.sum("rows")).alias("records"),
        zeroifnull(F.sum("usable_rows")).alias("usable"),
        count_distinct(when(has_usable_rows, col("member_name"))).alias("members"),
        count_distinct(when(has_usable_rows, col("political_party"))).alias("parties"),
    )


def document_parts(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    order_col: str = "speech_id",
    span: int = 10_000,
) -> DataFrame:
    """Concatenate each group's texts with spaces, in parts covering ``span`` values of the unique ``order_col``.

    Each part has at most ``span`` texts, which spreads skewed groups across tasks. Returns the
    keys, ``part``, the number of ``speeches`` and the ``document``.
    """
    bucketed = df.withColumn("part", col(order_col) - pmod(order_col, lit(span)))
    return concat_documents(bucketed, [*keys, "part"], text_col, order_col)


def concat_documents(
    df: DataFrame, keys: Sequence[str], text_col: str, order_col: str = "speech_id"
) -> DataFrame:
    """Concatenate each group's texts with spaces into a ``document`` and count its ``speeches``, in one shuffle.

    Spark cannot hold a value over 2 GB. If a group's text may exceed that, use :func:`document_parts`, or
    stream it to a file with :func:`rostrum.sources.text_files.write_text_files`.
    """
    document = array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], " "
    )
    return df.groupBy(*keys).agg(
        count("*").alias("speeches"), document.alias("document")
    )


def _with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.withColumn(name, value).filter(isnotnull(name))
