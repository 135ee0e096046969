"""Term tables and TF-IDF.

A term table has one row per document and term. A weighted term table also has
``weight = tf * ln((N + 1) / (doc_freq + 1))``. Both the document (a speech, a member, a party in one year)
and the scope (the group within which N and ``doc_freq`` are computed) are defined by grouping keys, so one
query plan covers all years, parties or clusters.

Every document also contains ``DOC_MARKER``, an empty sentinel term that tokenisation never produces. It keeps
documents without tokens in the table. Its document frequency is the document count, and its weight is always 0.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    inline_outer,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    unwrap_udt,
    when,
    zeroifnull,
)

from rostrum.functions.columns import ColumnOrName, bind_once
from rostrum.functions.text import count_terms
from rostrum.functions.vectors import idf
from rostrum.operators.heaviest import heaviest_counts
from rostrum.operators.lookup import LookupTable
from rostrum.sources.scratch import stage, stage_with_metrics

DOC_MARKER = ""
HASH_BUCKETS = 2**18


def append_marker(tokens: ColumnOrName) -> Column:
    """Append the document marker to a token array."""
    return concat(tokens, array(lit(DOC_MARKER)))


def is_marker() -> Column:
    """Return a predicate that matches the document marker rows of a term table."""
    return col("term") == DOC_MARKER


def drop_markers(terms: DataFrame) -> DataFrame:
    """Filter out the document marker rows."""
    return terms.filter(col("term") != DOC_MARKER)


def term_frequency(
    df: DataFrame, doc_keys: Sequence[str], tokens: ColumnOrName
) -> DataFrame:
    """Build the term table ``(doc_keys..., term, tf)`` without a shuffle, treating each row as a document."""
    return df.select(*doc_keys, inline(count_terms(append_marker(tokens))))


def pooled_term_frequency(
    df: DataFrame, doc_keys: Sequence[str], tokens: ColumnOrName
) -> DataFrame:
    """Build the term table, treating all rows with the same ``doc_keys`` values as one document.

    Aggregates counts by term instead of concatenating texts, which avoids skew from prolific speakers.
    """
    occurrences = df.select(*doc_keys, explode(append_marker(tokens)).alias("term"))
    return occurrences.groupBy(*doc_keys, "term").agg(count("*").alias("tf"))


def normalized_tf(
    df: DataFrame, doc_keys: Sequence[str], tokens: ColumnOrName
) -> DataFrame:
    """Return each row's terms with ``tf`` and ``normalized_tf`` (``tf`` divided by the distinct term count)."""
    term_counts = df.select(*doc_keys, count_terms(tokens).alias("terms")).withColumn(
        "width", size("terms")
    )
    # Use an outer generator; otherwise Spark infers a filter that recomputes the term counts.
    terms = term_counts.select(*doc_keys, "width", inline_outer("terms")).filter(
        isnotnull("term")
    )
    return terms.select(
        *doc_keys, "term", "tf", (col("tf") / col("width")).alias("normalized_tf")
    )


def document_frequency(
    df: DataFrame, tokens: ColumnOrName, scope: Sequence[str] = ()
) -> DataFrame:
    """Count the rows containing each term per scope, as ``doc_freq``. The marker's count is the row total."""
    return pooled_term_frequency(df, scope, array_distinct(tokens)).withColumnRenamed(
        "tf", "doc_freq"
    )


def term_statistics(df: DataFrame, tokens: ColumnOrName) -> DataFrame:
    """Compute ``occurrences`` and ``doc_freq`` for each term. The marker's count is the row total."""
    terms = term_frequency(df, [], tokens)
    return terms.groupBy("term").agg(
        F.sum("tf").alias("occurrences"), count("*").alias("doc_freq")
    )


def document_count(frequencies: DataFrame) -> Column:
    """Return the total document count from a ``doc_freq`` table, as a scalar subquery."""
    return frequencies.filter(is_marker()).agg(zeroifnull(F.sum("doc_freq"))).scalar()


def tfidf(
    df: DataFrame,
    doc_keys: Sequence[str],
    tokens: ColumnOrName,
    scope: Sequence[str] = (),
    heaviest: bool = False,
) -> DataFrame:
    """Build the weighted term table, including ``doc_freq``, treating each row as a document.

    With ``heaviest``, weights are computed the same way, but only each document's highest-weighted term is
    returned, including ties. This is much cheaper than ranking the full table afterwards.
    """
    if heaviest:
        counts = heaviest_counts(
            df.select(*scope, *doc_keys, append_marker(tokens).alias("tokens")), scope
        )
        return counts.withColumn(
            "weight", col("tf") * idf("documents", "doc_freq")
        ).drop("documents")
    return _compute_tfidf_from_bags(
        df.select(*scope, *doc_keys, count_terms(append_marker(tokens)).alias("bag")),
        scope,
    )


def bucket_tfidf(
    df: DataFrame,
    doc_keys: Sequence[str],
    tokens: Column,
    num_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Compute :func:`tfidf` with feature hashing, replacing each term with its MurmurHash3 bucket index."""
    hasher = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=num_buckets)
    hashed = hasher.transform(df.select(*doc_keys, tokens.alias("tokens")))
    bucket_counts = bind_once(
        unwrap_udt("counts"),
        lambda counts: arrays_zip(counts["indices"], counts["values"]),
    )
    marker = array(struct(lit(DOC_MARKER), lit(1)))
    bag_type = "array<struct<term: string, tf: bigint>>"
    return _compute_tfidf_from_bags(
        hashed.select(
            *doc_keys,
            concat(bucket_counts.cast(bag_type), marker.cast(bag_type)).alias("bag")
        ),
        (),
    )


def pooled_tfidf(
    df: DataFrame,
    entity_keys: Sequence[str],
    tokens: ColumnOrName,
    year_col: str | None = None,
) -> DataFrame:
    """Compute TF-IDF with one document per entity, or per entity and year (or era) if ``year_col`` is set."""
    doc_keys = [*entity_keys, year_col] if year_col else list(entity_keys)
    return apply_pooled_idf(
        stage(pooled_term_frequency(df, doc_keys, tokens), "pooled-terms"), year_col
    )


def apply_pooled_idf(
    terms: DataFrame, year_col: str | None = None, pooled_from: str | None = None
) -> DataFrame:
    """Apply IDF weighting to a materialised, pooled term table, taking the document count from its markers.

    Each row counts as one document, or as the number in the ``pooled_from`` column. Counts are pre-aggregated before
    the shuffle, and those of frequent terms are broadcast back, so no task receives all rows of a hot key.
    """
    join_keys = [year_col, "term"] if year_col else ["term"]
    doc_freq = F.sum(pooled_from) if pooled_from else count("*")
    frequencies = LookupTable.of(
        terms.groupBy(*join_keys).agg(doc_freq.alias("doc_freq")), join_keys, "doc_freq"
    )
    terms = frequencies.attach(terms.drop("doc_freq"))
    if year_col:
        # Safe to broadcast: years have four digits, so there are at most 10,000 rows.
        doc_counts = frequencies.table.filter(is_marker()).select(
            year_col, col("doc_freq").alias("documents")
        )
        terms = terms.join(broadcast(doc_counts), year_col)
    else:
        terms = terms.withColumn("documents", document_count(frequencies.table))
    return terms.withColumn("weight", col("tf") * idf("documents", "doc_freq")).drop(
        "documents", "doc_freq"
    )


def peak_counts(
    df: DataFrame, entity_keys: Sequence[str], tokens: ColumnOrName
) -> DataFrame:
    """Compute the maximum per-row ``tf`` and the document frequency ``doc_freq`` for each entity and term."""
    terms = term_frequency(df, entity_keys, tokens)
    return terms.groupBy(*entity_keys, "term").agg(
        F.max("tf").alias("tf"), count("*").alias("doc_freq")
    )


def max_pooled_tfidf(
    df: DataFrame, entity_keys: Sequence[str], tokens: ColumnOrName
) -> DataFrame:
    """Compute :func:`max_pool` of :func:`tfidf`. IDF is constant per term, so counts are pooled before weighting."""
    max_counts = stage(peak_counts(df, entity_keys, tokens), "peak-counts")
    return apply_pooled_idf(max_counts, pooled_from="doc_freq").select(
        *entity_keys, "term", "weight"
    )


def max_pool(weights: DataFrame, entity_keys: Sequence[str]) -> DataFrame:
    """Build each entity's profile from the maximum weight of each term across its documents."""
    return weights.groupBy(*entity_keys, "term").agg(F.max("weight").alias("weight"))


def collect_term_weights(weights: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Collect each document's ``struct<term, weight>`` entries into a ``terms`` array, sorted by term."""
    entry = when(~is_marker(), struct("term", "weight"))
    return weights.groupBy(*doc_keys).agg(
        sort_array(collect_list(entry)).alias("terms")
    )


def count_documents_by_scope(documents: DataFrame, scope: Sequence[str]) -> LookupTable:
    """Return a lookup table with the number of ``documents`` in each scope."""
    return LookupTable.of(
        documents.groupBy(*scope).agg(count("*").alias("documents")), scope, "documents"
    )


def _compute_tfidf_from_bags(bags: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute TF-IDF from the bag-of-words column ``bag``. The input is staged so each text is tokenised once."""
    bags, metrics = stage_with_metrics(bags, "bags", documents=count("*"))
    join_keys = [*scope, "term"]
    doc_terms = bags.select(*scope, explode("bag.term").alias("term"))
    counts = doc_terms.groupBy(*join_keys).agg(count("*").alias("doc_freq"))
    if scope:
        counts = count_documents_by_scope(bags, scope).attach(counts)
    else:
        counts = counts.withColumn(
            "documents", lit(metrics["documents"]).cast("bigint")
        )
    statistics = counts.select(
        *join_keys, "doc_freq", idf("documents", "doc_freq").alias("idf")
    )

    terms = bags.select(*bags.drop("bag").columns, inline_outer("bag"))
    weighted = LookupTable.of(statistics, join_keys, "doc_freq").widened().attach(terms)
    return weighted.select(
        *terms.columns, "doc_freq", (col("tf") * col("idf")).alias("weight")
    )
