"""Nearest-neighbour search for documents: approximate using a few candidates each, or exact using blockwise comparison.

Only candidate selection is approximate. Every returned score is an exact cosine similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    greatest,
    inline_outer,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rostrum.functions.vectors import norm, round_score
from rostrum.operators.cosine import TermVectors, top_k_per_row, cosine_similarity
from rostrum.operators.postings import (
    PartitionedIndex,
    SearchStrategy,
    search_blocks,
    make_champion_list_search,
    exhaustively,
    packed,
)
from rostrum.operators.ranking import top_n
from rostrum.operators.weights import DOC_MARKER, drop_markers
from rostrum.sources.scratch import IterationCheckpoint, scratch_block, stage

# Approximate number of postings a query scans for each fully scored candidate.
_CANDIDATES_PER_FINALIST = 32

# The audit sample is every id divisible by _AUDIT_EVERY, plus _AUDIT_EXTRA random documents in case those are too few.
_AUDIT_EVERY, _AUDIT_EXTRA = 50, 200

# Fraction of the error budget allotted to documents that a wider search skips.
_SETTLED_SHARE = 1 / 4

# Number of similarity buckets used to aggregate the audit results.
_LEVELS = 200


@dataclass(frozen=True)
class SearchWidth:
    """Per-block search limits: the minimum champion list depth per term and the number of fully scored candidates."""

    champions: int = 1
    finalists: int = 6

    def doubled(self) -> "SearchWidth":
        """Return a copy with both limits doubled."""
        return SearchWidth(2 * self.champions, 2 * self.finalists)


def find_approx_nearest_documents(
    weights: DataFrame,
    doc_col: str,
    author_col: str,
    min_terms: int = 20,
    quality: float = 0.93,
    width: SearchWidth | None = None,
) -> DataFrame:
    """Find an approximate nearest neighbour by another author for each document with at least ``min_terms`` terms.

    Returns the integer id, ``related_id`` and their ``similarity``. Within each block, every term has a champion list
    of the documents where its weight is highest. A query scans the lists of all its terms, going deeper for
    higher-weighted ones. An audit sample that includes every fiftieth document is also searched exhaustively, and the
    search widens until it reaches ``quality`` times the sample's exact total similarity. Each wider search keeps earlier
    matches and skips documents whose match is so close that the audit shows little to gain. At maximum width the
    search is exhaustive.
    """
    spark = weights.sparkSession
    width = width or SearchWidth()
    vectors = stage(
        _normalize_documents(weights, doc_col, author_col, min_terms), "unit-vectors"
    )
    sampled_ids = [
        row.id
        for row in vectors.select("id").orderBy(xxhash64("id")).take(_AUDIT_EXTRA)
    ]
    is_audited = (col("id") % _AUDIT_EVERY == 0) | col("id").isin(sampled_ids)

    with packed(vectors) as blocks:
        exact_matches = _search_neighbours(
            vectors.filter(is_audited), blocks, exhaustively
        )
        ground_truth = exact_matches.filter(is_audited).select(
            "id", col("similarity").alias("best")
        )
        exact_total = ground_truth.agg(zeroifnull(F.sum("best"))).first()[0]
        # The exact and approximate searches round differently, so always allow a small error.
        error_budget = max(1 - quality, 1e-6) * exact_total

        queries, best_matches, checkpoint = (
            vectors,
            None,
            IterationCheckpoint(spark, "related"),
        )
        while True:
            with scratch_block(spark):
                new_matches = _finalists(queries, blocks, width)
                candidates = (
                    new_matches
                    if best_matches is None
                    else new_matches.union(best_matches)
                )
                approx_total = F.sum(when(is_audited, col("similarity")))
                best_matches, metrics = checkpoint.advance(
                    _select_best_matches(candidates), found=approx_total
                )
            if exact_total - metrics["found"] <= error_budget:
                return best_matches.withColumnRenamed("id", doc_col)
            accepted = best_matches.filter(
                col("similarity")
                >= _calibrate_similarity_threshold(
                    best_matches, ground_truth, _SETTLED_SHARE * error_budget
                )
            )
            queries, width = vectors.join(accepted, "id", "left_anti"), width.doubled()


def find_exact_nearest_documents(
    weights: DataFrame, doc_col: str, author_col: str, min_terms: int = 20
) -> DataFrame:
    """Exact version of :func:`find_approx_nearest_documents`. Takes quadratic time but never materialises all pairs."""
    vectors = _to_term_vectors(
        _normalize_documents(weights, doc_col, author_col, min_terms)
    )
    return _find_exact_neighbours(vectors, None).withColumnRenamed("id", doc_col)


def _normalize_documents(
    weights: DataFrame, doc_col: str, author_col: str, min_terms: int
) -> DataFrame:
    """Return each document's shared ``terms`` as 64-bit hashes, with L2-normalised weights (``units``), highest first."""
    entry = struct(
        "weight", xxhash64("term").alias("term"), (col("doc_freq") > 1).alias("shared")
    )
    documents = (
        drop_markers(weights)
        .groupBy(col(doc_col).alias("id"), xxhash64(author_col).alias("author"))
        .agg(sort_array(collect_list(entry), asc=False).alias("entries"))
        .filter(size("entries") >= min_terms)
    )
    shared_entries = F.filter("entries", lambda x: x.shared & (x.weight > 0)).alias(
        "entries"
    )
    with_norms = documents.select(
        "id", "author", norm("entries.weight").alias("norm"), shared_entries
    )
    unit_weights = transform(
        "entries.weight", lambda weight: weight / col("norm")
    ).alias("units")
    return with_norms.select(
        "id", "author", col("entries.term").alias("terms"), unit_weights
    )


def _finalists(
    seekers: DataFrame, blocks: PartitionedIndex, width: SearchWidth
) -> DataFrame:
    """Search the champion lists for each query's best candidate, and each candidate's best match among the queries."""
    strategy = make_champion_list_search(
        width.champions, _CANDIDATES_PER_FINALIST * width.finalists, width.finalists
    )
    return _search_neighbours(seekers, blocks, strategy)


def _search_neighbours(
    seekers: DataFrame, blocks: PartitionedIndex, strategy: SearchStrategy
) -> DataFrame:
    """Search all index blocks and stage the best match found for each document."""
    parallelism = seekers.sparkSession.sparkContext.defaultParallelism
    id_type = seekers.schema["id"].dataType
    with packed(seekers, math.ceil(2 * parallelism / blocks.count)) as query_blocks:
        best_matches = _select_best_matches(
            search_blocks(query_blocks, blocks, strategy)
        )
        return stage(
            best_matches.withColumns(
                {name: col(name).cast(id_type) for name in ("id", "related_id")}
            ),
            "partners",
        )


def _select_best_matches(partners: DataFrame) -> DataFrame:
    return top_n(partners, ["similarity", "related_id"], 1, ["id"]).drop("rank")


def _calibrate_similarity_threshold(
    matches: DataFrame, ground_truth: DataFrame, error_budget: float
) -> float:
    """Return the lowest similarity such that the total audit error at or above it is within ``error_budget``."""
    similarity = zeroifnull("similarity")
    bucket_errors = (
        ground_truth.join(matches, "id", "left")
        .groupBy(floor(similarity * _LEVELS))
        .agg(F.sum(col("best") - similarity))
    )
    for bucket, error in sorted(bucket_errors.collect(), reverse=True):
        error_budget -= error
        if error_budget < 0:
            return (bucket + 1) / _LEVELS
    return 1.0


def _to_term_vectors(vectors: DataFrame) -> TermVectors:
    """Build term vectors keyed by ``<author> <id>``, collapsing unshared terms into one entry named after that key."""
    doc_key = concat_ws(" ", "author", "id")
    unshared_norm = sqrt(greatest(1 - norm("units") ** 2, lit(0.0)))
    terms = concat(col("terms").cast("array<string>"), array(doc_key, lit(DOC_MARKER)))
    entries = arrays_zip(terms, concat("units", array(unshared_norm, lit(0.0))))
    return TermVectors.of(
        vectors.select(
            doc_key.alias("name"), inline_outer(entries).alias("term", "weight")
        ),
        "name",
    )


def _find_exact_neighbours(
    seekers: TermVectors, candidates: TermVectors | None
) -> DataFrame:
    """Find each query's most similar document by another author in ``candidates``, or in ``seekers`` if ``None``."""

    def have_different_authors(row_keys: pa.Array, column_keys: pa.Array) -> np.ndarray:
        authors = (
            pc.list_element(pc.split_pattern(keys, " "), 0).cast(pa.int64())
            for keys in (row_keys, column_keys)
        )
        return np.not_equal.outer(*(hashes.to_numpy() for hashes in authors))

    matches = cosine_similarity(
        seekers, candidates, top_k_per_row(1), have_different_authors
    )
    ids = (
        substring_index(name, " ", -1).cast("bigint") for name in ("entity", "partner")
    )
    scored = matches.select(*ids, "similarity").toDF("id", "related_id", "similarity")
    return top_n(scored, [round_score("similarity"), "related_id"], 1, ["id"]).drop(
        "rank"
    )
