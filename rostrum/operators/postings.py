"""Similarity search over unit vectors packed into size-bounded blocks, each with an inverted index.

Each task compares one block of queries with one block of documents. Candidates are generated, aggregated and scored
within the task, so it emits only one row per document of either block, and no block is shuffled more than once.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, size, xxhash64, zeroifnull

from rostrum.operators.matrices import owners, flatten_list_array

BLOCK_ENTRIES = 2_000_000

# Minimum entries per block when splitting queries across cores for parallelism.
_LEAST_ENTRIES = 10_000
_SEEKERS_AT_ONCE = 64

# Query index, document index and partial score are bit-packed into one integer, as sort is much faster than argsort.
_SEAT_BITS, _GAIN_BITS = 24, 32

# Exhaustive search uses a dense matrix for up to this many terms, each in more than this share of a block's documents.
_DENSE_TERMS, _DENSE_SHARE = 192, 1 / 24


class IndexBlock(NamedTuple):
    """A block of documents, addressed by position, and their sorted term codes (``terms``).

    Forward index: ``rows`` holds each document's offsets into ``places`` (ascending indices into ``terms``) and
    ``units`` (normalized weights). Inverted index: ``lists`` holds each term's offsets into ``holders`` (document
    indices) and ``weights``. Posting lists are sorted by descending weight, then by descending id.
    """

    ids: np.ndarray
    authors: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    units: np.ndarray
    lists: np.ndarray
    holders: np.ndarray
    weights: np.ndarray


_TYPES = (
    "int64",
    "int64",
    "int64",
    "int64",
    "int32",
    "float64",
    "int64",
    "int32",
    "float32",
)


class PartitionedIndex(NamedTuple):
    """A cached table with a packed block in each of its ``count`` partitions."""

    table: DataFrame
    count: int


class QueryBatch(NamedTuple):
    """A batch of queries: their ``authors``, and each entry's query index, block term index and normalized weight."""

    authors: np.ndarray
    seeker: np.ndarray
    term: np.ndarray
    unit: np.ndarray


# Given a block, builds a function that returns the query and document indices of the candidate pairs to score.
SearchStrategy = Callable[
    [IndexBlock], Callable[[QueryBatch], tuple[np.ndarray, np.ndarray]]
]


@contextmanager
def packed(vectors: DataFrame, spread_over: int = 1) -> Iterator[PartitionedIndex]:
    """Pack rows of ``id``, ``author``, ``terms`` and ``units`` into index blocks cached on the executors' disks."""
    vectors = vectors.filter(size("terms") > 0)
    num_entries = vectors.agg(zeroifnull(F.sum(size("terms")))).first()[0]
    num_blocks = max(
        1,
        math.ceil(num_entries / BLOCK_ENTRIES),
        min(spread_over, num_entries // _LEAST_ENTRIES),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            arrays = zip(
                _block(pa.Table.from_batches(buffered).sort_by("id")),
                _TYPES,
                strict=True,
            )
            yield pa.record_batch(
                [[array.astype(dtype).tobytes()] for array, dtype in arrays],
                list(IndexBlock._fields),
            )

    partitioned = vectors.repartitionById(
        num_blocks, pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    table = partitioned.mapInArrow(
        pack_partition, ", ".join(f"`{name}` binary" for name in IndexBlock._fields)
    )
    try:
        table.persist(StorageLevel.DISK_ONLY).count()
        yield PartitionedIndex(table, num_blocks)
    finally:
        table.unpersist()


def search_blocks(
    queries: PartitionedIndex, corpus: PartitionedIndex, strategy: SearchStrategy
) -> DataFrame:
    """Return each query's ``id``, the best ``related_id`` found in each corpus block, and their ``similarity``.

    Each scored document also gets a row with its best-matching query.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                arrays = [
                    np.frombuffer(cell.as_buffer(), dtype)
                    for cell, dtype in zip(row, 2 * _TYPES, strict=True)
                ]
                yield _find_best_matches(
                    IndexBlock(*arrays[: len(_TYPES)]),
                    IndexBlock(*arrays[len(_TYPES) :]),
                    strategy,
                )

    corpus_blocks = corpus.table.toDF(
        *(f"other_{name}" for name in IndexBlock._fields)
    ).hint("shuffle_replicate_nl")
    return queries.table.crossJoin(corpus_blocks).mapInArrow(
        search_partition, "id bigint, related_id bigint, similarity double"
    )


def make_champion_list_search(
    least: int, num_candidates: int, top_k: int
) -> SearchStrategy:
    """Build a strategy that scans each query term's top postings and keeps the ``top_k`` documents by partial score.

    ``num_candidates`` is split across the terms by squared normalized weight, with a minimum of ``least`` per term.
    """

    def make_candidate_finder(
        block: IndexBlock,
    ) -> Callable[[QueryBatch], tuple[np.ndarray, np.ndarray]]:
        # Skip leading postings by the query's own author, so that their duplicates cannot crowd out other authors.
        authors = block.authors[block.holders]
        list_starts = block.lists[:-1]
        run_ends = np.append(
            np.flatnonzero(authors[1:] != authors[:-1]) + 1, len(authors)
        )
        first_run_ends = np.minimum(
            run_ends[np.searchsorted(run_ends, list_starts, "right")], block.lists[1:]
        )
        first_authors = authors[list_starts]

        def find_candidates(batch: QueryBatch) -> tuple[np.ndarray, np.ndarray]:
            term = batch.term
            starts = np.where(
                first_authors[term] == batch.authors[batch.seeker],
                first_run_ends[term],
                list_starts[term],
            )
            budgets = np.maximum(num_candidates * batch.unit**2, least)
            scan_lengths = np.minimum(budgets, block.lists[term + 1] - starts).astype(
                np.int64
            )
            posting_idx = _expand_ranges(starts, scan_lengths)
            pair_keys = (
                np.repeat(batch.seeker << _SEAT_BITS, scan_lengths)
                | block.holders[posting_idx]
            )
            scores = (
                np.repeat(batch.unit * 2 ** (_GAIN_BITS - 1), scan_lengths)
                * block.weights[posting_idx]
            )
            pair_keys, scores = _sort_pairs(
                pair_keys, scores.astype(np.int64), _GAIN_BITS
            )
            group_ends = np.flatnonzero(np.diff(pair_keys, append=-1) != 0)
            query_idx, doc_idx = _unpack_pairs(pair_keys[group_ends], _SEAT_BITS)
            scores = np.diff(np.cumsum(scores)[group_ends], prepend=0)
            authors_differ = batch.authors[query_idx] != block.authors[doc_idx]
            _, doc_idx = _sort_pairs(
                (query_idx << _GAIN_BITS | scores)[authors_differ],
                doc_idx[authors_differ],
                _SEAT_BITS,
            )
            match_counts = np.bincount(query_idx[authors_differ])
            top_counts = np.minimum(match_counts, top_k)
            return (
                owners(top_counts),
                doc_idx[
                    _expand_ranges(np.cumsum(match_counts) - top_counts, top_counts)
                ],
            )

        return find_candidates

    return make_candidate_finder


def exhaustively(
    block: IndexBlock,
) -> Callable[[QueryBatch], tuple[np.ndarray, np.ndarray]]:
    """Build a brute-force search for each query's most similar document in the block by a different author."""
    doc_freqs = np.diff(block.lists)
    dense_terms = np.argsort(doc_freqs, kind="stable")[-_DENSE_TERMS:]
    dense_terms = dense_terms[doc_freqs[dense_terms] > _DENSE_SHARE * len(block.ids)]
    dense_idx = np.full(len(doc_freqs), -1)
    doc_matrix = np.zeros((len(dense_terms), len(block.ids)), np.float32)
    dense_idx[dense_terms], dense_postings = np.arange(
        len(dense_terms)
    ), _expand_ranges(block.lists[dense_terms], doc_freqs[dense_terms])
    doc_matrix[owners(doc_freqs[dense_terms]), block.holders[dense_postings]] = (
        block.weights[dense_postings]
    )
    score_buffer = np.empty((_SEEKERS_AT_ONCE, len(block.ids)), np.float32)

    def find_candidates(batch: QueryBatch) -> tuple[np.ndarray, np.ndarray]:
        is_dense = dense_idx[batch.term] >= 0
        query_matrix = np.zeros((len(batch.authors), len(dense_terms)), np.float32)
        query_matrix[batch.seeker[is_dense], dense_idx[batch.term[is_dense]]] = (
            batch.unit[is_dense]
        )
        cosines = np.matmul(
            query_matrix, doc_matrix, out=score_buffer[: len(query_matrix)]
        )
        scan_lengths = np.where(is_dense, 0, doc_freqs[batch.term])
        posting_idx = _expand_ranges(block.lists[batch.term], scan_lengths)
        flat_idx = (
            np.repeat(batch.seeker * len(block.ids), scan_lengths)
            + block.holders[posting_idx]
        )
        np.add.at(
            cosines.ravel(),
            flat_idx,
            np.repeat(batch.unit.astype(np.float32), scan_lengths)
            * block.weights[posting_idx],
        )
        cosines[np.equal.outer(batch.authors, block.authors)] = 0
        doc_idx = cosines.argmax(axis=1)
        query_idx = np.flatnonzero(cosines[np.arange(len(doc_idx)), doc_idx] > 0)
        return query_idx, doc_idx[query_idx]

    return find_candidates


def _block(documents: pa.Table) -> IndexBlock:
    (codes, lengths), weights = (
        flatten_list_array(documents["terms"]),
        flatten_list_array(documents["units"])[0],
    )
    encoded = pa.array(codes).dictionary_encode()
    doc_idx = owners(lengths)
    terms, term_idx = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    term_idx = term_idx[encoded.indices.to_numpy()]
    by_doc = np.argsort(doc_idx * len(terms) + term_idx)
    desc_weight_key = ((1 - weights) * 2 ** (_GAIN_BITS - 1)).astype(np.int64)
    by_term = (
        len(weights)
        - 1
        - np.argsort((term_idx << _GAIN_BITS | desc_weight_key)[::-1], kind="stable")
    )
    doc_offsets, term_offsets = (
        np.concatenate([[0], np.cumsum(counts)])
        for counts in (lengths, np.bincount(term_idx))
    )
    ids = documents["id"].to_numpy()
    authors = documents["author"].to_numpy()
    return IndexBlock(
        ids,
        authors,
        terms,
        doc_offsets,
        term_idx[by_doc],
        weights[by_doc],
        term_offsets,
        doc_idx[by_term],
        weights[by_term],
    )


def _find_best_matches(
    queries: IndexBlock, corpus: IndexBlock, strategy: SearchStrategy
) -> pa.RecordBatch:
    """Score the strategy's candidates by exact cosine and return the best match for each query and each document."""
    term_map = np.minimum(
        np.searchsorted(corpus.terms, queries.terms), len(corpus.terms) - 1
    )
    term_map = np.where(corpus.terms[term_map] == queries.terms, term_map, -1)
    find_candidates = strategy(corpus)
    score_pairs = _make_scorer(corpus)
    results = []
    for start in range(0, len(queries.ids), _SEEKERS_AT_ONCE):
        offsets = queries.rows[start : start + _SEEKERS_AT_ONCE + 1]
        term_idx = term_map[queries.places[offsets[0] : offsets[-1]]]
        weights = queries.units[offsets[0] : offsets[-1]]
        authors = queries.authors[start : start + _SEEKERS_AT_ONCE]
        is_shared = term_idx >= 0
        batch = QueryBatch(
            authors,
            owners(np.diff(offsets))[is_shared],
            term_idx[is_shared],
            weights[is_shared],
        )
        query_idx, doc_idx = find_candidates(batch)
        results.append(
            (start + query_idx, doc_idx, score_pairs(batch, query_idx, doc_idx))
        )
    query_idx, doc_idx, cosines = (
        np.concatenate(column) for column in zip(*results, strict=True)
    )
    query_ids = queries.ids[query_idx]
    doc_ids = corpus.ids[doc_idx]
    query_best = _argmax_per_document(query_idx, doc_idx, cosines)
    doc_best = _argmax_per_document(doc_idx, query_idx, cosines)
    columns = {
        "id": (query_ids, doc_ids),
        "related_id": (doc_ids, query_ids),
        "similarity": (cosines, cosines),
    }
    return pa.record_batch(
        {
            name: np.append(forward[query_best], reverse[doc_best])
            for name, (forward, reverse) in columns.items()
        }
    )


def _argmax_per_document(
    seats: np.ndarray, partners: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return the position of the highest cosine per document index in ``seats``. Ties go to the greater partner."""
    max_cosines = np.zeros(seats.max(initial=0) + 1)
    np.maximum.at(max_cosines, seats, cosines)
    max_idx = np.flatnonzero(cosines == max_cosines[seats])
    max_idx = max_idx[np.argsort(-partners[max_idx])]
    return max_idx[np.unique(seats[max_idx], return_index=True)[1]]


def _make_scorer(
    block: IndexBlock,
) -> Callable[[QueryBatch, np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that computes the dot product of each query-document pair."""
    # One bitmask per term, marking the queries in the current batch that contain it.
    term_masks = np.zeros(len(block.terms), np.uint64)
    query_bits = 1 << np.arange(_SEEKERS_AT_ONCE, dtype=np.uint64)

    def score_pairs(
        batch: QueryBatch, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        lengths = block.rows[doc_idx + 1] - block.rows[doc_idx]
        entry_idx = _expand_ranges(block.rows[doc_idx], lengths)
        np.add.at(term_masks, batch.term, query_bits[batch.seeker])
        shared_idx = np.flatnonzero(
            (
                term_masks.take(block.places[entry_idx])
                & np.repeat(query_bits[query_idx], lengths)
            )
            != 0
        )
        term_masks[batch.term] = 0
        entry_idx = entry_idx[shared_idx]
        pair_idx = owners(lengths)[shared_idx]
        query_keys = batch.seeker * len(block.terms) + batch.term
        match_idx = np.searchsorted(
            query_keys, query_idx[pair_idx] * len(block.terms) + block.places[entry_idx]
        )
        return np.minimum(
            np.bincount(
                pair_idx, batch.unit[match_idx] * block.units[entry_idx], len(doc_idx)
            ),
            1.0,
        )

    return score_pairs


def _sort_pairs(
    high: np.ndarray, low: np.ndarray, low_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_pairs(np.sort(high << low_bits | low), low_bits)


def _unpack_pairs(
    packed_pairs: np.ndarray, low_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return packed_pairs >> low_bits, packed_pairs & (2**low_bits - 1)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
