"""Exact cosine similarity between sparse term vectors, computed as a block matrix product.

A join on the term would produce a row for every pair of speakers who share a word. Instead, the vectors are
hashed into blocks and the vocabulary into slices, which partitions the matrix into submatrices of bounded size.
Each task multiplies two submatrices of one slice into a partial tile and emits it as fixed-length strips, which
Spark sums across slices. Only the selected cells are materialised as pairs. No task holds a whole vector or a
term's full posting list, so neither a prolific speaker nor a frequent term causes skew.

Multiplying a block by itself gives a symmetric tile, of which only the lower triangle is summed. If that is the
only tile, as with a few speakers and any amount of text, each submatrix is multiplied in the task that builds it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rostrum.functions.columns import ColumnOrName
from rostrum.functions.vectors import SCORE_SCALE, vector_sum
from rostrum.operators.matrices import (
    vectors_to_matrix,
    matrix_to_vectors,
    owners,
    build_list_array,
    build_output_schema,
    choose_task_count,
    flatten_list_array,
)
from rostrum.operators.weights import is_marker, pooled_term_frequency, apply_pooled_idf
from rostrum.sources.scratch import stage_with_metrics

BLOCK_VECTORS = 2048

# Target minimum and maximum number of entries per submatrix.
_PIECE_ENTRIES = (50_000, 1_000_000)
_PIECE = "names array<string>, squares array<double>, terms array<string>, lengths binary, seats binary, weights binary"

# Tiles are summed in strips of this many cells, few enough to stay within Spark's codegen limits.
_STRIP_CELLS = 32

# Dense multiplication is cheaper for terms that contribute to more than this fraction of a tile's cells.
_DENSE_SHARE = 1 / 128
_DENSE_TERMS_AT_ONCE = 2048

# Tiles are processed in batches small enough for the temporary arrays to fit in the CPU cache.
_SPARSE_CELLS_AT_ONCE = 2**14
_ROWS_AT_ONCE = 16

# Selects cells from a tile of cosines, where -1 marks an excluded pair. Rows and columns are sorted
# by name in ascending order.
CellSelector = Callable[[np.ndarray], np.ndarray]

# Maps a tile's row and column names to a mask of eligible pairs.
PairFilter = Callable[[pa.Array, pa.Array], np.ndarray]


def every_cell(cosines: np.ndarray) -> np.ndarray:
    """Select all eligible cells, for reports that need the full matrix."""
    return cosines >= 0


def top_k_per_row(k: int, threshold: float = 0.0) -> CellSelector:
    """Return a selector for each row's top ``k`` cells with a cosine above ``threshold``."""
    return lambda cosines: _select_row_top_k(cosines, cosines > threshold, k)


def top_n_overall(n: int) -> CellSelector:
    """Return a selector for cells that could be in the global top ``n`` pairs. A tile may hold each pair twice."""

    def select_cells(cosines: np.ndarray) -> np.ndarray:
        # The top row maxima give a lower bound for the top cells, which prunes most of the others.
        candidates = cosines[cosines >= _kth_largest(cosines.max(axis=1), 2 * n)]
        cutoff = _kth_largest(candidates, 2 * n) - 1 / SCORE_SCALE
        return _select_row_top_k(cosines, cosines >= max(cutoff, 0), n)

    return select_cells


@dataclass(frozen=True)
class TermVectors:
    """Term weights backed by a staged table, with one vector per scope and entity, plus size metrics.

    ``entities`` has one row per vector.
    """

    table: DataFrame
    entities: DataFrame
    entity: str
    scope: Sequence[str]
    count: int
    entries: int
    blocks: int

    @classmethod
    def of(
        cls,
        weights: DataFrame,
        entity: str,
        scope: Sequence[str] = (),
        block_size: int = BLOCK_VECTORS,
    ) -> Self:
        """Stage the weights, which must include their marker rows."""
        table, metrics = stage_with_metrics(
            weights, "vectors", count=count_if(is_marker()), entries=F.count("*")
        )
        entities = table.filter(is_marker()).select(*scope, entity)
        max_vectors = metrics["count"]
        if scope and max_vectors > block_size:
            max_vectors = (
                entities.groupBy(*scope).count().agg(F.max("count")).first()[0]
            )
        return cls(
            table,
            entities,
            entity,
            scope,
            **metrics,
            blocks=max(1, math.ceil(max_vectors / block_size)),
        )

    @classmethod
    def pooled(
        cls,
        df: DataFrame,
        entity: str,
        tokens: ColumnOrName,
        year_col: str | None = None,
    ) -> Self:
        """Compute TF-IDF over each entity's rows, optionally per ``year_col``. Only the counts are staged, once."""
        scope = [year_col] if year_col else []
        counts = cls.of(
            pooled_term_frequency(df, [entity, *scope], tokens), entity, scope
        )
        return replace(
            counts, table=apply_pooled_idf(counts.table, year_col).drop("tf")
        )


def cosine_similarity(
    left: TermVectors,
    right: TermVectors | None,
    selector: CellSelector,
    pair_filter: PairFilter | None = None,
) -> DataFrame:
    """Return ``(scope..., entity, partner, similarity)`` rows for the cells selected from each tile.

    If ``right`` is None, the left vectors are compared with each other, excluding self-pairs, and a pair can
    appear in both directions. A zero vector has cosine 0 with every vector.
    """
    scope = list(left.scope)
    symmetric = right is None
    slices = _slice_count(left, right or left)
    keys = [*scope, "row_block", "column_block"]

    def select_pairs(
        tile: np.ndarray, rows: pa.Array, columns: pa.Array, group: pa.Table
    ) -> pa.Table:
        on_diagonal = group["row_block"][0] == group["column_block"][0]
        results = []
        for cosines, entities, partners in _tile_cosine_views(
            tile, rows, columns, symmetric, on_diagonal
        ):
            cosines = (
                np.where(pair_filter(entities, partners), cosines, -1)
                if pair_filter
                else cosines
            )
            cells = np.nonzero(selector(cosines))
            key_cols = {
                name: pa.repeat(group[name][0], len(cells[0])) for name in scope
            }
            key_cols |= {
                "entity": entities.take(cells[0]),
                "partner": partners.take(cells[1]),
            }
            results.append(pa.table(key_cols | {"similarity": cosines[cells]}))
        return pa.concat_tables(results)

    def multiply_and_select(submatrices: pa.Table) -> pa.Table:
        if not (sides := _split_tile_inputs(submatrices, symmetric)):
            return pa.table({})
        rows, columns = _get_tile_operands(*sides)
        return select_pairs(
            _dot_products_with_norms(rows, columns),
            rows["names"].values,
            columns["names"].values,
            submatrices,
        )

    def assemble_and_select(strips: pa.Table, tile_entities: pa.Table) -> pa.Table:
        if not (sides := _split_tile_inputs(tile_entities, symmetric)):
            return pa.table({})
        rows, columns = (_build_entity_index(side["name"]) for side in sides)
        return select_pairs(
            _assemble_tile(strips, len(rows) + 1, len(columns) + 1),
            rows,
            columns,
            tile_entities,
        )

    load = _nonzero_entries if symmetric and left.blocks == 1 else _build_sparse_blocks
    submatrices = _replicate_to_tiles(
        left, right, lambda vectors: load(vectors, slices)
    )
    schema = build_output_schema(
        submatrices, scope, "entity string, partner string, similarity double"
    )
    if slices == 1:
        # A single slice has no partial tiles to sum, so the tile does not need to be shuffled.
        return submatrices.groupBy(keys).applyInArrow(multiply_and_select, schema)
    strips = _compute_partial_strips(submatrices, keys, symmetric).groupBy(
        *keys, "strip"
    )
    tiles = strips.agg(vector_sum("cells", _STRIP_CELLS).alias("cells")).groupBy(keys)
    return tiles.cogroup(
        _replicate_to_tiles(left, right, _assign_entity_blocks).groupBy(keys)
    ).applyInArrow(assemble_and_select, schema)


def _slice_count(left: TermVectors, right: TermVectors) -> int:
    num_tiles = left.blocks * right.blocks
    block_entries = max(side.entries / side.blocks for side in (left, right))
    return math.ceil(
        choose_task_count(
            left.table.sparkSession, num_tiles * block_entries, *_PIECE_ENTRIES
        )
        / num_tiles
    )


def _compute_partial_strips(
    submatrices: DataFrame, keys: Sequence[str], symmetric: bool
) -> DataFrame:
    """Compute each slice's partial tiles as rows of a ``strip`` index and its ``cells``, omitting all-zero strips."""

    def multiply(group: pa.Table) -> pa.Table:
        if not (sides := _split_tile_inputs(group, symmetric)):
            return pa.table({})
        rows, columns = _get_tile_operands(*sides)
        tile = _dot_products_with_norms(rows, columns)
        cells = (np.tril(tile) if rows is columns else tile).ravel()
        strips = np.pad(cells, (0, -len(cells) % _STRIP_CELLS)).reshape(
            -1, _STRIP_CELLS
        )
        nonzero_indices = np.flatnonzero(strips.any(axis=1))
        key_cols = {key: pa.repeat(group[key][0], len(nonzero_indices)) for key in keys}
        return pa.table(
            key_cols
            | {
                "strip": nonzero_indices,
                "cells": matrix_to_vectors(strips[nonzero_indices]),
            }
        )

    schema = build_output_schema(submatrices, keys, "strip bigint, cells array<double>")
    return submatrices.groupBy(*keys, "part").applyInArrow(multiply, schema)


def _assemble_tile(strips: pa.Table, height: int, width: int) -> np.ndarray:
    cells = np.zeros((math.ceil(height * width / _STRIP_CELLS), _STRIP_CELLS))
    if strips.num_rows:
        cells[strips["strip"].to_numpy()] = vectors_to_matrix(strips["cells"])
    return cells.ravel()[: height * width].reshape(height, width)


def _replicate_to_tiles(
    left: TermVectors,
    right: TermVectors | None,
    load: Callable[[TermVectors], DataFrame],
) -> DataFrame:
    """Replicate the rows that ``load`` returns for each ``block`` to every tile that uses them."""
    block, other = col("block"), col("other")

    def replicate(
        vectors: TermVectors, other_side: TermVectors, *tile_cols: Column
    ) -> DataFrame:
        columns = dict(
            zip(("row_block", "column_block", "gives_rows"), tile_cols, strict=True)
        )
        replicated = load(vectors).withColumn(
            "other", explode(_index_range(other_side.blocks))
        )
        return replicated.withColumns(columns).drop("block", "other")

    if right is None:
        return replicate(
            left, left, greatest(block, other), least(block, other), block >= other
        )
    return replicate(left, right, block, other, lit(True)).unionByName(
        replicate(right, left, other, block, lit(False))
    )


def _split_tile_inputs(inputs: pa.Table, symmetric: bool) -> tuple[pa.Table, ...]:
    """Split a tile's inputs into row and column sides. Return an empty tuple if either block is empty."""
    if symmetric and inputs["row_block"][0] == inputs["column_block"][0]:
        return inputs, inputs
    sides = inputs.filter(inputs["gives_rows"]), inputs.filter(
        pc.invert(inputs["gives_rows"])
    )
    return sides if all(side.num_rows for side in sides) else ()


def _get_tile_operands(
    rows: pa.Table, columns: pa.Table
) -> tuple[pa.StructScalar, pa.StructScalar]:
    """Return a tile's two submatrices, compressing raw entries if needed. A self-product uses one object for both."""

    def to_submatrix(side: pa.Table) -> pa.StructScalar:
        return (
            pa.table(_compress_entries(side)) if "term" in side.column_names else side
        ).to_struct_array()[0]

    submatrix = to_submatrix(rows)
    return submatrix, submatrix if columns is rows else to_submatrix(columns)


def _entity_block_columns(vectors: TermVectors) -> list[ColumnOrName]:
    block = pmod(xxhash64(vectors.entity), lit(vectors.blocks)).cast("int")
    return [*vectors.scope, block.alias("block"), col(vectors.entity).alias("name")]


def _assign_entity_blocks(vectors: TermVectors) -> DataFrame:
    return vectors.entities.select(_entity_block_columns(vectors))


def _build_entity_index(names: pa.ChunkedArray) -> pa.Array:
    return pc.unique(names).sort(null_placement="at_start")


def _nonzero_entries(vectors: TermVectors, slices: int) -> DataFrame:
    """Return the nonzero weights and marker rows, each with its ``block`` and slice index (``part``)."""
    # Replicate markers to every slice, so all submatrices of a block index the same vectors in the same order.
    term_slice = array(pmod(xxhash64("term"), lit(slices)).cast("int"))
    part = explode(when(is_marker(), _index_range(slices)).otherwise(term_slice)).alias(
        "part"
    )
    entries = vectors.table.filter((col("weight") > 0) | is_marker())
    return entries.select(*_entity_block_columns(vectors), part, "term", "weight")


def _build_sparse_blocks(vectors: TermVectors, slices: int) -> DataFrame:
    """Pack the entries of each block and slice into one row, which is cheap to replicate across tiles."""
    entries = _nonzero_entries(vectors, slices)
    keys = [*vectors.scope, "block", "part"]

    def compress(group: pa.Table) -> pa.Table:
        return pa.table(
            {key: group[key][:1] for key in keys} | _compress_entries(group)
        )

    return entries.groupBy(*keys).applyInArrow(
        compress, build_output_schema(entries, keys, _PIECE)
    )


def _index_range(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


def _compress_entries(entries: pa.Table) -> dict[str, Sequence]:
    """Convert entries to compressed sparse form, with vector indices (``seats``) and weights grouped by term."""
    names = _build_entity_index(entries["name"])
    vector_indices = pc.index_in(entries["name"], names).to_numpy()
    weights = entries["weight"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    term_order = np.argsort(terms.indices.to_numpy())
    return {
        "names": build_list_array(names, [len(names)]),
        "squares": [np.bincount(vector_indices, weights * weights)],
        "terms": build_list_array(terms.dictionary, [len(terms.dictionary)]),
        "lengths": [np.bincount(terms.indices).astype(np.int32).tobytes()],
        "seats": [vector_indices[term_order].tobytes()],
        "weights": [weights[term_order].tobytes()],
    }


class _PostingLists(NamedTuple):
    """Per-term lists of vector indices (``seats``) and weights, for a subset of a submatrix's terms."""

    seats: pa.ListArray
    weights: pa.ListArray
    width: int

    @classmethod
    def of(cls, submatrix: pa.StructScalar) -> Self:
        lengths, indices = (
            np.frombuffer(submatrix[name].as_buffer(), np.int32)
            for name in ("lengths", "seats")
        )
        weights = np.frombuffer(submatrix["weights"].as_buffer())
        return cls(
            build_list_array(indices, lengths),
            build_list_array(weights, lengths),
            len(submatrix["names"]),
        )

    def take(self, terms: np.ndarray) -> Self:
        return self._replace(
            seats=self.seats.take(terms), weights=self.weights.take(terms)
        )

    def dense(self) -> np.ndarray:
        indices, lengths = flatten_list_array(self.seats)
        matrix = np.zeros((len(lengths), self.width))
        matrix[owners(lengths), indices] = flatten_list_array(self.weights)[0]
        return matrix


def _dot_products_with_norms(
    rows: pa.StructScalar, columns: pa.StructScalar
) -> np.ndarray:
    """Compute the dot products of two submatrices, with their vectors' squared norms in an extra column and row."""
    if rows is columns:
        left = right = _PostingLists.of(rows)
    else:
        match = (
            pc.index_in(rows["terms"].values, columns["terms"].values)
            .fill_null(-1)
            .to_numpy()
        )
        left, right = _PostingLists.of(rows).take(
            np.flatnonzero(match >= 0)
        ), _PostingLists.of(columns).take(match[match >= 0])
    tile = np.zeros((left.width + 1, right.width + 1))
    tile[:-1, -1], tile[-1, :-1] = rows["squares"].values, columns["squares"].values

    cell_counts = flatten_list_array(left.seats)[1] * flatten_list_array(right.seats)[1]
    is_dense = cell_counts > left.width * right.width * _DENSE_SHARE
    for terms in _batch_by_cost(
        np.flatnonzero(is_dense), np.ones_like(cell_counts), _DENSE_TERMS_AT_ONCE
    ):
        dense = left.take(terms).dense()
        tile[:-1, :-1] += dense.T @ (
            dense if right is left else right.take(terms).dense()
        )
    _add_sparse_product(
        tile, *(side.take(np.flatnonzero(~is_dense)) for side in (left, right))
    )
    return tile


def _batch_by_cost(
    items: np.ndarray, cost: np.ndarray, budget: int
) -> list[np.ndarray]:
    """Split the items into consecutive batches that each cost about ``budget``."""
    return (
        np.split(items, np.flatnonzero(np.diff(np.cumsum(cost[items]) // budget)) + 1)
        if len(items)
        else []
    )


def _add_sparse_product(
    tile: np.ndarray, left: _PostingLists, right: _PostingLists
) -> None:
    """Add the products of left and right entries that share a term to ``tile``, row by row (Gustavson, 1978)."""
    (left_indices, left_lengths), (right_indices, right_lengths) = flatten_list_array(
        left.seats
    ), flatten_list_array(right.seats)
    left_weights = flatten_list_array(left.weights)[0]
    right_weights = flatten_list_array(right.weights)[0]
    term_indices = owners(left_lengths)
    match_counts = right_lengths[term_indices]
    end_offsets = np.cumsum(right_lengths)[term_indices]
    for left_pos in _batch_by_cost(
        np.argsort(left_indices), match_counts, _SPARSE_CELLS_AT_ONCE
    ):
        counts = match_counts[left_pos]
        right_pos = np.arange(counts.sum()) + np.repeat(
            end_offsets[left_pos] - np.cumsum(counts), counts
        )
        cells = (
            np.repeat(left_indices[left_pos].astype(np.intp) * tile.shape[1], counts)
            + right_indices[right_pos]
        )
        np.add.at(
            tile.ravel(),
            cells,
            np.repeat(left_weights[left_pos], counts) * right_weights[right_pos],
        )


def _iter_row_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_AT_ONCE) for start in range(0, count, _ROWS_AT_ONCE)
    )


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if 0 < k <= len(values) else -1.0


def _select_row_top_k(cosines: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Select each row's top ``k`` eligible cells by cosine to nine decimals, breaking ties by descending name."""
    rows_to_prune = np.flatnonzero(eligible.sum(axis=1) > k)
    width = cosines.shape[1]
    for rows in (
        rows_to_prune[batch] for batch in _iter_row_slices(len(rows_to_prune))
    ):
        sort_keys = np.rint(cosines[rows] * SCORE_SCALE).astype(
            np.int64
        ) * width + np.arange(width)
        sort_keys[~eligible[rows]] = -1
        eligible[rows] = (
            sort_keys >= np.partition(sort_keys, width - k, axis=1)[:, [width - k]]
        )
    return eligible


def _tile_cosine_views(
    tile: np.ndarray,
    rows: pa.Array,
    columns: pa.Array,
    symmetric: bool,
    on_diagonal: bool,
) -> list[tuple[np.ndarray, pa.Array, pa.Array]]:
    """Normalise a tile in place and return its cosines with their row and column names.

    For an off-diagonal tile of a symmetric product, also return the transpose.
    """
    cosines, last_row = tile[:-1, :-1], tile[-1, :-1]
    squared_norms = last_row if symmetric and on_diagonal else tile[:-1, -1], last_row
    # A zero vector's dot products are all 0, so using 1 as its norm safely avoids division by zero.
    row_squares, column_squares = (
        np.where(squares > 0, squares, 1) for squares in squared_norms
    )
    for batch in _iter_row_slices(len(cosines)):
        np.minimum(
            cosines[batch] / np.sqrt(np.outer(row_squares[batch], column_squares)),
            1.0,
            out=cosines[batch],
        )
    if not symmetric:
        return [(cosines, rows, columns)]
    if not on_diagonal:
        return [(cosines, rows, columns), (cosines.T, columns, rows)]
    for i in range(len(cosines)):
        cosines[:i, i] = cosines[i, :i]
    np.fill_diagonal(cosines, -1)
    return [(cosines, rows, columns)]
