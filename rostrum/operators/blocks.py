"""Group documents into size-bounded blocks, so terms are looked up once per block rather than once per token.

Each block lists the distinct lookup keys of its documents. Spark joins or aggregates those keys like any other table,
and the results are regrouped by block. A key occurs at most once per block, which avoids key skew, and the
shuffle volume per token does not depend on whether the vocabulary is small enough to broadcast.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostrum.operators.corpus import with_row_id
from rostrum.operators.matrices import buffer_output
from rostrum.sources.scratch import stage_large_rows

# A block ends with the document that reaches the token limit. A document's other columns count as _ROW_TOKENS tokens.
_BLOCK_TOKENS, _ROW_TOKENS = 2**21, 16

_ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class StagedBlocks:
    """Staged document blocks and the lookup ``keys`` required by each ``_block``."""

    table: DataFrame
    keys: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        encode: Callable[[pa.Table], Sequence[pa.Table]],
        key_schema: StructType,
    ) -> Self:
        """Stage documents with ``tokens`` in one pass. ``encode`` maps a block to its keys and payload tables."""

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, *parts in map(encode, iter_blocks(batches)):
                yield pa.record_batch(
                    {
                        "keys": [_serialize_table(keys)],
                        "parts": [list(map(_serialize_table, parts))],
                    }
                )

        def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, keys in zip(*batch.columns, strict=True):
                    for key_batch in _deserialize_table(keys).to_batches():
                        yield key_batch.append_column(
                            "_block", pa.repeat(block_id, key_batch.num_rows)
                        )

        packed = documents.mapInArrow(
            buffer_output(pack_blocks), "keys binary, parts array<binary>"
        )
        table = stage_large_rows(with_row_id(packed, "_block"), "blocks")
        schema = StructType([*key_schema]).add("_block", "long")
        return cls(
            table,
            table.select("_block", "keys").mapInArrow(
                buffer_output(explode_keys), schema
            ),
        )

    def meet(
        self,
        lookup_results: DataFrame,
        process_block: Callable[..., pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Call ``process_block`` for each ``_block`` with its lookup results and payload tables."""
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _group_batches_by_block(batches):
                lookup_rows = rows.drop_columns("parts").filter(rows["parts"].is_null())
                result = process_block(
                    lookup_rows, *map(_deserialize_table, rows["parts"].drop_null()[0])
                )
                yield from result.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches(_ROWS_AT_ONCE)

        combined = self.table.select("_block", "parts").unionByName(
            lookup_results, allowMissingColumns=True
        )
        ordered = combined.repartition("_block").sortWithinPartitions("_block")
        return ordered.mapInArrow(buffer_output(process_partition), schema)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's documents in blocks of about ``_BLOCK_TOKENS`` tokens."""
    buffered, capacity = [], _BLOCK_TOKENS
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(
                batch["tokens"].value_lengths().fill_null(0).to_numpy() + _ROW_TOKENS
            )
            count = min(
                int(np.searchsorted(cumulative_tokens, capacity)) + 1, batch.num_rows
            )
            buffered.append(batch[:count])
            batch = batch[count:]
            capacity = capacity - cumulative_tokens[count - 1]
            if capacity <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, capacity = [], _BLOCK_TOKENS
    if buffered:
        yield pa.Table.from_batches(buffered)


def dictionary_encode_tokens(
    documents: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, each token's index into them, and each document's length."""
    chunks = documents["tokens"].chunks
    encoded = (
        pa.chunked_array([chunk.flatten() for chunk in chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    lengths = np.concatenate(
        [chunk.value_lengths().fill_null(0).to_numpy() for chunk in chunks]
    )
    return encoded.dictionary, encoded.indices.to_numpy(), lengths


def _group_batches_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per block. The input must be sorted by ``_block``."""
    runs = (
        (block, batch.slice(start, count))
        for batch in batches
        for block, start, count in zip(
            *np.unique(batch["_block"], return_index=True, return_counts=True),
            strict=True
        )
    )
    for _, block_runs in groupby(runs, lambda run: run[0]):
        yield pa.Table.from_batches([rows for _, rows in block_runs])


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
