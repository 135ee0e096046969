"""Helpers for passing NumPy arrays to and from Arrow tasks."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ArrowFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_HELD_BYTES = 32 * 2**20


def buffer_output(function: ArrowFunction) -> ArrowFunction:
    """Wrap an Arrow function to buffer its output until it has consumed all of the task's input.

    A worker's connection can deadlock when the buffers in both directions are full. Large outputs spill to disk.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(batches)
        if (first_batch := next(results, None)) is None:
            return
        with SpooledTemporaryFile(_HELD_BYTES) as buffer:
            with pa.ipc.new_stream(buffer, first_batch.schema) as writer:
                for batch in chain([first_batch], results):
                    writer.write_batch(batch)
            buffer.seek(0)
            yield from pa.ipc.open_stream(buffer)

    return wrapper


def build_output_schema(
    df: DataFrame, kept: Sequence[str], added_ddl: str
) -> StructType:
    """Build an Arrow function's output schema from the ``kept`` pass-through columns and the DDL of new columns."""
    return StructType(
        [*df.select(*kept).schema.toNullable(), *StructType.fromDDL(added_ddl)]
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    values, lengths = flatten_list_array(vectors)
    return values.reshape(len(lengths), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(),
        list_array.value_lengths().to_numpy().astype(np.int64),
    )


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build a list array from flat values and list lengths. Inverse of :func:`flatten_list_array`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent row index of each value in a flattened list array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def choose_task_count(spark: SparkSession, work: float, least: int, most: int) -> int:
    """Choose a task count: one per core, adjusted so each task gets between ``least`` and ``most`` units of work.

    Every task returns a partial array, so fewer tasks mean fewer partial results to aggregate.
    """
    return max(
        1,
        math.ceil(work / most),
        min(spark.sparkContext.defaultParallelism, math.ceil(work / least)),
    )
