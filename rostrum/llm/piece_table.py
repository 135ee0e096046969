"""Piece tables (Crowley, "Data structures for text sequences", 1998) as column expressions.

A text is an array of descriptors, each a byte range in one of two immutable buffers: the row's
own text, and a constant buffer of sentinels. Edits rearrange the descriptors without copying text.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    concat,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

from rostrum.functions.columns import bind_once
from rostrum.llm.batches import get_string_buffers

TEXT, SENTINELS = 0, 1

_PIECE_TABLE_TYPE = "array<struct<buffer: int, start: int, length: int>>"


def piece(buffer: int | Column, start: int | Column, length: int | Column) -> Column:
    """Build a descriptor for ``length`` bytes of a buffer, beginning at offset ``start``."""
    fields = {"buffer": buffer, "start": start, "length": length}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def initial_piece_table(text: Column) -> Column:
    """Build the piece table for an unedited text."""
    return array(piece(TEXT, 0, octet_length(text)))


def split(pieces: Column, offset: Column) -> Column:
    """Split the first descriptor that reaches byte ``offset`` of the rendered text. Either half may be empty."""

    def append_piece(acc: Column, next_piece: Column) -> Column:
        buffer, start, length = (
            next_piece[name] for name in ("buffer", "start", "length")
        )
        remaining = acc["ahead"]
        halves = array(
            piece(buffer, start, remaining),
            piece(buffer, start + remaining, length - remaining),
        )
        processed = concat(
            acc["passed"],
            when(remaining <= length, halves).otherwise(array(next_piece)),
        )
        return struct(
            processed.alias("passed"),
            when(remaining > length, remaining - length).alias("ahead"),
        )

    initial_state = struct(
        array().cast(_PIECE_TABLE_TYPE).alias("passed"),
        offset.cast("int").alias("ahead"),
    )
    return aggregate(pieces, initial_state, append_piece, lambda acc: acc["passed"])


def permute(pieces: Column, order: Sequence[int]) -> Column:
    """Return the descriptors at the given indices, in that order."""
    return bind_once(pieces, lambda table: array(*(table[index] for index in order)))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of a permutation."""
    return sorted(range(len(order)), key=order.__getitem__)


def render(pieces: Column, text: Column, sentinels: bytes = b"") -> Column:
    """Render a piece table as a string."""

    def read_piece(descriptor: Column) -> Column:
        buffer = when(descriptor["buffer"] == TEXT, text.cast("binary")).otherwise(
            lit(sentinels)
        )
        return substring(buffer, descriptor["start"] + 1, descriptor["length"]).cast(
            "string"
        )

    return array_join(transform(pieces, read_piece), "").alias("text")


def sha256(pieces: Column, text: Column, sentinels: bytes = b"") -> Column:
    """Return the hex digest of the :func:`render` output. Byte ranges are hashed incrementally, not concatenated."""

    @arrow_udf("string")
    def hash_pieces(tables: pa.Array, texts: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(texts)
        hashers = [hashlib.sha256() for _ in range(len(texts))]
        columns = [tables.value_parent_indices(), *tables.flatten().flatten()]
        for row, buffer, start, length in np.column_stack(columns).tolist():
            source = (
                data[offsets[row] : offsets[row + 1]] if buffer == TEXT else sentinels
            )
            hashers[row].update(source[start : start + length])
        return pa.array([hasher.hexdigest() for hasher in hashers], pa.string())

    return hash_pieces(pieces, text).alias("sha256")
