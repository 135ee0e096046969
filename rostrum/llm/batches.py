"""NumPy and Arrow helpers for processing a task's texts in size-bounded chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20

Fields = Mapping[str, Sequence | np.ndarray | pa.Array]


def make_text_udf(
    compute: Callable[[pa.Array], Fields], schema: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF mapping texts to structs. ``compute`` receives chunks, with nulls as empty strings."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def to_struct_array(columns: Fields) -> pa.StructArray:
        arrays = [pa.array(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("")
            for row_slice in chunk_slices(texts):
                yield to_struct_array(compute(texts[row_slice]))

    return process_batches


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer and the string offsets. The array must not contain nulls."""
    _, offsets_buffer, data = strings.buffers()
    is_large = pa.types.is_large_binary(strings.type) or pa.types.is_large_string(
        strings.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_list(strings: pa.Array) -> list:
    """Convert Arrow strings to a Python list via NumPy, which is many times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


@dataclass(frozen=True)
class WordBatch:
    """Flattened, dictionary-encoded words for a batch of texts. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a batch by splitting texts on ASCII whitespace. Null texts produce no words."""
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
        dict_encoded = pieces.flatten().dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pieces.value_lengths().to_numpy())
        ]
        return cls(
            dict_encoded.dictionary, dict_encoded.indices.to_numpy()[is_word], offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, widths: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each sliding window of words. ``widths`` may vary per text."""
        counts = np.clip(self.counts - widths + 1, 0, self.counts)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            np.arange(len(text_indices))
            + (self.bounds - lengths_to_offsets(counts))[text_indices],
            text_indices,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = to_python_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal spans of words selected by ``mask``, as word offsets within that text."""
        text_indices = self.owners
        labels = np.concatenate([[-1], np.where(mask, text_indices, -1), [-1]])
        starts = np.flatnonzero(mask & (labels[:-2] != text_indices))
        ends = np.flatnonzero(mask & (labels[2:] != text_indices)) + 1
        text_starts = self.bounds[text_indices[starts]]
        ranges = [
            pa.array(offsets - text_starts, pa.int32()) for offsets in (starts, ends)
        ]
        return to_list_array(
            pa.StructArray.from_arrays(ranges, ["start", "end"]),
            np.searchsorted(starts, self.bounds),
        )


def covered(lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any span ``[i, i + lengths[i])``."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, widths: int | np.ndarray, base: int
) -> np.ndarray:
    """Compute the polynomial hash ``sum(values[start + i] * base ** i)`` of each window, modulo ``2 ** 64``.

    Uses the closed form of the rolling hash: the difference of two prefix sums, multiplied by a power of the
    modular inverse of ``base``, which must be odd. The cost per window is independent of its width.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(base), out=prefix_sums[1:])
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * compute_powers(
        pow(base, -1, 2**64)
    )[starts]


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split non-null texts into consecutive slices that each exceed ``CHUNK_BYTES`` by at most one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // CHUNK_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )
