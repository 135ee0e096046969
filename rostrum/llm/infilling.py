"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), implemented with piece tables.

A document is split into prefix, middle and suffix, a sentinel is prepended to each, and the middle is moved to
the end. A model trained left to right on the result learns infilling. All random choices derive from a hash of
the seed and the document id, so they are deterministic across runs and task retries.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from rostrum.functions.columns import any_of
from rostrum.llm.batches import chunk_slices, get_string_buffers
from rostrum.llm.documents import text_or_empty, unique_column_name, with_struct_fields
from rostrum.llm.piece_table import (
    SENTINELS,
    invert_permutation,
    permute,
    piece,
    render,
    split,
    initial_piece_table,
)

PLAIN = "plain"

# In reading order, a split document has six pieces: prefix, middle and suffix, each preceded by its sentinel.
# Each FIM form is a permutation of these pieces.
FIM_PERMUTATIONS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}

# Splits fall only on unit boundaries. A "word" is a run of ASCII letters or any other single character.
# A line includes its trailing newline.
UNITS = ("word", "line", "character")

_SPLIT_FIELDS = (
    "n_units",
    "prefix_chars",
    "middle_chars",
    "middle_start",
    "middle_end",
)


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the fill-in-the-middle transformation.

    ``percent`` of the documents are split, and ``spm_percent`` of those use suffix-prefix-middle order. The
    ``sentinels`` mark the prefix, middle and suffix. No sentinel may contain another or end with a proper prefix
    of any sentinel, or the output could be ambiguous. ``unit`` is one of ``UNITS``: lines suit code completion,
    and characters teach a model to continue from the middle of a word.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    unit: str = "word"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
        for (i, left), (j, right) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(
                left.endswith(right[:size])
                for size in range(1, min(len(left), len(right)))
            )
            if overlaps or (i != j and right in left):
                raise ValueError(
                    f"the sentinels {left!r} and {right!r} cannot always be told apart"
                )

    @property
    def buffer(self) -> bytes:
        """The concatenated sentinel bytes that the piece tables reference."""
        return "".join(self.sentinels).encode()


def fill_in_middle(
    docs: DataFrame, settings: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add the transformed ``output``, its ``pieces`` over ``text`` and its ``form``, without a shuffle.

    Each text has ``n_units`` units (by default, runs of ASCII letters or other single characters) and is split at
    two unit boundaries. ``prefix_chars`` and ``middle_chars`` count code points; equal split points give an empty
    middle. The form is ``psm``, ``spm`` or ``plain``. Plain texts are unchanged and have null character counts.
    Texts that are null (treated as empty), empty or contain a sentinel are always plain.

    Long texts are not truncated. Rows with the same id get the same random draws, and a null id is hashed as an
    empty string. Other columns are preserved unless a result column has the same name. Empty input gives empty
    output.
    """
    digest = sha2(
        concat_ws("", lit(f"{settings.seed}:"), col("doc_id").cast("string")), 256
    )
    draws = [
        conv(substring(digest, start, 8), 16, 10).cast("bigint")
        for start in (1, 9, 17, 25)
    ]
    text = text_or_empty()
    temp_col = unique_column_name(docs, "_cuts")
    is_plain = (
        (text == "")
        | any_of(map(text.contains, settings.sentinels))
        | (draws[2] % 100 >= settings.percent)
    )
    form = (
        when(is_plain, PLAIN)
        .when(draws[3] % 100 < settings.spm_percent, "spm")
        .otherwise("psm")
    )

    splits = col(temp_col)
    is_split = col("form") != PLAIN
    parts = split(
        split(initial_piece_table(text), splits["middle_end"]), splits["middle_start"]
    )
    reading_order = permute(
        concat(_sentinel_pieces(settings), parts), (0, 3, 1, 4, 2, 5)
    )
    result_struct = struct(
        splits["n_units"].alias("n_units"),
        *(
            when(is_split, splits[name]).alias(name)
            for name in ("prefix_chars", "middle_chars")
        ),
        _select_by_form(
            lambda order: permute(reading_order, order), initial_piece_table(text)
        ).alias("pieces"),
    )
    with_splits = docs.withColumns(
        {temp_col: _split_points(text, settings.unit, *draws[:2]), "form": form}
    )
    with_pieces = with_struct_fields(with_splits, result_struct)
    return with_pieces.drop(temp_col).withColumn(
        "output", render(col("pieces"), text, settings.buffer)
    )


def restore_texts(
    transformed: DataFrame, settings: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Restore the original ``text`` using only the ``output`` and ``form`` columns from :func:`fill_in_middle`."""
    return transformed.withColumn(
        "text", render(build_restore_piece_table(settings), col("output"))
    )


def build_restore_piece_table(settings: InfillingConfig = InfillingConfig()) -> Column:
    """Build a piece table over ``output`` that restores the original text.

    Splits at the sentinels, inverts the permutation and drops the sentinel pieces.
    """
    output = col("output")

    def restore_pieces(order: Sequence[int]) -> Column:
        pieces = initial_piece_table(output)
        for piece_index in reversed(order[::2]):
            sentinel = settings.sentinels[piece_index // 2]
            start = octet_length(substring_index(output, sentinel, 1))
            pieces = split(pieces, start + len(sentinel.encode()))
            if piece_index != order[0]:
                pieces = split(pieces, start)
        return permute(pieces, invert_permutation(order)[1::2])

    return _select_by_form(restore_pieces, initial_piece_table(output))


def _select_by_form(
    build_pieces: Callable[[Sequence[int]], Column], default: Column
) -> Column:
    return coalesce(
        *(
            when(col("form") == form, build_pieces(order))
            for form, order in FIM_PERMUTATIONS.items()
        ),
        default,
    )


def _sentinel_pieces(settings: InfillingConfig) -> Column:
    lengths = [len(sentinel.encode()) for sentinel in settings.sentinels]
    ranges = zip(accumulate(lengths), lengths, strict=True)
    return array(*(piece(SENTINELS, end - length, length) for end, length in ranges))


def _split_points(text: Column, unit: str, *draws: Column) -> Column:
    """Map two random draws to a ``_SPLIT_FIELDS`` struct: unit count, lengths in code points and byte offsets."""

    @arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_FIELDS))
    def find_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *draw_arrays in batches:
            for chunk in chunk_slices(texts):
                splits = _compute_split_offsets(
                    texts[chunk],
                    unit,
                    np.array([column[chunk].to_numpy() for column in draw_arrays]),
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(column, pa.int64()) for column in splits], _SPLIT_FIELDS
                )

    return find_splits(text.cast("binary"), *draws)


def _compute_split_offsets(
    texts: pa.Array, unit: str, draws: np.ndarray
) -> list[np.ndarray]:
    data, offsets = get_string_buffers(texts)
    is_char_start = data & 0xC0 != 0x80
    is_unit_start = np.append(is_char_start, True)
    if unit == "word":
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_unit_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    elif unit == "line":
        is_unit_start[1:] = data == ord("\n")
    is_unit_start[offsets] = True

    unit_starts = np.flatnonzero(is_unit_start)
    first_unit_indices = np.searchsorted(unit_starts, offsets)
    unit_counts = np.diff(first_unit_indices)
    split_offsets = unit_starts[
        first_unit_indices[:-1] + np.sort(draws % (unit_counts + 1), axis=0)
    ]
    char_offsets = np.searchsorted(
        np.flatnonzero(is_char_start), np.vstack([offsets[:-1], split_offsets])
    )
    return [
        unit_counts,
        *np.diff(char_offsets, axis=0),
        *(split_offsets - offsets[:-1]),
    ]
