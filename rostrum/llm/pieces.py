"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rostrum.llm.batches import get_string_buffers

# The pre-tokenization regex that the public vocabularies were trained with. Tokens never cross a piece boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = "'s|'t|'re|'ve|'m|'ll|'d"
_OTHER, _WHITESPACE, _LETTER, _NUMBER = range(4)

# Characters with the Unicode White_Space property.
_WHITESPACE_CLASS = r"[\x09-\x0D\x85\p{Z}]"


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches as bytes, and each text's offsets into them. Texts must not be null.

    The pattern depends only on the classes of adjacent characters, so the search for split points is vectorized.
    """
    data, text_byte_offsets = get_string_buffers(texts)
    batch_text = data.tobytes().decode()
    chars = np.frombuffer(batch_text.encode("utf-32-le"), np.uint32)
    char_byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    text_char_offsets = np.searchsorted(char_byte_offsets, text_byte_offsets)
    is_boundary = np.zeros(len(chars) + 1, bool)
    is_boundary[text_char_offsets] = True

    # Split at class changes and before the last character of a whitespace run. A space attaches to the next piece.
    classes = _classify_chars(chars)
    ends_whitespace = (
        (classes[:-1] == _WHITESPACE)
        & (classes[1:] != _WHITESPACE)
        & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (chars[:-1] != ord(" "))
    is_boundary[:-2] |= ends_whitespace

    apostrophes = np.flatnonzero(is_boundary[:-1] & (chars == ord("'")))
    text_ends = text_char_offsets[
        np.searchsorted(text_char_offsets, apostrophes, "right")
    ]
    contraction_regex = regex.compile(_CONTRACTION)
    for start, end in zip(apostrophes.tolist(), text_ends.tolist(), strict=True):
        if match := contraction_regex.match(batch_text, start, end):
            is_boundary[start + 1], is_boundary[match.end()] = False, True

    piece_offsets = char_byte_offsets[is_boundary]
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(piece_offsets) - 1,
        [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
    )
    return pieces, np.searchsorted(piece_offsets, text_byte_offsets)


def _classify_chars(chars: np.ndarray) -> np.ndarray:
    """Classify each character as whitespace, letter, number or other.

    Arrow uses the same Unicode version as tiktoken. ``regex`` recognizes newer letters and would split differently.
    """
    class_lookup = np.zeros(chars.max(initial=0) + 1, np.uint8)
    class_lookup[chars] = 1
    code_points = np.flatnonzero(class_lookup)
    distinct_chars = pa.array(map(chr, code_points.tolist()), pa.string())
    masks = {
        _WHITESPACE: pc.match_substring_regex(distinct_chars, _WHITESPACE_CLASS),
        _LETTER: pc.utf8_is_alpha(distinct_chars),
        _NUMBER: pc.utf8_is_numeric(distinct_chars),
    }
    class_lookup[code_points] = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()],
        list(masks),
        _OTHER,
    )
    return class_lookup[chars]
