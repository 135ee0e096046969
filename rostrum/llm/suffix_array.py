"""Suffix arrays and longest common prefix (LCP) arrays over non-negative integers, built in linear memory."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling. Only ties are re-sorted."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.full(size + 1, -1)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffix_array[tied][key_order]
        suffix_array[tied] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in the suffix array.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes
    starting at that symbol. Only the remaining (irreducible) pairs are compared, in ``O(n log n)`` total steps
    (Kärkkäinen et al., 2009).
    """
    size = len(symbols)
    padded = np.append(symbols, -1)
    starts = np.arange(size)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array)[:-1]

    ends = np.zeros(size, np.int64)
    pending, matched, width = (
        np.flatnonzero(padded[starts - 1] != padded[predecessor - 1]),
        0,
        1,
    )
    while len(pending):
        offsets = np.arange(matched, matched + width)[:, None]
        current, previous = (
            padded.take(pos + offsets, mode="clip")
            for pos in (pending, predecessor[pending])
        )
        is_mismatch = current != previous
        is_done = is_mismatch.any(axis=0)
        ends[pending[is_done]] = (
            pending[is_done] + matched + is_mismatch[:, is_done].argmax(axis=0)
        )
        pending, matched = pending[~is_done], matched + width
        width = min(2 * width, size // max(len(pending), 1))
    return (np.maximum.accumulate(ends) - starts)[suffix_array]


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Suffixes that start with the same repeat form an interval of the suffix array. The depth of the deepest
    interval containing a suffix is the larger of its LCPs with its two neighbours.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    return lengths
