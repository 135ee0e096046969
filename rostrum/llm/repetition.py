"""Quality rules that filter out repetitive documents, using a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rostrum.llm.batches import (
    Fields,
    WordBatch,
    lengths_to_offsets,
    covered,
    sum_segments,
    make_text_udf,
)
from rostrum.llm.documents import SPANS_TYPE, WORD_PATTERN, with_struct_fields
from rostrum.llm.suffix_array import longest_repeat_lengths

SYMBOLS = r"[#*$%&|<>]"

_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat bigint, repeats {SPANS_TYPE}"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy. A value exactly at a threshold passes.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` of them inside a
    repeated n-gram of ``window`` words. The repeat rules apply to all maximal repeats of at least ``min_repeat``
    words: their union may cover at most ``max_covered_fraction`` of the characters in words, and the longest
    may have at most ``max_repeat`` words.
    """

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    min_repeat: int = 5
    max_covered_fraction: float = 0.4
    max_repeat: int = 200


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` flags to each document, without a shuffle.

    The base metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words``. The repeat metrics are ``covered_fraction``,
    ``longest_repeat`` and ``repeats``, the merged spans in word offsets. Occurrences may overlap, and the
    first occurrence also counts.

    A null or empty text gets zero metrics and fails; a very long one is processed in full, in linear memory. Rows
    are evaluated independently, so null ids and duplicate rows have no effect. Other columns pass through unless
    an output column has the same name, and empty input gives empty output.
    """
    return with_struct_fields(docs, _repetition_metrics(rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that :func:`measure_repetition` flags as ``kept``, unchanged."""
    return docs.filter(_repetition_metrics(rules)["kept"])


def _repetition_metrics(rules: RepetitionRules) -> Column:
    return make_text_udf(partial(_compute_batch_metrics, rules=rules), _SCHEMA)(
        col("text")
    )


def _compute_batch_metrics(texts: pa.Array, rules: RepetitionRules) -> Fields:
    words = WordBatch.of(texts)
    text_indices = words.owners
    # Give each text a disjoint range of word ids, so one suffix array covers the batch without cross-text matches.
    repeat_lengths = longest_repeat_lengths(
        text_indices * len(words.vocabulary) + words.ids
    )
    in_window, in_repeat = (
        covered(repeat_lengths * (repeat_lengths >= min_length))
        for min_length in (rules.window, rules.min_repeat)
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, repeat_lengths)

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    word_chars = sum_segments(word_lengths, words.bounds)
    covered_fraction = sum_segments(
        word_lengths * in_repeat, words.bounds
    ) / np.maximum(word_chars, 1)
    n_repeat_words = sum_segments(in_window, words.bounds)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeats": words.spans(in_repeat),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[
        np.unique(
            lines.value_parent_indices().to_numpy() * len(line_ids) + line_ids,
            return_index=True,
        )[1]
    ] = 0
    return sum_segments(
        is_duplicate & has_word, lengths_to_offsets(lines.value_lengths().to_numpy())
    )
