"""Text cleaning and tokenisation rules shared by all analyses."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rostrum.functions.columns import ColumnOrName, bind_once
from rostrum.functions.matching import MIN_TERM_LENGTH, StopRules

_ALNUM = r"\p{javaLetterOrDigit}"
_PUNCTUATION = r"[\p{Punct}&&[^.]]"
_SHORT_WORD = rf"(?<!_)\p{{L}}{{1,2}}+(?![{_ALNUM}_])"
_NOISE = rf"(?:{_PUNCTUATION}|{_SHORT_WORD})"

# Each match captures a span of text to keep and consumes the noise after it. Matching whole words is
# about twice as fast as testing for a word boundary at every character, and also works for letters
# outside the Basic Multilingual Plane. Possessive quantifiers avoid stack overflows on long texts.
_CONTENT_THEN_NOISE = (
    rf"(?s)((?:{_ALNUM}{{3,}} *|(?!{_NOISE})(?:{_ALNUM}+|.))*+)(?:{_NOISE}\s*)*+"
)


def clean_text(text: ColumnOrName) -> Column:
    """Remove one- and two-letter words and all ASCII punctuation except dots.

    ASCII whitespace after each removed item is also stripped, so adjacent words may be concatenated:
    ``tax, debt is up. 42`` becomes ``taxdebt . 42``. Null input returns null.
    """
    return regexp_replace(text, _CONTENT_THEN_NOISE, "$1")


def tokenize(
    text: ColumnOrName, mode: Literal["cleaned", "letters"] = "cleaned"
) -> Column:
    """Split text into lowercase tokens, preserving order. Null input returns an empty array.

    ``cleaned`` splits the output of :func:`clean_text` on ASCII whitespace. ``letters`` extracts
    sequences of three or more letters from the raw text.
    """
    if mode == "cleaned":
        return array_remove(split(_lower_or_empty(clean_text(text)), r"\s"), "")
    if mode == "letters":
        return regexp_extract_all(_lower_or_empty(text), lit(r"\p{L}{3,}"), 0)
    raise ValueError(f"unknown token mode {mode!r}; expected 'cleaned' or 'letters'")


def normalize_tokens(
    tokens: ColumnOrName, rules: StopRules, min_len: int = MIN_TERM_LENGTH
) -> Column:
    """Remove dots from tokens, then filter out short tokens and stop words."""
    stripped_tokens = transform(tokens, lambda token: replace(token, lit(".")))
    return F.filter(stripped_tokens, lambda token: rules.keeps(token, min_len))


def count_terms(tokens: ColumnOrName) -> Column:
    """Return term frequencies as ``array<struct<term, tf>>``, sorted by term.

    Run-length encoding the sorted array computes the counts within each row and avoids a shuffle.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        end_markers = transform(
            sorted_tokens,
            lambda term, i: when(~term.eqNullSafe(get(sorted_tokens, i + 1)), i),
        )
        return bind_once(
            array_compact(end_markers),
            lambda run_ends: transform(
                run_ends,
                lambda end, run_index: struct(
                    get(sorted_tokens, end).alias("term"),
                    (end - coalesce(get(run_ends, run_index - 1), lit(-1)))
                    .cast("bigint")
                    .alias("tf"),
                ),
            ),
        )

    return bind_once(sort_array(tokens), run_length_encode)


def _lower_or_empty(text: ColumnOrName) -> Column:
    return lower(coalesce(text, lit("")))
