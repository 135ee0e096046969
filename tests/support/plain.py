"""Pure-Python reference implementations of text processing and TF-IDF, used to verify Spark results."""

import math
import re
import string
from collections import Counter
from collections.abc import Hashable, Mapping
from datetime import date
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from rostrum.schemas import TEXT_COLUMNS

Vector = dict[Hashable, float]

_WHITESPACE = " \t\n\v\f\r"


def clean(text: str) -> str:
    """Remove one- and two-letter words and ASCII punctuation except periods, along with any following whitespace."""

    def is_word_char(pos: int) -> bool:
        return 0 <= pos < len(text) and (
            text[pos].isalpha() or text[pos].isdecimal() or text[pos] == "_"
        )

    def get_skip_length(pos: int) -> int:
        if text[pos] in string.punctuation:
            return int(text[pos] != ".")
        match_lengths = (
            size
            for size in (1, 2)
            if text[pos : pos + size].isalpha() and not is_word_char(pos + size)
        )
        return 0 if is_word_char(pos - 1) else next(match_lengths, 0)

    cleaned_chars, pos = [], 0
    while pos < len(text):
        if skip_length := get_skip_length(pos):
            pos += skip_length
            while pos < len(text) and text[pos] in _WHITESPACE:
                pos += 1
        else:
            cleaned_chars.append(text[pos])
            pos += 1
    return "".join(cleaned_chars)


def tokens(text: str | None) -> list[str]:
    """Clean and lowercase the text, then split it on ASCII whitespace."""
    return re.findall(f"[^{_WHITESPACE}]+", clean(text or "").lower())


def matches(term: str, rule: dict) -> bool:
    """Return whether a row of ``stop_rules`` matches the term."""
    predicates = {
        "exact": str.__eq__,
        "prefix": str.startswith,
        "suffix": str.endswith,
        "substring": str.__contains__,
    }
    return rule["match_kind"] in predicates and predicates[rule["match_kind"]](
        term, rule["fragment"]
    )


def read_rows(folder: str, table: str) -> list[dict]:
    """Read the named table as a list of dicts."""
    return read_folder(Path(folder) / f"{table}.parquet")


def read_folder(path: Path) -> list[dict]:
    """Read the Parquet files at a path as a list of dicts."""
    return pq.read_table(path).to_pylist()


@cache
def usable_speeches(folder: str, text: str = "clean_speech") -> list[dict]:
    """Return speeches with a non-null member and clean text, adding ``tokens`` from the column named by ``text``."""
    rows = read_rows(folder, "speeches")
    valid_rows = (
        row
        for row in rows
        if row["member_name"] is not None and row["clean_speech"] is not None
    )
    return [row | {"tokens": tokens(row[text])} for row in valid_rows]


def year_of(speech: dict) -> int | None:
    """Extract the trailing four-digit year from the sitting date, or return None if there is none."""
    year_match = re.search(r"[0-9]{4}\Z", speech["sitting_date"] or "")
    return int(year_match[0]) if year_match else None


def day_of(speech: dict) -> date | None:
    """Parse the sitting date, returning None if it is missing or invalid."""
    date_match = re.fullmatch(
        r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", speech["sitting_date"] or ""
    )
    try:
        return date(*map(int, reversed(date_match.groups()))) if date_match else None
    except ValueError:
        return None


def parse_export_line(line: str) -> list[str | None] | None:
    """Parse an export line into five fields, character by character. Return None for a header or malformed line."""
    fields, chars = [], iter(f"{line},")
    for char in chars:
        field = ""
        if char == '"':
            while (char := next(chars, None)) not in ('"', None):
                escaped = next(chars, "") if char == "\\" else ""
                field += escaped if escaped in ('"', "\\") else char + escaped
            char = next(chars, None)
        else:
            while char not in ',"':
                field, char = field + char, next(chars)
        if char != ",":
            return None
        fields.append(field or None)
    return fields if len(fields) == 5 and line != ",".join(TEXT_COLUMNS) else None


def era_of(speech: dict) -> int | None:
    """Return the start year of the speech's five-year era."""
    year = year_of(speech)
    return None if year is None else 1989 + (year - 1989) // 5 * 5


def tfidf(documents: Mapping[Hashable, list]) -> dict[Hashable, Vector]:
    """Compute the TF-IDF vector of each document."""
    doc_freq = Counter(term for terms in documents.values() for term in set(terms))
    idf = {
        term: math.log((len(documents) + 1) / (doc_count + 1))
        for term, doc_count in doc_freq.items()
    }
    return {
        doc: {term: n * idf[term] for term, n in Counter(terms).items()}
        for doc, terms in documents.items()
    }


def unit(vector: Vector) -> Vector:
    """L2-normalize the vector. An all-zero vector becomes empty."""
    norm = math.hypot(*vector.values())
    return {term: weight / norm for term, weight in vector.items() if weight}


def dot(left: Vector, right: Vector) -> float:
    """Compute the dot product of two sparse vectors."""
    return math.fsum(left[term] * right[term] for term in left.keys() & right.keys())
