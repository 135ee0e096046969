"""Literal matching of terms and labels against analyst-maintained lookup lists."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    exists,
    length,
    lit,
    size,
    startswith,
    struct,
    substring,
    transform,
    when,
)

from rostrum.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    bind_once,
    typed_literal,
)

MIN_TERM_LENGTH = 4

# Up to this many fragments, separate contains() predicates beat a single regex and can be pushed down to the scan.
_SMALL_FRAGMENT_LIMIT = 16

ThemeMatch = Literal["exact", "prefix"]


def matches_any(
    text: ColumnOrName, match_type: str, fragments: Iterable[str]
) -> Column:
    """Check whether the text equals, starts with, ends with or contains any literal fragment.

    ``match_type`` is ``exact``, ``prefix``, ``suffix`` or ``substring``; any other value matches nothing.
    """
    text, fragments = as_column(text), sorted(set(fragments))
    if not fragments:
        return lit(False)
    # Prefilter with a set lookup on the leading or trailing characters so nearly all rows skip the regex.
    min_len = min(map(len, fragments))
    pattern = "|".join(map(re.escape, fragments))
    match match_type:
        case "exact":
            return text.isin(fragments)
        case "prefix":
            prefixes = sorted({fragment[:min_len] for fragment in fragments})
            return substring(text, 1, min_len).isin(prefixes) & text.rlike(
                rf"\A(?:{pattern})"
            )
        case "suffix":
            suffixes = sorted(
                {fragment[len(fragment) - min_len :] for fragment in fragments}
            )
            return substring(text, -min_len, min_len).isin(suffixes) & text.rlike(
                rf"(?:{pattern})\z"
            )
        case "substring" if len(fragments) <= _SMALL_FRAGMENT_LIMIT:
            return any_of(text.contains(fragment) for fragment in fragments)
        case "substring":
            return text.rlike(pattern)
        case _:
            return lit(False)


def matches_rule(text: Column, match_type: Column, fragment: Column) -> Column:
    """Match like :func:`matches_any`, using a single rule whose match type and fragment are columns."""
    return (
        when(match_type == "exact", text == fragment)
        .when(match_type == "prefix", text.startswith(fragment))
        .when(match_type == "suffix", text.endswith(fragment))
        .when(match_type == "substring", text.contains(fragment))
        .otherwise(False)
    )


def has_name_parts(name: ColumnOrName, groups: Iterable[Sequence[str]]) -> Column:
    """Check whether the name contains every fragment of at least one group, in any order."""
    name = as_column(name)
    return any_of(all_of(name.contains(part) for part in group) for group in groups)


@dataclass(frozen=True)
class StopRules:
    """A set of stop word rules, stored as fragments grouped by match type."""

    fragments: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, rules: Iterable[Sequence[str]] = ()) -> Self:
        """Build the rule set from ``(match_type, fragment)`` pairs."""
        return cls(_group_by_key(rules))

    def is_stop(self, term: ColumnOrName) -> Column:
        """Check whether the term matches any stop word rule."""
        return any_of(
            matches_any(term, match_type, fragments)
            for match_type, fragments in self.fragments.items()
        )

    def keeps(self, term: ColumnOrName, min_len: int = MIN_TERM_LENGTH) -> Column:
        """Check that the term has at least ``min_len`` characters and is not a stop word."""
        return (length(term) >= min_len) & ~self.is_stop(term)


@dataclass(frozen=True)
class Lexicon:
    """A mapping from each theme to the words and stems that identify it."""

    entries: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, rows: Iterable[Sequence[str]]) -> Self:
        """Build the lexicon from ``(theme, entry)`` pairs, ignoring duplicates."""
        return cls(_group_by_key(rows))

    @property
    def rows(self) -> list[tuple[str, str]]:
        """All ``(theme, entry)`` pairs."""
        return [
            (theme, entry)
            for theme, entries in self.entries.items()
            for entry in entries
        ]

    def names(self) -> Column:
        """Return all theme names as an array literal."""
        return typed_literal(list(self.entries), "array<string>")

    def hits(self, tokens: ColumnOrName, match: ThemeMatch = "prefix") -> Column:
        """Count matching tokens per theme, as an array of ``struct<theme, exact_hits, stem_hits>``.

        ``exact_hits`` counts tokens that equal an entry, and ``stem_hits`` those that start with one. The
        cheaper ``exact`` mode considers only tokens that equal some lexicon entry.
        """

        def count_hits(matched: Column, theme: Column) -> Column:
            return struct(
                theme.theme.alias("theme"),
                size(_filter_theme_tokens(matched, theme.entries, "exact"))
                .cast("bigint")
                .alias("exact_hits"),
                size(_filter_theme_tokens(matched, theme.entries, "prefix"))
                .cast("bigint")
                .alias("stem_hits"),
            )

        return bind_once(
            self._found(tokens, match),
            lambda matched: transform(self._table(), lambda t: count_hits(matched, t)),
        )

    def themes(self, tokens: ColumnOrName, match: ThemeMatch = "exact") -> Column:
        """Return the distinct themes matched by any token, in lexicon order."""

        def filter_themes(matched: Column) -> Column:
            return F.filter(
                self._table(),
                lambda theme: size(_filter_theme_tokens(matched, theme.entries, match))
                > 0,
            )

        return bind_once(self._found(tokens, match), filter_themes)["theme"]

    def _found(self, tokens: ColumnOrName, match: ThemeMatch) -> Column:
        """Prefilter to tokens matching any theme, so the full array is scanned once rather than per theme."""
        return F.filter(
            tokens,
            lambda token: matches_any(token, match, (entry for _, entry in self.rows)),
        )

    def _table(self) -> Column:
        rows = [
            {"theme": theme, "entries": list(entries)}
            for theme, entries in self.entries.items()
        ]
        return typed_literal(
            rows, "array<struct<theme: string, entries: array<string>>>"
        )


def _filter_theme_tokens(tokens: Column, entries: Column, match: ThemeMatch) -> Column:
    """Return the tokens that match one of a theme's entries, either exactly or by prefix."""
    if match == "exact":
        return F.filter(tokens, lambda token: array_contains(entries, token))
    return F.filter(
        tokens, lambda token: exists(entries, lambda entry: startswith(token, entry))
    )


def _group_by_key(pairs: Iterable[Sequence[str]]) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for key, value in sorted(set(map(tuple, pairs))):
        groups[key].append(value)
    return dict(groups)
