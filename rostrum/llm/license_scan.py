"""Licence detection in documents, using the Dice coefficient between text spans and templates."""

import heapq
import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from rostrum.llm.batches import Fields, WordBatch, to_python_list, make_text_udf
from rostrum.llm.documents import with_struct_fields
from rostrum.llm.license_texts import LicenseTemplate, builtin_templates
from rostrum.operators.matrices import build_list_array, flatten_list_array

# The SPDX value used when no single licence can be identified.
AMBIGUOUS = "NOASSERTION"

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
}

_WORD = r"[\p{L}\p{N}]+"

# Used to reject partial name matches, such as "Version 2" followed by ".1" or "MIT" followed by "-0".
_NAME_CONTINUATION_PATTERN = r"\d\.0*[1-9]|.-(?!only\b|or-later\b)[\p{L}\p{N}]"

# Matches a negation before a licence name, such as "not licensed under".
_NEGATION_PATTERN = (
    r"(?i)(?<=(?:not|n['’]t|never|nor|no\s+longer)\s+(?:be(?:en)?\s+)?"
    r"(?:licen[cs]ed|released|distributed|available)\s+under\s+(?:(?:a|the|terms|of)\s+)*)"
)

# Matches the AND operator after the first licence in a compound SPDX expression.
_SPDX_AND_PATTERN = r"(?<=Identifier:[ (]*[\w.-]+)(?:-only|-or-later|\+)?\)? +AND "

_SCHEMA = "license string, dice double, notices array<struct<license: string, dice: double, start: int, end: int>>"


class LicenseNotice(NamedTuple):
    """A text span that matches a licence template, with start and end offsets in code points."""

    license: str
    dice: float
    start: int
    end: int


class _CompiledTemplate(NamedTuple):
    size: int
    license: str
    bigrams: Counter
    marks: Sequence[list[str]]


class _BigramHits(NamedTuple):
    """Occurrences of a template's bigrams in a text, with their sorted positions in ``places``.

    A bigram counts towards the overlap at most as often as it occurs in the template. A hit exceeds that limit
    in spans that start at or before its ``spent`` position, which is -1 if it always counts. ``marks`` holds the
    start positions of each of the template's required phrases.
    """

    template: _CompiledTemplate
    places: np.ndarray
    spent: np.ndarray
    marks: Sequence[list[int]]

    @classmethod
    def of(
        cls,
        template: _CompiledTemplate,
        bigram_index: Mapping[tuple[str, str], list[int]],
        phrase_starts: Sequence[list[int]],
    ) -> Self:
        hits = []
        for bigram, count in template.bigrams.items():
            positions = bigram_index.get(bigram, [])
            hits += zip(positions, [-1] * count + positions, strict=False)
        return cls(
            template,
            *np.array(sorted(hits), np.int64).reshape(-1, 2).T.copy(),
            phrase_starts,
        )

    def earliest_end(self, span_start: int) -> float:
        """Return the earliest end of a span from ``span_start`` that contains every required phrase, or infinity."""
        ends = []
        for phrase, starts in zip(self.template.marks, self.marks, strict=True):
            next_idx = bisect_left(starts, span_start)
            ends.append(
                starts[next_idx] + len(phrase) if next_idx < len(starts) else math.inf
            )
        return max(ends, default=span_start)


class _Match(NamedTuple):
    """A span and its template index, ordered by descending score. Until ``is_scored``, the score is an upper bound."""

    negated_strength: float
    is_scored: bool
    first: int
    end: int
    number: int
    dice: float = 0.0


class LicenseCatalog:
    """Licence templates (built-in by default) and the minimum Dice coefficient for a match, in ``percent``.

    Texts are normalised to lower-case alphanumeric words, which removes comment markers, bullets and line
    wrapping. They are compared as multisets of word bigrams: twice the overlap divided by the sum of the sizes.
    """

    def __init__(
        self,
        templates: Iterable[LicenseTemplate | tuple[str, str]] | None = None,
        percent: int = 80,
    ):
        entries = (
            builtin_templates()
            if templates is None
            else [LicenseTemplate(*template) for template in templates]
        )
        self._percent = percent
        self._templates = [_compile_template(template) for template in sorted(entries)]
        if (
            not entries
            or not all(template.size for template in self._templates)
            or not 0 < percent <= 100
        ):
            raise ValueError(
                "a catalog needs templates of two or more words, and percent between 1 and 100"
            )

        words = {
            word
            for template in self._templates
            for bigram in template.bigrams
            for word in bigram
        }
        self._word_ids = {
            word: word_id for word_id, word in enumerate(sorted(words), 1)
        }
        postings = sorted(
            (
                self._code(self._word_ids[first], self._word_ids[second]),
                template_id,
                count,
            )
            for template_id, template in enumerate(self._templates)
            for (first, second), count in template.bigrams.items()
        )
        codes, self._holders, self._counts = np.array(postings).T.copy()
        self._codes, self._posting_sizes = np.unique(codes, return_counts=True)

    def scan(self, texts: pa.Array) -> Fields:
        """Return each text's ``notices`` sorted by position, and the ``license`` and ``dice`` of its best match."""
        results: list[list[LicenseNotice]] = [[] for _ in range(len(texts))]
        for row, candidates in groupby(self._possible_templates(texts), itemgetter(0)):
            results[row] = self._strongest(
                texts[row].as_py(), [self._templates[i] for _, i in candidates]
            )
        return {
            "license": [notices[0].license if notices else None for notices in results],
            "dice": [notices[0].dice if notices else 0.0 for notices in results],
            "notices": [
                sorted(notices, key=lambda notice: notice.start) for notices in results
            ],
        }

    def _size_bounds(self, size):
        """Return the min and max size of a multiset that can match one of ``size``. The min also bounds the overlap."""
        return (
            -(-size * self._percent // (200 - self._percent)),
            size * (200 - self._percent) // self._percent,
        )

    def _code(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        return first_ids * (len(self._word_ids) + 1) + second_ids

    def _possible_templates(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Return the candidate (text index, template index) pairs that share enough bigrams for a span to match."""
        words = WordBatch.of(pc.replace_substring_regex(texts, r"[^\p{L}\p{N} ]+", " "))
        vocabulary = [
            self._word_ids.get(_normalize_word(word), 0)
            for word in to_python_list(words.vocabulary)
        ]
        word_ids = np.array(vocabulary, np.int64)[words.ids]
        starts, text_ids = words.window_starts(2)
        codes = self._code(word_ids[starts], word_ids[starts + 1])
        code_indices = np.minimum(
            np.searchsorted(self._codes, codes), len(self._codes) - 1
        )
        hit_keys = np.unique(
            (text_ids * len(self._codes) + code_indices)[
                self._codes[code_indices] == codes
            ]
        )
        text_ids, bigrams = np.divmod(hit_keys, len(self._codes))

        (postings, lengths), (counts, _) = (
            flatten_list_array(
                build_list_array(column, self._posting_sizes).take(bigrams)
            )
            for column in (self._holders, self._counts)
        )
        sizes = np.array([template.size for template in self._templates])
        pair_keys, pair_indices = np.unique(
            np.repeat(text_ids, lengths) * len(sizes) + postings, return_inverse=True
        )
        rows, template_ids = np.divmod(pair_keys, len(sizes))
        is_candidate = (
            np.bincount(pair_indices, counts, len(pair_keys))
            >= self._size_bounds(sizes[template_ids])[0]
        )
        return zip(
            rows[is_candidate].tolist(),
            template_ids[is_candidate].tolist(),
            strict=True,
        )

    def _strongest(
        self, text: str, templates: Sequence[_CompiledTemplate]
    ) -> list[LicenseNotice]:
        """Greedily select non-overlapping matches in descending score order.

        Spans are scored lazily, once their upper bound reaches the top of the heap.
        """
        words = list(regex.finditer(_WORD, text))
        all_hits = list(_find_bigram_hits(words, templates))
        heap = sorted(
            bound
            for i, hits in enumerate(all_hits)
            for bound in self._bounds(hits, i, len(words))
        )
        notices = []
        is_covered = np.zeros(len(words) + 1, bool)
        is_covered[-1] = True
        while heap:
            match = heapq.heappop(heap)
            if is_covered[match.first]:
                continue
            limit = match.first + int(is_covered[match.first :].argmax())
            if not match.is_scored or match.end > limit:
                # The part of the span before a higher-scoring match may still match on its own.
                if scored := self._best_from(
                    all_hits[match.number], match._replace(end=limit)
                ):
                    heapq.heappush(heap, scored)
                continue
            names = {all_hits[match.number].template.license}
            while heap and heap[0][:4] == match[:4]:
                names.add(all_hits[heapq.heappop(heap).number].template.license)
            is_covered[match.first : match.end] = True
            start = words[match.first].start()
            end = words[match.end - 1].end()
            is_unambiguous = len(names) == 1 and not regex.match(
                _SPDX_AND_PATTERN, text, pos=end
            )
            notices.append(
                LicenseNotice(
                    names.pop() if is_unambiguous else AMBIGUOUS, match.dice, start, end
                )
            )
        return notices

    def _bounds(self, hits: _BigramHits, template_idx: int, end: int) -> list[_Match]:
        """Return a candidate with an upper-bound score for each hit that has enough hits closely after it.

        Only hits are tried as starts, because trimming a match to its outermost hits never lowers its score.
        """
        size, (min_size, max_size) = hits.template.size, self._size_bounds(
            hits.template.size
        )
        overlaps = np.minimum(
            np.searchsorted(hits.places, hits.places + max_size)
            - np.arange(len(hits.places)),
            size,
        )
        starts = hits.places[overlaps >= min_size].tolist()
        overlaps = overlaps[overlaps >= min_size]
        bounds = (overlaps * (2 * overlaps / (overlaps + size))).tolist()
        return [
            _Match(-bound, False, start, end, template_idx)
            for bound, start in zip(bounds, starts, strict=True)
        ]

    def _best_from(self, hits: _BigramHits, span: _Match) -> _Match | None:
        """Return the matching prefix of ``span`` with the highest score (bigram overlap times Dice), if any."""
        start = span.first
        max_size = self._size_bounds(hits.template.size)[1]
        hit_range = slice(
            *np.searchsorted(hits.places, [start, min(start + max_size, span.end - 1)])
        )
        positions = hits.places[hit_range]
        overlaps = np.cumsum(hits.spent[hit_range] < start)
        sizes = positions + 1 - start + hits.template.size
        dice = 2 * overlaps / sizes
        is_match = (200 * overlaps >= self._percent * sizes) & (
            positions + 2 >= hits.earliest_end(start)
        )
        scores = np.where(is_match, overlaps * dice, 0)
        if not scores.any():
            return None
        best = np.flatnonzero(scores == scores.max())[-1]
        return _Match(
            -float(scores[best]),
            True,
            start,
            int(positions[best]) + 2,
            span.number,
            float(dice[best]),
        )


def find_licenses(docs: DataFrame, catalog: LicenseCatalog | None = None) -> DataFrame:
    """Add each text's ``notices``, and the ``license`` and ``dice`` of its best match. Requires no shuffle.

    Any span of words can match, so notices are found inside long documents or sentences. A span is compared
    only with templates whose size allows it to reach the threshold. Among overlapping matches, the one with
    the highest Dice-weighted bigram overlap is kept, and ties go to the earlier one. A notice must state its
    licence's name and version, and negations such as "not licensed under" are excluded. A span that matches
    several licences equally well is reported as ``NOASSERTION``, as is an SPDX tag that combines several with ``AND``.

    A null or empty text has no notices, a null licence and Dice 0. Long texts are not truncated.
    Null ids and duplicate rows do not affect the result. Other columns are preserved unless an output column
    has the same name. Empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        make_text_udf((catalog or LicenseCatalog()).scan, _SCHEMA)(
            make_valid_utf8("text")
        ),
    )


def _compile_template(template: LicenseTemplate) -> _CompiledTemplate:
    tokens, *phrases = (
        [*map(_normalize_word, regex.findall(_WORD, text))]
        for text in (template.text, *template.marks)
    )
    return _CompiledTemplate(
        max(len(tokens) - 1, 0), template.license, Counter(pairwise(tokens)), phrases
    )


def _find_bigram_hits(
    words: Sequence["regex.Match"], templates: Iterable[_CompiledTemplate]
) -> Iterator[_BigramHits]:
    """Yield the bigram hits for each template whose required phrases all occur in the text."""
    tokens = [_normalize_word(word[0]) for word in words]
    word_index = defaultdict(list)
    bigram_index = defaultdict(list)
    for pos, word in enumerate(tokens):
        word_index[word].append(pos)
    for pos, bigram in enumerate(pairwise(tokens)):
        bigram_index[bigram].append(pos)

    def matches_at(pos: int, phrase: list[str]) -> bool:
        if tokens[pos : pos + len(phrase)] != phrase:
            return False
        text = words[pos].string
        start = words[pos].start()
        end = words[pos + len(phrase) - 1].end()
        return not (
            regex.match(_NEGATION_PATTERN, text, pos=start)
            or regex.match(_NAME_CONTINUATION_PATTERN, text, pos=end - 1)
        )

    for template in templates:
        phrase_starts = [
            [pos for pos in word_index[phrase[0]] if matches_at(pos, phrase)]
            for phrase in template.marks
        ]
        if all(phrase_starts):
            yield _BigramHits.of(template, bigram_index, phrase_starts)


def _normalize_word(word: str) -> str:
    word = word.lower()
    return SPELLING_VARIANTS.get(word, word)
