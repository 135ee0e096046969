"""Brute-force reference implementations that compute the expected reports from ``(doc_id, text)`` rows."""

import base64
import hashlib
import math
import os
import re
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
import tokenizers

from rostrum.llm.bpe import RANK_FILE
from rostrum.llm.pieces import SPLIT_PATTERN
from rostrum.llm.token_counts import TOKENIZER_FILE


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def ngrams(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def quality(rows):
    for doc_id, text in rows:
        tokens = words(text)
        counts = Counter(ngrams(tokens, 8))
        repeated_positions = {
            i + j
            for i, ngram in enumerate(ngrams(tokens, 8))
            if counts[ngram] > 1
            for j in range(8)
        }
        lines = [line for line in (text or "").split("\n") if words(line)]
        num_symbols = sum(char in "#*$%&|<>" for char in text or "")
        failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
        yield doc_id, len(tokens), sum(map(len, tokens)), num_symbols, len(lines) - len(
            set(lines)
        ), len(repeated_positions), failed


def contamination(rows, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in (
            ngrams(tokenize(text), min(13, len(tokenize(text))))
            if tokenize(text)
            else []
        ):
            item_ids_by_ngram[ngram].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        tokens = tokenize(text)
        hits = set()
        matched_ids = set()
        for width in widths:
            for i, ngram in enumerate(ngrams(tokens, width)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(i, i + width))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        ids_digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(tokens), len(hits), len(matched_ids), ids_digest, bool(
            hits
        ) and 20 * len(hits) >= len(tokens)


def shingles(text: str | None) -> frozenset:
    tokens = words(lowercase_ascii(text))
    return frozenset(ngrams(tokens, min(5, len(tokens))) if tokens else [])


def similar_pairs(texts, percent: int = 80):
    shingles_by_text = {text: shingles(text) for text in texts if words(text)}
    for (left_text, left), (right_text, right) in combinations(
        shingles_by_text.items(), 2
    ):
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                yield left_text, right_text, overlap / (
                    len(left) + len(right) - overlap
                )


def components(rows):
    groups = {text: {text} for _, text in rows}
    for left_text, right_text, _ in similar_pairs(groups):
        merged = groups[left_text] | groups[right_text]
        groups.update(dict.fromkeys(merged, merged))
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if other_text in groups[text] and other_id is not None
        ]
        yield doc_id, len(shingles(text)), (
            min(ids, default=None) if words(text) else doc_id
        )


def find_duplicate_substrings(rows, width: int = 50):
    first_doc_ids = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for ngram in ngrams(words(text), width) if doc_id is not None else []:
            first_doc_ids[ngram] = min(first_doc_ids[ngram], doc_id)
    for doc_id, text in rows:
        tokens, rank = words(text), math.inf if doc_id is None else doc_id
        duplicate_starts = [
            i
            for i, ngram in enumerate(ngrams(tokens, width))
            if first_doc_ids[ngram] < rank
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(width)}
        yield doc_id, len(tokens), len(removed), sha256(
            " ".join(word for i, word in enumerate(tokens) if i not in removed)
        )


@cache
def public_tokenizer(rank_file: str = RANK_FILE) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "public", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_documents(rows):
    for doc_id, text in rows:
        ids = public_tokenizer().encode_ordinary(text or "")
        yield doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            text or ""
        )


def scan_secrets(rows):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    for doc_id, text in rows:
        findings = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(rule_index for _, rule_index, _ in findings)
        yield doc_id, counts[0], counts[1], counts[2], sha256(
            ",".join(span for _, _, span in findings)
        )


def apply_infilling(
    doc_id: int | None, text: str | None, unit_pattern: str = "[A-Za-z]+|[^A-Za-z]"
) -> tuple:
    """Return the unit count, fill-in-the-middle format, prefix length, middle length and output text."""
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    units = re.findall(unit_pattern, text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@cache
def counting_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def token_count(text: str | None) -> int:
    return len(counting_tokenizer().encode(text or "", add_special_tokens=False))


def run_lloyd_kmeans(rows: list[tuple], k: int = 16, size: int = 64) -> list[tuple]:
    """Cluster ``(vec_id, embedding)`` rows. Return each id, cluster, distance, cluster and total inertia, and centroid."""
    complete_rows = [
        (vec_id, values)
        for vec_id, values in rows
        if len(values or ()) == size and None not in values
    ]
    valid_rows = [
        (vec_id, values)
        for vec_id, values in complete_rows
        if all(map(math.isfinite, values))
    ]
    points = [
        (vec_id, [max(-(2**63), min(math.floor(64 * x), 2**63 - 1)) for x in values])
        for vec_id, values in valid_rows
    ]
    shuffled = sorted(
        ("z" if vec_id is None else sha256(f"1:{vec_id}"), vector)
        for vec_id, vector in points
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = (
            sum((x - y) ** 2 for x, y in zip(vector, centroid, strict=True))
            for centroid in centroids
        )
        return min((distance, cluster) for cluster, distance in enumerate(distances))

    def try_cast_bigint(value: int) -> int | None:
        return value if value < 2**63 else None

    for _ in range(3):
        members = defaultdict(list)
        for _, vector in points:
            members[find_nearest_centroid(vector)[1]].append(vector)
        for cluster, vectors in members.items():
            centroids[cluster] = [
                sum(axis) // len(vectors) for axis in zip(*vectors, strict=True)
            ]

    assignments = [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in points
    ]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    return [
        (
            vec_id,
            cluster,
            *map(try_cast_bigint, (distance, inertia[cluster], inertia.total())),
            centroids[cluster],
        )
        for vec_id, distance, cluster in assignments
    ]


def strip_template_lines(rows: list[tuple]) -> list[tuple]:
    """Return each document's id, its text with recurring template lines removed, and the number of lines removed."""

    def mask_numbers(tokens: list[str]) -> tuple:
        return tuple("<*>" if re.search("[0-9]", token) else token for token in tokens)

    def to_pattern(tokens: list[str]) -> tuple:
        return (
            mask_numbers(tokens)
            if any(map(str.isalpha, "".join(mask_numbers(tokens))))
            else tuple(tokens)
        )

    def count_support(leaf: dict) -> Counter:
        return Counter(
            pos_token
            for pattern, texts in leaf.items()
            for _ in texts
            for pos_token in enumerate(pattern)
        )

    leaves = defaultdict(lambda: defaultdict(list))
    for text in {text or "" for _, text in rows}:
        for tokens in filter(None, map(words, text.split("\n"))):
            leaves[len(tokens), mask_numbers(tokens[:2])][to_pattern(tokens)].append(
                text
            )
    frequent_leaves = [
        (leaf, size)
        for leaf in leaves.values()
        if (size := sum(map(len, leaf.values()))) >= 5
    ]
    background_counts = Counter()
    for leaf, size in frequent_leaves:
        support = count_support(leaf)
        background_counts.update(
            pos_token[1]
            for pattern in leaf
            for pos_token in enumerate(pattern)
            if 2 * support[pos_token] <= size
        )

    def is_significant(
        constants: list[str], num_variants: int, num_positions: int, size: int
    ) -> bool:
        probability = math.prod(
            (max(background_counts[token] - num_variants, 0) + 1)
            / (background_counts.total() + 1000)
            for token in constants
        )
        false_positive_bound = 2**num_positions * min(
            math.e * 10 * size * probability / (num_variants - 1), 1
        ) ** (num_variants - 1)
        return (
            probability <= 256.0 ** (len(constants) - num_positions)
            and false_positive_bound <= 1e-5
        )

    def mine_templates(leaf: dict, size: int) -> dict:
        support = count_support(leaf)
        groups = defaultdict(dict)
        for pattern in leaf:
            min_constants = min(len(pattern), math.ceil(len(pattern) / 2) + 1)
            if (
                max_threshold := sorted(
                    support[pos_token] for pos_token in enumerate(pattern)
                )[-min_constants]
            ) >= 5:
                min_support = max(
                    5, min(max_threshold, 0.1 * sum(map(len, leaf.values())))
                )
                constants = [
                    token if support[i, token] >= min_support else None
                    for i, token in enumerate(pattern)
                ]
                groups[tuple(token or "<*>" for token in constants)][pattern] = sorted(
                    filter(None, constants[2:])
                )
        new_templates = {
            pattern: pattern for pattern, texts in leaf.items() if len(set(texts)) >= 5
        }
        for template, members in groups.items():
            is_recurring = (
                len(members) > 1
                and len({text for pattern in members for text in leaf[pattern]}) >= 5
            )
            if is_recurring and is_significant(
                min(members.values()), len(members), len(template) - 2, size
            ):
                new_templates |= dict.fromkeys(members, template)
        return new_templates

    templates = {}
    for leaf, size in frequent_leaves:
        while new_templates := mine_templates(
            {
                pattern: texts
                for pattern, texts in leaf.items()
                if pattern not in templates
            },
            size,
        ):
            templates |= new_templates

    parsed = [
        [
            (line, templates.get(to_pattern(words(line))))
            for line in (text or "").split("\n")
        ]
        for _, text in rows
    ]
    ids_by_template = defaultdict(set)
    for (doc_id, _), lines in zip(rows, parsed, strict=True):
        for _, template in lines:
            ids_by_template[template] |= {doc_id} - {None}
    results = []
    for (doc_id, text), lines in zip(rows, parsed, strict=True):
        retained_lines = [
            line
            for line, template in lines
            if not template or doc_id == min(ids_by_template[template], default="")
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return results
