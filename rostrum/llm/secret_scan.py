"""Detect credentials in documents using regex patterns and structural validation of encoded candidates."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, make_valid_utf8

from rostrum.llm.batches import Fields, make_text_udf
from rostrum.llm.documents import with_struct_fields
from rostrum.llm.encoded_runs import (
    BASE64,
    HEX,
    FORMATTING_PATTERN,
    Encoding,
    EncodedRun,
    find_encoded_runs,
    extract_key_base64,
)
from rostrum.llm.key_formats import (
    parse_declared_lengths,
    from_base64,
    is_signed_token,
    detect_private_key_format,
)

# (kind, start, end), with offsets in code points.
Secret = tuple[str, int, int]

_SCHEMA = "secrets array<struct<kind: string, start: int, end: int>>"

# Length in bytes of the shortest detectable secret, e.g. "token=" plus 8 characters.
_MIN_SECRET_LENGTH = 14

# PEM header or footer. Its spaces may be URL-encoded.
_KEY_MARKER = r"-----(BEGIN|END)[\w %+]*KEY-----"


@dataclass(frozen=True)
class _Detector:
    """A regex for prefiltering texts in Arrow, and a function that finds the secrets in a matching text."""

    pattern: str
    find: Callable[[str], Iterable[Secret]]


def _make_regex_detector(
    pattern: str, validate: Callable[[re.Match], Secret | None]
) -> _Detector:
    return _Detector(
        pattern,
        lambda text: filter(None, map(validate, re.finditer(pattern, text, re.ASCII))),
    )


def _make_length_validator(
    kind: str, group: int = 0, least: int = 0
) -> Callable[[re.Match], Secret | None]:
    return lambda match: (kind, *match.span()) if len(match[group]) >= least else None


def _validate_signed_token(match: re.Match) -> Secret | None:
    return ("signed_token", *match.span()) if is_signed_token(match[0]) else None


def _validate_basic_auth(match: re.Match) -> Secret | None:
    return (
        ("basic_auth", *match.span(1))
        if re.fullmatch(rb"[!-9;-~]+:[ -~]+", from_base64(match[1]))
        else None
    )


def _make_encoded_detector(encoding: Encoding) -> _Detector:
    """Build a detector for private keys and wrapped secrets in ``encoding``. A match may start on any line."""
    min_groups = _MIN_SECRET_LENGTH // encoding.group_bytes
    formatted_group = "".join(
        f"{char}(?:{FORMATTING_PATTERN})*" for char in encoding.ascii_group
    )
    key_prefix_regex = re.compile(encoding.key_opening, re.ASCII)
    ascii_groups_regex = re.compile(
        f"(?:{''.join(encoding.ascii_group)}){{{min_groups},}}+", re.ASCII
    )

    def scan_run(run: EncodedRun) -> Iterator[Secret]:
        start_line = 0
        while start_line < len(run.lines):
            offset = run.offsets[start_line]
            end_line = start_line + 1
            if key_prefix_regex.match(run.joined, offset) and (
                key := _match_private_key(run, start_line, encoding)
            ):
                kind, end_line = key
                yield kind, *run.span(start_line, end_line)
            elif ascii_match := ascii_groups_regex.match(run.joined, offset):
                # The last line may end with a partial group.
                end_line = max(
                    end_line,
                    run.line_at(ascii_match.end() + len(encoding.ascii_group) - 1),
                )
                yield from _find_encoded_secrets(run, start_line, end_line, encoding)
            start_line = end_line

    pattern = rf"(?:\b|\\[nrt])(?:{encoding.key_opening}|(?:{formatted_group}){{{min_groups}}})"
    return _Detector(
        pattern,
        lambda text: chain.from_iterable(map(scan_run, find_encoded_runs(text))),
    )


def _match_private_key(
    run: EncodedRun, start_line: int, encoding: Encoding
) -> tuple[str, int] | None:
    """Return the kind and exclusive end line of the key starting at ``start_line``, if any.

    The key's declared length must end on a line boundary.
    """
    read = run.reader(start_line, encoding)
    for length in parse_declared_lengths(read):
        end_offset = run.offsets[start_line] + encoding.length_of(length)
        if run.offsets[run.line_at(end_offset)] == end_offset and (
            kind := detect_private_key_format(read(0, length))
        ):
            return kind, run.line_at(end_offset)
    return None


def _find_pem_keys(text: str) -> Iterator[Secret]:
    """Yield the private keys between PEM markers, regardless of the line separator."""
    for header, footer in pairwise(re.finditer(_KEY_MARKER, text, re.ASCII)):
        if (header[1], footer[1]) == ("BEGIN", "END") and (
            body := extract_key_base64(text[header.end() : footer.start()])
        ):
            encoded, start, end = body
            if kind := detect_private_key_format(from_base64(encoded)):
                yield kind, header.end() + start, header.end() + end


def _find_encoded_secrets(
    run: EncodedRun, start_line: int, end_line: int, encoding: Encoding
) -> Iterator[Secret]:
    """Yield the blocks in a line range whose decoded text contains a secret.

    A block consists of equal-width lines, optionally followed by one shorter line.
    """

    def has_secret(start: int, end: int) -> bool:
        return start < end and _contains_secret(
            encoding.decode(run.joined[run.offsets[start] : run.offsets[end]])
        )

    while start_line < end_line:
        width = len(run.lines[start_line][0])
        full_end = next(
            (
                line
                for line in range(start_line, end_line)
                if len(run.lines[line][0]) != width
            ),
            end_line,
        )
        ends = (
            [full_end + 1, full_end]
            if full_end < end_line and len(run.lines[full_end][0]) < width
            else [full_end]
        )
        if full_end > start_line + 1 and all(
            has_secret(line, line + 1) for line in range(start_line, ends[0])
        ):
            blocks = list(pairwise(range(start_line, ends[0] + 1)))
        else:
            blocks = list(
                islice(
                    ((start_line, end) for end in ends if has_secret(start_line, end)),
                    1,
                )
            )
        yield from (("wrapped_secret", *run.span(*block)) for block in blocks)
        start_line = blocks[-1][1] if blocks else full_end


def _contains_secret(data: bytes) -> bool:
    """Return whether ``data`` is ASCII text containing a secret other than bare hex digits.

    The recursion terminates because each decoding step shrinks the input.
    """
    if len(data) < _MIN_SECRET_LENGTH or not data.isascii():
        return False
    return any(
        kind != "hex"
        for detector in _DETECTORS
        for kind, _, _ in detector.find(data.decode())
    )


_DETECTORS = (
    _make_regex_detector(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        _make_length_validator("assign", group=2, least=8),
    ),
    _make_regex_detector(r"AKIA[A-Z0-9]{12,}", _make_length_validator("access")),
    _make_regex_detector(r"[0-9a-f]{32,}", _make_length_validator("hex")),
    # A base64-encoded JSON object starts with one of these prefixes.
    _make_regex_detector(
        r"(?:eyJ|eyA|ewo|ew0)[\w-]{12,}(?:\.[\w-]+){0,2}", _validate_signed_token
    ),
    _make_regex_detector(r"Basic ([A-Za-z0-9+/]{8,}={0,2})", _validate_basic_auth),
    _make_encoded_detector(BASE64),
    _make_encoded_detector(HEX),
    _Detector(_KEY_MARKER, _find_pem_keys),
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and ``end`` (in code points). Requires no shuffle.

    Three kinds are matched by regex alone: ``assign`` (a value of 8 or more characters assigned to a keyword
    such as "password"), ``access`` (a cloud access key id) and ``hex`` (32 or more hex digits). The rest are
    decoded and validated first: private keys with consistent nested lengths, a ``signed_token`` whose header
    is consistent with its signature, ``basic_auth`` credentials, and a ``wrapped_secret`` under any number of
    encoding layers. Encoded lines may have any width and may appear in comments, quotes or prose. Between
    PEM markers, a key's lines may use any repeated separator, as in a diff, a log or a URL.

    Secrets are sorted by start offset, with ties in the order above, and different kinds may overlap. Null
    and empty texts have no secrets, and long texts are scanned in full. Null ids and duplicate rows do not
    affect the result. Other columns are preserved unless they share the output column's name. Empty input
    produces empty output.
    """
    scan_udf = make_text_udf(lambda texts: {"secrets": _scan_batch(texts)}, _SCHEMA)
    return with_struct_fields(docs, scan_udf(make_valid_utf8("text")))


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each span of ``text`` detected by :func:`find_secrets` with ``placeholder``. Null texts stay null."""

    def redact_text(text: str, secrets: Sequence[Secret]) -> str:
        parts, cursor = [], 0
        for _, start, end in secrets:
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> Fields:
        scanned = zip(texts, _scan_batch(texts), strict=True)
        return {
            "text": [
                redact_text(text.as_py(), secrets) if secrets else None
                for text, secrets in scanned
            ]
        }

    redacted = make_text_udf(redact_batch, "text string")(make_valid_utf8("text"))[
        "text"
    ]
    return docs.withColumn("text", coalesce(redacted, "text"))


def _scan_batch(texts: pa.Array) -> list[list[Secret]]:
    """Return the secrets in each text. Arrow prefilters the batch, so only matching texts are scanned in Python."""
    secrets_by_row: list[list[Secret]] = [[] for _ in range(len(texts))]
    for detector in _DETECTORS:
        for row in np.flatnonzero(pc.match_substring_regex(texts, detector.pattern)):
            secrets_by_row[row] += detector.find(texts[row].as_py())
    return [
        sorted(dict.fromkeys(secrets), key=lambda secret: secret[1])
        for secrets in secrets_by_row
    ]
