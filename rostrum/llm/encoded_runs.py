"""Extract base64 and hex data, skipping the formatting added by files, source code and web pages."""

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from rostrum.llm.key_formats import from_base64

# One formatting token between two lines: an escaped or HTML line break, a comment marker, a string literal
# concatenation, whitespace or a quote.
FORMATTING_PATTERN = (
    r"""\\[nrt]|<br ?/?>|\n[ \t]*(?://+|--)[ \t]|["'`]\s*\+\s|b["']|[\s"'`#*>;,\\]"""
)

# A dash is valid in URL-safe base64, but five in a row belong to a marker such as "-----BEGIN".
_TOKEN_PATTERN = rf"(?P<layout>{FORMATTING_PATTERN})|(?P<line>(?:[\w+/]|-(?!----))+)|(?P<other>-{{5,}}|.)"

_BASE64_DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


class Encoding(NamedTuple):
    """An encoding that maps every ``group_bytes`` bytes to a group of characters.

    ``ascii_group`` holds the regex character class for each position in a group that encodes ASCII bytes.
    ``key_opening`` is a regex that matches the start of an encoded private key.
    """

    decode: Callable[[str], bytes]
    group_bytes: int
    ascii_group: Sequence[str]
    key_opening: str

    def length_of(self, n_bytes: int) -> int:
        """Return the number of characters needed to encode ``n_bytes`` bytes, excluding padding."""
        return -(-n_bytes * len(self.ascii_group) // self.group_bytes)


def _from_hex(text: str) -> bytes:
    return bytes.fromhex(text) if re.fullmatch("(?:[0-9A-Fa-f]{2})*", text) else b""


def _base64_class_without_bit(bit: int) -> str:
    return f"[{''.join(digit for value, digit in enumerate(_BASE64_DIGITS) if not value & bit)}]"


# A key starts with a DER sequence or "openssh". The masks select the high bit of each byte in a base64 group.
HEX = Encoding(_from_hex, 1, ["[0-7]", "[0-9A-Fa-f]"], "30[0-9A-Fa-f]{6}|6[Ff]70656")
BASE64 = Encoding(
    from_base64,
    3,
    [*map(_base64_class_without_bit, (32, 8, 2)), r"[\w+/-]"],
    r"M[A-I][\w+/-]{2}|b3Bl",
)

# The same base64 key prefixes after each run of digits is replaced with 0.
_MASKED_KEY_PREFIX = rb"M[A-I]|b0Bl"


class EncodedRun:
    """Encoded lines separated only by formatting. Line ``i`` starts at ``offsets[i]`` in ``joined``."""

    def __init__(self, lines: Sequence[re.Match]):
        self.lines = lines
        self.joined = "".join(line[0] for line in lines)
        self.offsets = [0, *accumulate(len(line[0]) for line in lines)]

    def reader(
        self, start_line: int, encoding: Encoding
    ) -> Callable[[int, int], bytes]:
        """Return a function that decodes ``n_bytes`` bytes at a byte ``offset`` relative to ``start_line``.

        The function returns empty bytes if the range cannot be decoded.
        """

        def read(offset: int, n_bytes: int) -> bytes:
            skip_bytes = offset % encoding.group_bytes
            start = self.offsets[start_line] + encoding.length_of(offset - skip_bytes)
            end = start + encoding.length_of(skip_bytes + n_bytes)
            return (
                encoding.decode(self.joined[start:end])[skip_bytes:]
                if end <= len(self.joined)
                else b""
            )

        return read

    def line_at(self, offset: int) -> int:
        """Return the line index for an offset in ``joined``, or the line count if it is past the end."""
        return bisect_right(self.offsets, offset) - 1

    def span(self, start_line: int, end_line: int) -> tuple[int, int]:
        """Return the span of a range of lines in the source text, including trailing padding."""
        last = self.lines[end_line - 1]
        return (
            self.lines[start_line].start(),
            re.compile("={0,2}").match(last.string, last.end()).end(),
        )


def find_encoded_runs(text: str) -> Iterator[EncodedRun]:
    """Find all candidate encoded runs. Ordinary prose also matches, so a run must be decoded to validate it."""
    tokens = (
        token
        for token in re.finditer(_TOKEN_PATTERN, text, re.ASCII)
        if token.lastgroup != "layout"
    )
    return (
        EncodedRun(list(lines))
        for kind, lines in groupby(tokens, lambda token: token.lastgroup)
        if kind == "line"
    )


def extract_key_base64(body: str) -> tuple[str, int, int] | None:
    """Extract a key's base64 data and its start and end offsets from the text between its BEGIN and END markers.

    The line separator is inferred from the text that both precedes and follows the key, such as a diff, listing
    or log prefix, markup, or an escaped line break. Only its numbers and indentation may vary between lines.
    """
    masked = re.sub(rb"[ \t]+", b"", re.sub(rb"\d+", b"0", body.encode()))
    prefixes = (
        memoryview(masked)[: match.start()]
        for match in re.finditer(_MASKED_KEY_PREFIX, masked)
    )
    if not (sep := next(filter(masked.endswith, prefixes), None)):
        return None
    pattern = "".join(
        (r"[0-9]++" if char == "0" else re.escape(char)) + r"[ \t]*+"
        for char in str(sep, "utf-8")
    )
    if len(separators := list(re.finditer(pattern, body))) < 2:
        return None
    lines = (
        body[left.end() : right.start()].strip() for left, right in pairwise(separators)
    )
    return (
        unquote("".join(lines)),
        separators[0].end(),
        len(body[: separators[-1].start()].rstrip()),
    )
