"""Finite-state machines for byte-level BPE: a byte-to-token encoder and an incremental UTF-8 decoder."""

from collections.abc import Mapping
from itertools import pairwise

# Token ids are packed contiguously as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

_SINGLE_BYTES = [bytes([value]) for value in range(256)]
_NO_MERGE = 2 ** (8 * ID_BYTES)


class _State(dict):
    """Maps each input byte to the ids to emit and the next state. Transitions are built lazily."""

    __slots__ = ("pending", "_machine", "ending")

    def __init__(self, pending: bytes, ending: bytes, machine: "Transducer"):
        self.pending = pending
        self.ending = ending
        self._machine = machine

    def __missing__(self, value: int) -> tuple[bytes, "_State"]:
        transition = self[value] = self._machine.determinise(
            self.pending + _SINGLE_BYTES[value]
        )
        return transition


class Transducer:
    """Single-pass, left-to-right BPE encoder, equivalent to merging pairs by ascending rank.

    A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair
    (Berglund and van der Merwe, 2023). The merges therefore compile into a nondeterministic transducer that
    walks the token trie and may end a token wherever it is compatible with the previous one.

    A deterministic state represents all remaining candidate encodings and is keyed by the bytes read but not
    yet emitted. A token is emitted as soon as all candidates begin with it, so the lookahead depends on the
    merges and not on the input. States are built lazily and cached, and the cache is cleared when it reaches
    ``max_states``.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 2**17):
        self._ranks, self._max_states = ranks, max_states
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {
            b"": b"",
            **{packed_id: token for token, packed_id in self._ids.items()},
        }
        self._trie = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._states: dict[bytes, _State] = {}
        self._forget()

    def run(self, data: bytes) -> bytes:
        """Encode ``data`` as packed token ids, flushing any pending bytes at the end of the input."""
        state, output = self._start, bytearray()
        for value in data:
            emitted, state = state[value]
            output += emitted
        return bytes(output + state.ending)

    def determinise(self, pending: bytes) -> tuple[bytes, _State]:
        """Build the transition that consumes the last byte of ``pending``."""
        candidates = [
            self._ending(pending[:split])
            for split in range(len(pending))
            if pending[split:] in self._trie
        ]
        least = min(candidates)
        greatest = max(candidates)
        prefix_len = 0
        while (
            packed_id := least[prefix_len : prefix_len + ID_BYTES]
        ) and greatest.startswith(packed_id, prefix_len):
            prefix_len, pending = (
                prefix_len + ID_BYTES,
                pending[len(self._tokens[packed_id]) :],
            )
        if pending not in self._states:
            if len(self._states) >= self._max_states:
                self._forget()
            self._states[pending] = _State(pending, self._ending(pending), self)
        return least[:prefix_len], self._states[pending]

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self._start = _State(b"", b"", self)
        self._states, self._endings = {b"": self._start}, {b"": b""}

    def _ending(self, pending: bytes) -> bytes:
        """Return the packed ids of the unique encoding with a token boundary at the end of ``pending``."""
        if (cached := self._endings.get(pending)) is not None:
            return cached
        for split in range(len(pending)):
            if (token := pending[split:]) in self._ids:
                prefix_ids = self._ending(pending[:split])
                if self._agree(self._tokens[prefix_ids[-ID_BYTES:]], token):
                    ending = self._endings[pending] = prefix_ids + self._ids[token]
                    return ending
        raise ValueError("the vocabulary lacks a token for a single byte")

    def _agree(self, left: bytes, right: bytes) -> bool:
        """Return whether ``left + right`` encodes to these two tokens. ``left`` is empty at the start of the input."""
        parts = [_SINGLE_BYTES[value] for value in left + right]
        get_rank = self._ranks.get
        ranks = [
            *(get_rank(first + second, _NO_MERGE) for first, second in pairwise(parts)),
            _NO_MERGE,
        ]
        while (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index + 1 < len(parts):
                ranks[index] = get_rank(parts[index] + parts[index + 1], _NO_MERGE)
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], _NO_MERGE)
        return parts[-1] == right


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers characters split across chunks.

    Malformed bytes are replaced with U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character."""
        data = self._held + data
        # UTF-8 resynchronises at every lead byte, so the last three bytes determine the decoder state.
        buffered = missing = 0
        for value in data[-3:]:
            if missing and 0x80 <= value < 0xC0:
                buffered, missing = buffered + 1, missing - 1
            else:
                buffered = 1
                missing = (0xC2 <= value < 0xF5) * (
                    1 + (value >= 0xE0) + (value >= 0xF0)
                )
        complete_len = len(data) - buffered if missing else len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer at the end of the stream, treating an incomplete character as malformed."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
