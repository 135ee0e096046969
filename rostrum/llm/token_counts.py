"""Count document tokens with a pretrained byte-level BPE tokenizer, without materializing the tokens.

The bytes of each pretokenized piece form a doubly linked list, with adjacent pairs in a min-heap keyed by rank.
The lowest-ranked pair is merged until none remain. The token count is the byte count minus the number of merges.
"""

import json
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from rostrum.llm.batches import (
    Fields,
    to_python_list,
    lengths_to_offsets,
    sum_segments,
    make_text_udf,
)
from rostrum.llm.bpe import Tokenizer
from rostrum.llm.documents import with_struct_fields
from rostrum.llm.pieces import pretokenize

TOKENIZER_FILE = "byte_bpe_50k.json"

_REMEMBERED_PIECES, _REMEMBERED_BYTES = 2**18, 64

# Pack two integers into one, which is faster to hash and compare than a tuple.
_SHIFT = 32
_LOW_MASK = 2**_SHIFT - 1

# Marks nodes removed by a merge and the end of the list. No pair containing it has a rank.
_SENTINEL = _LOW_MASK


@dataclass(frozen=True, eq=False)
class TokenCounter:
    """Counts tokens using a tokenizer's ``merges``. Each ``special`` string always counts as one token.

    Each row of ``merges`` is (left symbol, right symbol, merged symbol, rank). Symbols below 256 are raw bytes.
    ``unbuilt`` holds the tokens that are unreachable through merges, which only match an entire piece.
    """

    merges: np.ndarray
    special: Sequence[str] = ()
    unbuilt: frozenset[bytes] = frozenset()

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` or ``tiktoken`` file, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver. Tokenizers whose counts would differ from plain byte-level BPE
        are rejected. A ``.tiktoken`` file stores no split pattern, so it must have been built for ``SPLIT_PATTERN``.
        """
        source = Path(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        if source.suffix == ".tiktoken":
            return cls.of_ranks(Tokenizer.load(path).ranks)
        config = json.loads(source.read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{source} is not a plain byte-level BPE tokenizer")
        symbols, merges = _build_byte_decoder(), []
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merges.append(
                [
                    *(
                        symbols.setdefault(token, len(symbols))
                        for token in (left, right, left + right)
                    ),
                    rank,
                ]
            )
        return cls(
            np.array(merges, np.int32).reshape(-1, 4),
            [token["content"] for token in config["added_tokens"]],
        )

    @classmethod
    def of_ranks(cls, ranks: Mapping[bytes, int]) -> Self:
        """Build a ``tiktoken``-compatible counter: any adjacent pair that forms a token merges at that token's rank."""
        symbols = {
            token: token[0] if len(token) == 1 else 256 + rank
            for token, rank in ranks.items()
        }
        merges = [
            (symbols[token[:split]], symbols[token[split:]], symbols[token], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in symbols and token[split:] in symbols
        ]
        counter = cls(np.array(merges, np.int32).reshape(-1, 4))
        return cls(
            counter.merges,
            (),
            frozenset(
                token for token in ranks if len(token) - counter.merges_in(token) > 1
            ),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        if not self.special:
            return self._count_ordinary(texts)
        longest_first = sorted(self.special, key=len, reverse=True)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, longest_first))
        )
        lengths = segments.value_lengths().to_numpy()
        return (
            sum_segments(
                self._count_ordinary(segments.flatten()), lengths_to_offsets(lengths)
            )
            + lengths
            - 1
        )

    def merges_in(self, piece: bytes) -> int:
        """Count the merges applied to ``piece`` in O(n log n) time. Rank ties go to the leftmost pair."""
        if piece in self.unbuilt:
            return len(piece) - 1
        get_rank, symbol_by_rank = self._rules
        symbols = [*piece, _SENTINEL]
        next_node = list(range(1, len(piece) + 2))
        prev_node = list(range(-1, len(piece)))
        ranks = (get_rank(left << _SHIFT | right) for left, right in pairwise(piece))
        heap = [
            rank << _SHIFT | node for node, rank in enumerate(ranks) if rank is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            entry = heappop(heap)
            rank, node = entry >> _SHIFT, entry & _LOW_MASK
            successor = next_node[node]
            # An entry is stale if either of its nodes has been merged since it was pushed.
            if get_rank(symbols[node] << _SHIFT | symbols[successor]) != rank:
                continue
            num_merges += 1
            symbol, left, right = (
                symbol_by_rank[rank],
                prev_node[node],
                next_node[successor],
            )
            symbols[node], symbols[successor] = symbol, _SENTINEL
            next_node[node], prev_node[right] = right, node
            if (rank := get_rank(symbols[left] << _SHIFT | symbol)) is not None:
                heappush(heap, rank << _SHIFT | left)
            if (rank := get_rank(symbol << _SHIFT | symbols[right])) is not None:
                heappush(heap, rank << _SHIFT | node)
        return num_merges

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pieces, bounds = pretokenize(texts)
        encoded = pieces.dictionary_encode()
        cached_merges_in = self._remembered
        token_counts = [
            len(piece)
            - (
                cached_merges_in(piece)
                if len(piece) <= _REMEMBERED_BYTES
                else self.merges_in(piece)
            )
            for piece in to_python_list(encoded.dictionary)
        ]
        return sum_segments(
            np.array(token_counts, np.int64)[encoded.indices.to_numpy()], bounds
        )

    @cached_property
    def _rules(self):
        left, right, symbols, ranks = self.merges.astype(np.int64).T
        symbol_by_rank = np.zeros(ranks.max(initial=0) + 1, np.int64)
        symbol_by_rank[ranks] = symbols
        return (
            dict(
                zip((left << _SHIFT | right).tolist(), ranks.tolist(), strict=True)
            ).get,
            symbol_by_rank.tolist(),
        )

    @cached_property
    def _remembered(self):
        return lru_cache(_REMEMBERED_PIECES)(
            TokenCounter(self.merges, (), self.unbuilt).merges_in
        )

    def __reduce__(self):
        """Pickle only the dataclass fields. Each task rebuilds its own lookup tables and cache."""
        return type(self), (self.merges, self.special, self.unbuilt)


def count_tokens(
    docs: DataFrame, counter: TokenCounter, max_tokens: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``max_tokens`` tokens). Requires no shuffle.

    No BOS or EOS token is added. Null and empty texts have zero tokens, and long texts and words are counted
    in full. Rows are counted independently, so null ids and duplicate rows do not affect the result. Other
    columns are preserved unless they share an output column's name. Empty input produces empty output.
    """

    def count_batch(texts: pa.Array) -> Fields:
        token_counts = counter.count(texts)
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": token_counts,
            "over_limit": token_counts > max_tokens,
        }

    count_udf = make_text_udf(
        count_batch, "n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
    return with_struct_fields(docs, count_udf(make_valid_utf8("text")))


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of the byte-level BPE alphabet to its byte value.

    Visible Latin-1 characters map to themselves. The remaining bytes use consecutive code points from 256.
    """
    extra_code_points = count(256)
    is_visible = [
        chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
    ]
    return {
        chr(byte if is_visible[byte] else next(extra_code_points)): byte
        for byte in range(256)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (model["type"], pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)
