"""Byte-level BPE encoding and decoding of documents with a pretrained vocabulary."""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8

from rostrum.llm.batches import (
    Fields,
    to_python_list,
    lengths_to_offsets,
    get_string_buffers,
    to_list_array,
    make_text_udf,
)
from rostrum.llm.documents import with_struct_fields
from rostrum.llm.pieces import pretokenize
from rostrum.llm.transducer import ID_BYTES, Transducer, Utf8StreamDecoder

RANK_FILE = "byte_bpe_50k.tiktoken"

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens bigint"
_IDS_PER_STEP = 4096
_REMEMBERED_PIECES, _REMEMBERED_BYTES = 2**18, 64


class _EncodingCache(dict):
    """A bounded cache of packed token ids per pre-token, which avoids re-encoding recently seen short pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._transducer = Transducer(ranks)

    def __missing__(self, piece: bytes) -> bytes:
        packed_ids = self._transducer.run(piece)
        # A rank file may contain tokens that are unreachable by merges. These only match an entire piece.
        if len(packed_ids) > ID_BYTES and piece in self._ranks:
            packed_ids = self._ranks[piece].to_bytes(ID_BYTES, "little")
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _REMEMBERED_BYTES:
            self[piece] = packed_ids
        return packed_ids


class Tokenizer:
    """A byte-level BPE tokenizer defined by a mapping from token bytes to rank. Ranks are also the token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self._encodings: _EncodingCache | None = None
        id_to_token = {rank: token for token, rank in ranks.items()}
        unk_token = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [id_to_token.get(rank, unk_token) for rank in range(max(id_to_token) + 2)],
            pa.binary(),
        )

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line.

        Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``. The file is only needed on the machine submitting the job.
        """
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, one pre-token at a time. Special tokens are treated as plain text."""
        if self._encodings is None:
            self._encodings = _EncodingCache(self.ranks)
        pieces, text_offsets = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        packed_ids = pa.array(
            [
                self._encodings[piece]
                for piece in to_python_list(dict_encoded.dictionary)
            ],
            pa.large_binary(),
        )
        data, byte_offsets = get_string_buffers(packed_ids.take(dict_encoded.indices))
        return to_list_array(data.view("<i4"), byte_offsets[text_offsets] // ID_BYTES)

    def stream(self, id_chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of ids incrementally, yielding only complete characters. Unknown ids decode to U+FFFD."""
        decoder = Utf8StreamDecoder()
        for ids in id_chunks:
            clamped_ids = np.minimum(
                np.asarray(ids).astype(np.uint64), len(self._tokens) - 1
            )
            yield decoder.feed(
                get_string_buffers(self._tokens.take(clamped_ids))[0].tobytes()
            )
        yield decoder.close()

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, in chunks of bounded size."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        chunked_rows = (
            np.split(row, range(_IDS_PER_STEP, len(row), _IDS_PER_STEP))
            for row in np.split(ids, offsets[1:-1])
        )
        return pa.array(
            ["".join(self.stream(id_chunks)) for id_chunks in chunked_rows], pa.string()
        )

    def __reduce__(self):
        """Pickle only the vocabulary. Each task lazily builds the transducer states it needs."""
        return type(self), (self.ranks,)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each text, adding ``token_ids`` and ``n_tokens`` columns without a shuffle.

    Null and empty texts produce no tokens. Long texts and words are encoded in linear time without truncation.
    Merges of equal rank apply left to right. Rows are encoded independently, so null ids and duplicate rows do
    not affect the encoding. Other columns pass through unless overwritten by an output column of the same name.
    Empty input produces empty output.
    """
    return with_struct_fields(
        docs,
        make_text_udf(lambda texts: _encode_batch(texts, tokenizer), _ENCODED_SCHEMA)(
            _valid_text()
        ),
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``text``. Null arrays become empty strings; null or unknown ids become U+FFFD."""

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return encoded.withColumn("text", decode(coalesce("token_ids", array())))


def round_trip(tokenizer: Tokenizer) -> Column:
    """Encode and decode ``text`` in one pass, returning a struct of ``token_ids``, ``n_tokens`` and ``decoded``."""

    def encode_and_decode(texts: pa.Array) -> Fields:
        encoded = _encode_batch(texts, tokenizer)
        return {**encoded, "decoded": tokenizer.decode(encoded["token_ids"])}

    return make_text_udf(encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string")(
        _valid_text()
    )


def _valid_text() -> Column:
    return make_valid_utf8("text")


def _encode_batch(texts: pa.Array, tokenizer: Tokenizer) -> Fields:
    token_ids = tokenizer.encode(texts)
    return {"token_ids": token_ids, "n_tokens": token_ids.value_lengths()}
