"""Test that the BPE transducer matches the reference tokenizer and streaming decoding emits complete characters."""

import os
import random
import string
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm.batches import sum_segments
from rostrum.llm.bpe import RANK_FILE, Tokenizer, decode_documents, encode_documents
from rostrum.llm.pieces import SPLIT_PATTERN, pretokenize
from rostrum.llm.transducer import Transducer, Utf8StreamDecoder
from rostrum.sources.small import create_small_table
from tests.llm.brute_force import public_tokenizer

EDGE_CASE_TEXT = st.text("  \n\t  \x1c''stlerdvmé中7²!.\U0001f600́", max_size=14)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_pretokenize_matches_split_pattern(texts):
    pieces, offsets = pretokenize(pa.array(["skipped", *texts])[1:])
    actual = [
        [piece.decode() for piece in pieces[a:b].to_pylist()]
        for a, b in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encode_matches_reference_on_random_texts(rank_file):
    rng = random.Random(2)
    alphabets = [
        string.printable,
        string.ascii_lowercase,
        "ab",
        "-=_*.",
        "01",
        "the ",
        " \n\x1c\x85",
        "αβγ ñ中文한😀",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 200)))
        for alphabet in alphabets
        for _ in range(40)
    ]
    texts += [char * count for char in "a-= 0" for count in (63, 64, 65, 1000)]
    actual = Tokenizer.load(str(Path(os.environ["TOKENIZER_DIR"], rank_file))).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == [
        public_tokenizer(rank_file).encode_ordinary(text) for text in texts
    ]


def test_unicode_character_classes_match_reference(tokenizer):
    # An apostrophe starts a contraction only after a letter, a number or whitespace.
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s".join(chars[start : start + 4096]) + "'s"
        for start in range(0, len(chars), 4096)
    ]
    pieces, offsets = pretokenize(pa.array(texts))
    actual = sum_segments(pieces.to_numpy(zero_copy_only=False) == b"'s", offsets)
    assert actual.tolist() == [
        public_tokenizer().encode_ordinary(text).count(tokenizer.ranks[b"'s"])
        for text in texts
    ]


def test_state_eviction_preserves_token_ids(tokenizer):
    word = "".join(random.Random(4).choices("etaoinshr", k=3000))
    actual = np.frombuffer(
        Transducer(tokenizer.ranks, max_states=10).run(word.encode()), "<u4"
    )
    assert actual.tolist() == public_tokenizer().encode_ordinary(word)


def test_lookahead_is_bounded(tokenizer):
    (_, state), max_lookahead = Transducer(tokenizer.ranks).determinise(b"a"), 0
    for byte in b"a" * 2000 + b"internationalisation" * 100:
        _, state = state[byte]
        max_lookahead = max(max_lookahead, len(state.pending))
    assert max_lookahead < 32


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(list("aé中😀".encode() + b"\xff\xed\xa0")), max_size=4
        ).map(bytes)
    )
)
def test_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.close()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_buffers_incomplete_characters(tokenizer):
    ids = public_tokenizer().encode_ordinary("a😀")
    assert list(tokenizer.stream([token_id] for token_id in ids)) == ["a", "", "😀", ""]


def test_decode_documents_handles_valid_and_invalid_ids(spark, tokenizer):
    docs = create_small_table(
        spark, [(1, "Grüße 😀 " * 3000), (2, None)], "doc_id int, text string"
    )
    encoded_df = encode_documents(docs, tokenizer).select("doc_id", "token_ids")
    invalid_df = create_small_table(
        spark,
        [(3, None), (4, [64, None, -1, 10**6])],
        "doc_id int, token_ids array<int>",
    )
    decoded_df = decode_documents(encoded_df.union(invalid_df), tokenizer).orderBy(
        "doc_id"
    )
    assert [row.text for row in decoded_df.collect()] == [
        "Grüße 😀 " * 3000,
        "",
        "",
        "a���",
    ]
