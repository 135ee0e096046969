"""Token counts derived from BPE merges match the reference tokenizer."""

import json
import os
import random
import string
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm.bpe import Tokenizer
from rostrum.llm.pieces import SPLIT_PATTERN, pretokenize
from rostrum.llm.token_counts import TokenCounter, count_tokens
from rostrum.sources.small import create_small_table
from tests.llm.brute_force import counting_tokenizer, token_count

FRAGMENTS = [
    "<|endoftext|>",
    "<|endoftext|",
    " ",
    "  ",
    "'s",
    "aaa",
    *"\n\x85\xa0'aé中7😀",
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load()


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_special_token_counts_as_one_and_ends_preceding_pretoken(counter, texts):
    assert counter.count(pa.array(["skipped", *texts])[1:]).tolist() == list(
        map(token_count, texts)
    )


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(12)
    alphabets = [
        string.printable,
        string.ascii_lowercase,
        "ab",
        "-=_*.",
        "01",
        "the ",
        "αβγ ñ中文한😀\0\xad",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 300)))
        for alphabet in alphabets
        for _ in range(40)
    ]
    return texts + [
        char * count for char in "a-= 0" for count in (3, 63, 64, 65, 20_001)
    ]


def reference_token_counts(ranks: dict[bytes, int], texts: list[str]) -> list[int]:
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [len(encoding.encode_ordinary(text)) for text in texts]


def test_counts_match_reference_for_random_texts_and_repeated_characters(
    counter, random_texts
):
    assert counter.count(pa.array(random_texts)).tolist() == list(
        map(token_count, random_texts)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_counts_match_tiktoken(name, random_texts):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    ranks = Tokenizer.load(path).ranks
    texts = [
        *random_texts,
        *FRAGMENTS,
        *(token.decode(errors="ignore") for token in ranks),
    ]
    assert TokenCounter.load(path).count(
        pa.array(texts)
    ).tolist() == reference_token_counts(ranks, texts)


def test_ranks_merge_any_split_and_unmergeable_tokens_match_only_whole_pretokens(spark):
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"abc", b"xyz"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["abcabc", "xyz", "xyzxyz"]
    docs = create_small_table(spark, list(enumerate(texts)), "doc_id int, text string")
    actual = sorted(count_tokens(docs, TokenCounter.of_ranks(ranks)).collect())
    assert (
        [row.n_tokens for row in actual]
        == reference_token_counts(ranks, texts)
        == [2, 1, 6]
    )


def test_pretokenization_matches_reference_for_every_character():
    # Each character class groups with a different number of the surrounding characters.
    chars = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if not 0xD800 <= code < 0xE000 and code < 0x40000
    ]
    texts = [
        "".join(f"a{char}a1{char}!\n" for char in chars[start : start + 512])
        for start in range(0, len(chars), 512)
    ]
    _, offsets = pretokenize(pa.array(texts))
    pre_tokenizer = counting_tokenizer().pre_tokenizer
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(pre_tokenizer.pre_tokenize_str(text)) for text in texts
    ]


def test_unlisted_pair_is_not_merged_even_if_result_is_in_vocabulary(tmp_path):
    config = json.loads(counting_tokenizer().to_str())
    merges = [["b", "c"], ["a", "b"], ["ab", "c"]]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    config |= {
        "added_tokens": [],
        "model": config["model"] | {"vocab": vocabulary, "merges": merges},
    }
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    assert tokenizers.Tokenizer.from_str(json.dumps(config)).encode("abc").tokens == [
        "a",
        "bc",
    ]
    assert TokenCounter.load(str(tmp_path / "tiny.json")).count(
        pa.array(["abc", "abab"])
    ).tolist() == [2, 2]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_token_limit_is_inclusive(spark, counter):
    docs = create_small_table(
        spark,
        [(1, " a" * 512), (2, " a" * 513), (3, None), (4, "é")],
        "doc_id int, text string",
    )
    actual = count_tokens(docs, counter).drop("text").collect()
    assert sorted(actual) == [
        (1, 1024, 512, False),
        (2, 1026, 513, True),
        (3, 0, 0, False),
        (4, 2, 1, False),
    ]
