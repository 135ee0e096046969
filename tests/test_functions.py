"""Tests for column expressions, using hand-computed cases and a pure Python reference."""

import random
from collections import Counter
from datetime import date

import pytest

from rostrum.functions.dates import (
    era_start_year,
    period_for_year,
    sitting_day,
    sitting_year,
    era_index,
)
from rostrum.functions.matching import StopRules, has_name_parts, matches_any
from rostrum.functions.text import clean_text, count_terms, normalize_tokens, tokenize
from rostrum.functions.vectors import dominant_topic, round_score
from rostrum.sources.inputs import Inputs, Source
from rostrum.sources.small import create_small_table
from tests.support import plain


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each given value of column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture
def greek(spark, tmp_path):
    return Inputs(spark, Source(str(tmp_path), greek_lists=True))


def test_clean_text_merges_adjacent_words_and_keeps_dots(evaluate):
    cases = {
        "tax, debt is up. 42": "taxdebt . 42",
        "Το χρέος, η «φύση»": "χρέος«φύση»",
        "a_b ab1 1ab x+y": "ab ab1 1ab ",
        "𐐀𐐀𐐀a 𐐀𐐀 end": "𐐀𐐀𐐀a end",
        " \n": " \n",
        "": "",
        None: None,
    }
    assert evaluate(clean_text("x"), cases) == list(cases.values())


def test_clean_text_and_tokenize_match_python_reference(evaluate):
    # Synthetic random strings covering the character classes that the rules distinguish.
    rng = random.Random(3)
    alphabet = "aaabΣσάΟ𐐀İ  \t\n\r\v\f ́ __1٣²..,-$\\\"'«😀"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(4000)]
    assert evaluate(clean_text("x"), texts) == [plain.clean(text) for text in texts]
    assert evaluate(tokenize("x"), texts) == [plain.tokens(text) for text in texts]


def test_tokenize_does_not_truncate_long_texts(evaluate):
    texts = ["word " * 300_000 + "last", "a, " * 300_000 + "last", "x" * 1_000_000]
    assert [
        (len(tokens), tokens[-1][:4]) for tokens in evaluate(tokenize("x"), texts)
    ] == [
        (300_001, "last"),
        (1, "last"),
        (1, "xxxx"),
    ]


def test_tokenize_letters_mode(evaluate):
    actual = evaluate(
        tokenize("x", "letters"), ["Το χρέος, η «φύση» 42", "ΟΔΟΣ", "", None]
    )
    assert actual == [["χρέος", "φύση"], ["οδος"], [], []]


def test_tokenize_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="token mode"):
        tokenize("x", "words")


def test_count_terms(evaluate):
    token_lists = [[], ["a"], ["b", "a", "b"], list("mississippi")]
    actual = evaluate(count_terms("x"), token_lists, "array<string>")
    assert [list(map(tuple, terms)) for terms in actual] == [
        sorted(Counter(tokens).items()) for tokens in token_lists
    ]


def test_parses_sitting_year_and_day(evaluate):
    cases = {
        "03/07/1989": (1989, date(1989, 7, 3)),
        "3/7/1989": (1989, date(1989, 7, 3)),
        "29/02/2016": (2016, date(2016, 2, 29)),
        "31/02/2008": (2008, None),
        "3.7.1989": (1989, None),
        "1989-07-03": (None, None),
        "03/07/1989 ": (None, None),
        "03/07/1989\n": (None, None),
        None: (None, None),
    }
    actual = zip(
        evaluate(sitting_year("x"), cases),
        evaluate(sitting_day("x"), cases),
        strict=True,
    )
    assert list(actual) == list(cases.values())


def test_maps_years_to_eras_and_periods(evaluate):
    years = [1988, 1989, 1993, 1994, 2020, None]
    assert evaluate(era_index("x"), years, "int") == [-1, 0, 0, 1, 6, None]
    assert evaluate(era_start_year("x"), years, "int") == [
        1984,
        1989,
        1989,
        1994,
        2019,
        None,
    ]
    periods = evaluate(
        period_for_year("x"), [1999, 2000, 2008, 2009, 2017, 2018], "int"
    )
    assert periods == [None, "before", "before", "after", "after", None]


def test_dominant_topic_breaks_ties_by_lowest_index(evaluate):
    assert evaluate(
        dominant_topic("x"), [[0.2, 0.4, 0.4], [0.5, 0.5]], "array<double>"
    ) == [1, 0]


def test_scores_are_rounded_to_nine_decimals(evaluate):
    low, almost_equal, high = evaluate(
        round_score("x"), [0.3, 0.1 + 0.2, 0.300000002], "double"
    )
    assert low == almost_equal < high


def test_empty_stop_rules_filter_only_short_terms(evaluate):
    assert evaluate(StopRules.of().keeps("x"), ["word", "abc"]) == [True, False]


def test_long_pattern_lists_match_literally(evaluate):
    groups = [(f"({i})", "kim") for i in range(1000)]
    texts = ["kim (999)", "kim 999", "bo (5)"]
    assert evaluate(has_name_parts("x", groups), texts) == [True, False, False]
    assert evaluate(
        matches_any("x", "substring", (part for part, _ in groups)), texts
    ) == [True, False, True]


def test_greek_stop_rules(evaluate, greek):
    keyword_rules = greek.stop_rules("keyword")
    topic_rules = greek.stop_rules("topic")
    assert evaluate(keyword_rules.keeps("x"), ["νομίζω", "ευρώ", "και", "χρέος"]) == [
        False,
        False,
        False,
        True,
    ]
    assert evaluate(
        topic_rules.is_stop("x"), ["υπουργείο", "αριθμός", "άρθρο", "ευρώ"]
    ) == [True, True, True, False]
    assert evaluate(
        normalize_tokens("x", topic_rules),
        [["αυτό.", "....", "χρέος."]],
        "array<string>",
    ) == [["χρέος"]]


def test_greek_lexicon(evaluate, greek):
    lexicon = greek.lexicon()
    token_lists = [["οικονομικός"], ["χρέος", "χρέος", "υγεία"]]
    assert evaluate(lexicon.themes("x"), token_lists, "array<string>") == [
        [],
        ["economy", "health"],
    ]
    assert evaluate(lexicon.themes("x", "prefix"), token_lists, "array<string>") == [
        ["economy"],
        ["economy", "health"],
    ]
