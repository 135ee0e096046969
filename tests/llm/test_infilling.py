"""Tests that piece tables match plain string slicing and that every infilling transformation is reversible."""

import random

import pytest
from pyspark.sql.functions import array, col, concat, lit

from rostrum.llm import piece_table
from rostrum.llm.infilling import InfillingConfig, fill_in_middle, restore_texts
from rostrum.sources.small import create_small_table
from tests.llm import brute_force
from tests.support.compare import assert_same_rows, get_physical_plan

RNG = random.Random(11)

# These fragments put partial sentinels next to real ones, and characters of varying byte width next to split points.
FRAGMENTS = ["<", "P>", "S", "<M", ">", "ab", " ", "é", "😀", "\n", "\0"]
TEXTS = [
    *("".join(RNG.choices(FRAGMENTS, k=size)) for size in range(60)),
    *["a", "<", "word", None, "", "a <S> b", "@[`{AZaz"] * 20,
]
ROWS = list(enumerate(TEXTS, -5))


@pytest.fixture(scope="module")
def docs(spark):
    return create_small_table(spark, ROWS, "doc_id bigint, text string")


def test_output_matches_string_slicing(docs):
    infilled_df = fill_in_middle(docs)
    actual = infilled_df.select(
        "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"
    ).collect()
    assert_same_rows(
        actual,
        [(doc_id, *brute_force.apply_infilling(doc_id, text)) for doc_id, text in ROWS],
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in actual
    )
    assert (
        "Exchange" not in get_physical_plan(infilled_df)
        and get_physical_plan(infilled_df).count("locate(") == 1
    )


@pytest.mark.parametrize(
    "settings",
    [InfillingConfig(), InfillingConfig(7, 100, 50, ("⟦pre⟧", "⟦middle⟧", "§"))],
    ids=str,
)
def test_restores_text_from_output_and_form_only(docs, settings):
    restored_df = restore_texts(
        fill_in_middle(docs, settings).select("doc_id", "output", "form"), settings
    )
    assert_same_rows(
        restored_df.select("doc_id", "text").collect(),
        [(doc_id, text or "") for doc_id, text in ROWS],
    )


@pytest.mark.parametrize(
    ("unit", "pattern"), [("line", r"[^\n]*\n|[^\n]+"), ("character", r"(?s).")]
)
def test_splits_on_line_or_character_boundaries(docs, unit, pattern):
    restored_df = restore_texts(
        fill_in_middle(docs, InfillingConfig(unit=unit)).drop("text")
    )
    actual = restored_df.select(
        "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output", "text"
    ).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force.apply_infilling(doc_id, text, pattern), text or "")
            for doc_id, text in ROWS
        ],
    )


def test_rejects_unknown_unit():
    with pytest.raises(ValueError, match="unit"):
        InfillingConfig(unit="sentence")


def test_form_distribution_matches_configured_rates(spark):
    docs = spark.range(5000).select(
        col("id").alias("doc_id"), lit("one two").alias("text")
    )
    rates = {
        form: count / 5000
        for form, count in fill_in_middle(docs).groupBy("form").count().collect()
    }
    assert rates == pytest.approx({"plain": 0.1, "spm": 0.18, "psm": 0.72}, abs=0.02)


@pytest.mark.parametrize("sentinels", ["a,a,b", "<a>,a,b", "xy,yz,b", "aa,b,c", ",b,c"])
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="told apart"):
        InfillingConfig(sentinels=tuple(sentinels.split(",")))


def test_piece_table_edits_apply_to_logical_text_not_buffer(spark):
    text = lit("abcdéfgh")
    swapped = piece_table.permute(
        piece_table.split(piece_table.initial_piece_table(text), lit(3)), (1, 0)
    )
    with_sentinel = concat(
        piece_table.split(swapped, lit(7)),
        array(piece_table.piece(piece_table.SENTINELS, 1, 2)),
    )
    edited = piece_table.permute(with_sentinel, (2, 3, 0, 1))
    restored = piece_table.permute(edited, piece_table.invert_permutation((2, 3, 0, 1)))
    readers = (piece_table.render, piece_table.sha256)
    columns = [
        read(table, text, b"#<>") for table in (edited, restored) for read in readers
    ]
    expected = [
        fn(result)
        for result in ("bc<>défgha", "défghabc<>")
        for fn in (str, brute_force.sha256)
    ]
    assert list(spark.range(1).select(*columns).first()) == expected
