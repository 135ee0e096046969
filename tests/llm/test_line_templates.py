"""Tests that the template tree replaces variable fields with wildcards and only recurring templates are removed."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, listagg

from rostrum.llm.line_templates import cut_template_lines, find_recurring_templates
from rostrum.sources.small import create_small_table
from tests.llm import brute_force
from tests.llm.corpora import prose
from tests.support.compare import assert_same_rows, get_physical_plan

NAMES = prose("names", 7)
TOWNS = prose("towns", 7)


def make_non_template_lines(doc_id: int) -> list[str]:
    """Return lines that must be kept: unrelated lines sharing a leaf, numeric lines, and a line in only four texts."""
    rare_lines = ["Seen in four texts only"] if doc_id < 4 else []
    return [
        " ".join(["It", "was", *prose(doc_id, 6)]),
        "",
        f"{doc_id} {doc_id + 10}",
        *rare_lines,
    ]


def page(doc_id: int) -> str:
    header = f"Last edited by {NAMES[doc_id]} from {TOWNS[doc_id]}  on {doc_id + 1} May"
    return "\n".join(
        [
            header,
            *make_non_template_lines(doc_id),
            f"{doc_id}:15 visitor #{doc_id} left the page",
            "Back to top",
        ]
    )


@pytest.fixture
def docs(spark):
    duplicates = [(100 + i, "Copied many times\nbut one text") for i in range(9)]
    return create_small_table(
        spark,
        [*((i, page(i)) for i in range(7)), *duplicates],
        "doc_id int, text string",
    )


def test_variable_fields_become_wildcards(docs):
    assert sorted(find_recurring_templates(docs).collect()) == [
        ("<*> visitor <*> left the page", 7, 7, 0),
        ("Back to top", 7, 7, 0),
        ("Last edited by <*> from <*> on <*> May", 7, 7, 0),
    ]


def test_keeps_template_lines_in_first_document(docs):
    cleaned_df = cut_template_lines(docs)
    actual = {row.doc_id: row[1:] for row in cleaned_df.collect()}
    assert actual[0] == (page(0), 0) and actual[108] == (
        "Copied many times\nbut one text",
        0,
    )
    assert all(
        actual[doc_id] == ("\n".join(make_non_template_lines(doc_id)), 3)
        for doc_id in range(1, 7)
    )
    assert "Python" not in get_physical_plan(cleaned_df)


def test_keep_first_false_removes_all_template_lines_without_broadcast(
    docs, tight_budget
):
    actual = {
        row.doc_id: row.text
        for row in cut_template_lines(docs, keep_first=False).collect()
    }
    assert all(
        actual[doc_id] == "\n".join(make_non_template_lines(doc_id))
        for doc_id in range(7)
    )


def make_docs_with_lines(spark, lines: list[str]):
    """Create one document per line, appending a second line to make each document unique."""
    rows = [
        (doc_id, f"{line}\n{' '.join(prose(doc_id, 5))}")
        for doc_id, line in enumerate(lines)
    ]
    return create_small_table(spark, rows, "doc_id int, text string")


LAST_EDITED_LINES = [
    f"Last edited by {NAMES[i]} from {TOWNS[i]} on {i + 1} May" for i in range(7)
]


def test_removes_rare_template_sharing_leaf_with_frequent_line(spark):
    docs = make_docs_with_lines(
        spark,
        [*LAST_EDITED_LINES, *["Last edited pages are listed in the side bar"] * 64],
    )
    unchanged_ids = {
        row.doc_id
        for row in cut_template_lines(docs).collect()
        if not row.n_removed_lines
    }
    assert unchanged_ids == {0, 7}


def test_finds_many_templates_in_one_leaf_among_unrelated_lines(spark):
    templates = [
        "Last edited {} <*> {} <*> {} {} {}".format(*prose(f"form {i}", 5))
        for i in range(15)
    ]
    lines = [
        tmpl.replace("<*>", "{}").format(*prose(f"{tmpl}{i}", 2))
        for tmpl in templates
        for i in range(6)
    ]
    unrelated = [
        " ".join(["Last", "edited", *prose(f"other {i}", 7)]) for i in range(200)
    ]
    actual = find_recurring_templates(
        make_docs_with_lines(spark, [*lines, *unrelated])
    ).collect()
    assert {row.template: row.lines for row in actual} == dict.fromkeys(templates, 6)


def test_fields_become_wildcards_when_values_are_frequent_in_another_template(spark):
    names = prose("more names", 15)
    towns = prose("more towns", 15)
    common_lines = [
        f"Last edited by {name} from {town} on 1 May"
        for name in names
        for town in towns
    ]
    rare_lines = [
        f"Last edited for {names[i]} near {towns[i]} at high noon" for i in range(6)
    ]
    actual = find_recurring_templates(
        make_docs_with_lines(spark, [*common_lines, *rare_lines])
    ).collect()
    assert {row.template: row.lines for row in actual} == {
        "Last edited by <*> from <*> on <*> May": 225,
        "Last edited for <*> near <*> at high noon": 6,
    }


def make_random_line_docs(spark, n_lines: int):
    """Generate documents of about ten distinct lines, each with 4 to 8 independent Zipf-distributed words."""
    rank_expr = "bigint(pow(50000, pmod(xxhash64(id, at), 1000000) / 1e6))"
    words_expr = f"transform(sequence(0, 3 + id % 5), at -> translate(string({rank_expr}), '0123456789', 'abcdefghij'))"
    lines_df = (
        spark.range(n_lines)
        .groupBy(expr(f"array_join({words_expr}, ' ')").alias("line"))
        .agg(F.min("id").alias("id"))
    )
    return lines_df.groupBy(expr("id div 10").alias("doc_id")).agg(
        listagg("line", "\n").alias("text")
    )


def test_finds_only_injected_template_among_a_million_random_lines(spark):
    # "b" is the most frequent word, so these seven lines share a leaf with thousands of others.
    injected_lines = [
        f"b b edited by {name} from {town} today"
        for name, town in zip(NAMES, TOWNS, strict=True)
    ]
    docs = make_random_line_docs(spark, 1_000_000).union(
        make_docs_with_lines(spark, injected_lines)
    )
    assert [row[:3] for row in find_recurring_templates(docs).collect()] == [
        ("b b edited by <*> from <*> today", 7, 7)
    ]


def test_sentences_sharing_only_common_words_do_not_form_template(spark):
    rng = random.Random(1)
    nouns = iter(prose("nouns", 9000))
    sentences = [f"It was the {next(nouns)} of the {next(nouns)}." for _ in range(6)]
    filler = ["the", "the", "of", *[None] * 27]
    unrelated = [
        " ".join(
            ["So", "then", *(rng.choice(filler) or next(nouns) for _ in range(20))]
        )
        for _ in range(400)
    ]
    assert (
        find_recurring_templates(
            make_docs_with_lines(spark, [*sentences, *unrelated])
        ).collect()
        == []
    )


def test_multiple_passes_match_brute_force_and_clean_up_intermediate_files(
    spark, monkeypatch
):
    rng = random.Random(2)
    values = prose("values", 12)
    templates = [
        ["Last", "edited", *rng.sample([*prose(seed, 5), None, None], 7)]
        for seed in range(5)
    ]
    sampled_templates = rng.choices(templates, [81, 27, 9, 3, 1], k=900)
    lines = [
        " ".join(word or rng.choice(values) for word in template)
        for template in sampled_templates
    ]
    docs = make_docs_with_lines(spark, lines)
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        plans.append((Path(path), get_physical_plan(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert_same_rows(
        cut_template_lines(docs).collect(),
        brute_force.strip_template_lines(docs.collect()),
    )
    assert sum(path.name.startswith("template-findings") for path, _ in plans) > 1
    assert [path.name.rpartition("-")[0] for path, _ in plans if path.exists()] == [
        "line-cuts"
    ]
    assert (
        max(plan.count("BroadcastExchange") for _, plan in plans) <= 3
        and plans[-1][1].count("BroadcastEx") == 1
    )
