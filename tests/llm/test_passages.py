"""Tests for exact passage matching in benchmark decontamination and substring deduplication."""

import random
import re

from rostrum.llm.decontamination import find_contamination
from rostrum.llm.substrings import cut_repeated_passages
from rostrum.sources.small import create_small_table
from tests.llm import brute_force
from tests.llm.corpora import prose
from tests.support.compare import assert_same_rows, get_physical_plan


def make_repetitive_text(seed: int, n_words: int) -> str:
    """Generate text from a two-word vocabulary to produce many hash ties and overlapping repeats."""
    return " ".join(random.Random(seed).choices("ab", k=n_words))


def test_winnowing_finds_all_windows_when_benchmark_is_too_large_to_broadcast(
    spark, tight_budget
):
    rows = [(seed, make_repetitive_text(seed, 5 * seed)) for seed in range(60)]
    items = [
        (seed, make_repetitive_text(seed, size))
        for seed, size in enumerate((7, 9, 12, 13, 14, 40, 200), 1000)
    ]
    items.append((1, " ".join(prose("large", 2000))))
    docs = create_small_table(spark, rows, "doc_id int, text string")
    actual = find_contamination(
        docs, create_small_table(spark, items, "item_id int, text string")
    ).collect()
    expected = [row[:4] for row in brute_force.contamination(rows, items)]
    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_hit, len(row.item_ids)) for row in actual],
        expected,
    )
    assert all(
        prev.end < curr.start
        for row in actual
        for prev, curr in zip(row.hits, row.hits[1:], strict=False)
    )


def test_short_windows_are_matched_against_original_input_across_blocks(spark):
    rows = [(seed, make_repetitive_text(seed, 3 * seed)) for seed in range(50)]
    deduped_df = cut_repeated_passages(
        create_small_table(spark, rows, "doc_id int, text string"),
        window=11,
        block_bytes=300,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, brute_force.sha256(row.text.strip()))
        for row in deduped_df.collect()
    ]
    assert_same_rows(actual, brute_force.find_duplicate_substrings(rows, 11))


def test_large_corpus_packs_multiple_blocks_per_task(spark, monkeypatch):
    monkeypatch.setattr("rostrum.llm.tally._TASKS_PER_CORE", 0)
    rows = [(seed, make_repetitive_text(seed, 64)) for seed in range(100)]
    deduped_df = cut_repeated_passages(
        create_small_table(spark, rows, "doc_id int, text string"),
        window=11,
        block_bytes=40,
    )
    # The 12,700-byte corpus is split into 318 blocks.
    assert set(
        re.findall(r"hashpartitioning\(\w+#\w+, (\d+)\)", get_physical_plan(deduped_df))
    ) == {"10"}
    actual = [
        (row.doc_id, row.n_words, row.n_removed, brute_force.sha256(row.text.strip()))
        for row in deduped_df.collect()
    ]
    assert_same_rows(actual, brute_force.find_duplicate_substrings(rows, 11))


def test_passage_removal_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (2, " Intro:\n\none twö\tthree four  end\n"),
        (1, "one twö three"),
        (3, None),
    ]
    actual = sorted(
        cut_repeated_passages(
            create_small_table(spark, rows, "doc_id int, text string"), window=3
        ).collect()
    )
    assert [(row.text, row.removed) for row in actual] == [
        ("one twö three", []),
        (" Intro:\n\nfour  end\n", [(1, 4)]),
        (None, []),
    ]
