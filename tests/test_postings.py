"""Tests for nearest-neighbour search over packed document blocks."""

import numpy as np
import pytest

from rostrum.operators import postings
from rostrum.operators.postings import (
    search_blocks,
    make_champion_list_search,
    exhaustively,
    packed,
)
from rostrum.sources.small import create_small_table
from tests.support import plain

_VECTOR_SCHEMA = "id bigint, author bigint, terms array<bigint>, units array<double>"


@pytest.mark.parametrize(
    "search",
    [exhaustively, make_champion_list_search(200, 1, 200)],
    ids=["exhaustive", "widest"],
)
def test_block_search_finds_nearest_neighbours_without_emitting_all_candidates(
    spark, monkeypatch, search
):
    monkeypatch.setattr(postings, "BLOCK_ENTRIES", 700)
    rng = np.random.default_rng(0)
    vectors = [
        plain.unit({int(term): rng.random() for term in rng.zipf(1.3, 12)})
        for _ in range(200)
    ]
    rows = [
        (i, i % 7, list(vector), list(vector.values()))
        for i, vector in enumerate(vectors)
    ]
    vectors_df = create_small_table(
        spark, [*rows, (200, 0, [], []), (201, 1, [-1], [1.0])], _VECTOR_SCHEMA
    )
    with packed(vectors_df) as blocks:
        matches = search_blocks(blocks, blocks, search).collect()

    assert blocks.count > 1 and len(matches) <= 2 * len(vectors) * blocks.count
    best_scores = np.zeros(len(vectors))
    for doc_id, match_id, similarity in matches:
        assert doc_id % 7 != match_id % 7 and similarity == pytest.approx(
            plain.dot(vectors[doc_id], vectors[match_id])
        )
        best_scores[doc_id] = max(best_scores[doc_id], similarity)
    expected = [
        max(plain.dot(vectors[a], vectors[b]) for b in range(200) if a % 7 != b % 7)
        for a in range(200)
    ]
    assert best_scores == pytest.approx(expected)


@pytest.mark.parametrize(
    "search",
    [exhaustively, make_champion_list_search(1, 32, 1)],
    ids=["exhaustive", "narrow"],
)
def test_same_author_documents_are_not_matched(spark, search):
    with packed(
        create_small_table(
            spark, [(1, 0, [5], [1.0]), (2, 0, [5], [1.0])], _VECTOR_SCHEMA
        )
    ) as blocks:
        assert search_blocks(blocks, blocks, search).collect() == []


def test_ties_are_broken_by_highest_id(spark):
    with packed(
        create_small_table(
            spark, [(i, i, [5], [1.0]) for i in range(50)], _VECTOR_SCHEMA
        )
    ) as blocks:
        matches = search_blocks(
            blocks, blocks, make_champion_list_search(1, 8, 4)
        ).collect()
    assert dict(sorted(row[:2] for row in matches)) == dict.fromkeys(range(49), 49) | {
        49: 48
    }
