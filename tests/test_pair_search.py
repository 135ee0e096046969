"""Tests that the pruned pair search meets its quality guarantee against brute force while scoring few pairs."""

import math
import random

import numpy as np
import pytest

from rostrum.operators.cosine import TermVectors
from rostrum.operators.pair_search import BucketingConfig, search_closest_pairs
from rostrum.operators.shortlist import build_shortlist
from rostrum.session import run_concurrently
from rostrum.sources.small import create_small_table
from tests.support import plain


def make_zipf_members(
    num_members: int, num_tokens: int, vocab_size: int, seed: int
) -> dict[str, list[str]]:
    """Generate members whose tokens follow the same Zipf distribution, so no pair is distinctly similar."""
    weights = 1 / np.arange(1, vocab_size + 1)
    term_ids = np.random.default_rng(seed).choice(
        vocab_size, (num_members, num_tokens), p=weights / weights.sum()
    )
    return {f"m{i:04}": [f"w{term}" for term in row] for i, row in enumerate(term_ids)}


def circles() -> dict[str, list[str]]:
    rng = random.Random(5)
    return {
        f"m{i}": [f"c{i % 150}w{rng.randrange(40)}" for _ in range(30)]
        + [f"w{rng.randrange(300)}" for _ in range(20)]
        for i in range(700)
    }


def make_weakly_similar_members() -> dict[str, list[str]]:
    rng = random.Random(6)
    members = {
        f"m{i:04}": [f"w{rng.randrange(200_000)}" for _ in range(100)]
        for i in range(4097)
    }
    for member_a, member_b in PLANTED_PAIRS:
        members[member_a][:12] = members[member_b][:12]
    return members


def make_small_vocabulary_members() -> dict[str, list[str]]:
    rng = random.Random(7)
    return {f"m{i}": [f"w{rng.randrange(150)}" for _ in range(30)] for i in range(300)}


PLANTED_PAIRS = {(f"m{2 * pair + 1:04}", f"m{2 * pair:04}") for pair in range(100)}
DUPLICATE_MEMBERS = {f"copy {i}": ["w3", "w7", "w7", "w40"] for i in range(150)}

# Each case is (members, number of pairs to return, quality target, bucketing config).
CASES = {
    "thousands": (
        make_zipf_members(3000, 200, 20_000, 1),
        100,
        0.95,
        BucketingConfig(),
    ),
    "exact": (
        make_zipf_members(200, 60, 2000, 2),
        30,
        1.0,
        BucketingConfig(buckets=32, growth=4, partners=3),
    ),
    "loose bounds": (
        make_small_vocabulary_members(),
        10,
        0.95,
        BucketingConfig(buckets=4, growth=64),
    ),
    "faint": (make_weakly_similar_members(), 100, 0.95, BucketingConfig()),
    "circles": (circles(), 10, 0.95, BucketingConfig(buckets=32)),
    "copies": (
        make_zipf_members(300, 40, 900, 3) | DUPLICATE_MEMBERS | {"silent": []},
        100,
        1.0,
        BucketingConfig(buckets=16),
    ),
}


@pytest.fixture(scope="module")
def searches(spark):
    def run_search(name: str) -> tuple[list, int]:
        members, *settings = CASES[name]
        members_df = create_small_table(
            spark, members.items(), "name string, tokens array<string>"
        )
        result = search_closest_pairs(
            TermVectors.pooled(members_df, "name", "tokens"), *settings
        )
        return (
            sorted(
                result.pairs.select("rank", "entity", "partner", "similarity").collect()
            ),
            result.scored,
        )

    return dict(zip(CASES, run_concurrently(spark, run_search, CASES), strict=True))


def compute_cosine_matrix(members: dict[str, list[str]]) -> np.ndarray:
    """Compute the full cosine similarity matrix term by term, with members sorted by name."""
    inverted_index, weights = {}, plain.tfidf(members)
    for member_index, name in enumerate(sorted(members)):
        for term, unit_weight in plain.unit(weights[name]).items():
            inverted_index.setdefault(term, {})[member_index] = unit_weight
    cosines = np.zeros((len(members), len(members)))
    for postings in inverted_index.values():
        cosines[np.ix_(list(postings), list(postings))] += np.outer(
            list(postings.values()), list(postings.values())
        )
    return cosines


@pytest.mark.parametrize("name", CASES)
def test_similarity_meets_quality_target_at_every_rank(searches, name):
    (members, n, quality, _), (pairs, _) = CASES[name], searches[name]
    cosines = compute_cosine_matrix(members)
    indices = {member: i for i, member in enumerate(sorted(members))}
    best_scores = np.sort(np.partition(np.tril(cosines, -1), -n, axis=None)[-n:])[::-1]
    assert [row.rank for row in pairs] == list(range(1, n + 1)) and len(
        {row[1:3] for row in pairs}
    ) == n
    assert pairs == sorted(
        pairs, key=lambda row: (round(row.similarity, 9), *row[1:3]), reverse=True
    )
    for (_, entity, partner, similarity), best_score in zip(
        pairs, best_scores, strict=True
    ):
        assert entity > partner and similarity == pytest.approx(
            cosines[indices[entity], indices[partner]]
        )
        assert similarity >= quality * best_score - 1e-8


@pytest.mark.parametrize("name", ["thousands", "faint", "copies"])
def test_few_pairs_are_scored(searches, name):
    assert searches[name][1] <= 0.005 * math.comb(len(CASES[name][0]), 2)


def test_shortlist_contains_only_members_of_planted_pairs(spark):
    members_df = create_small_table(
        spark, CASES["faint"][0].items(), "name string, tokens array<string>"
    )
    shortlist_df = build_shortlist(
        TermVectors.pooled(members_df, "name", "tokens"), n=100, quality=0.95
    ).entities
    assert {row.name for row in shortlist_df.collect()} == {
        name for pair in PLANTED_PAIRS for name in pair
    }


def test_finds_weakly_similar_pairs_among_thousands_of_members(searches):
    assert {row[1:3] for row in searches["faint"][0]} == PLANTED_PAIRS


def test_loose_bounds_fall_back_to_exhaustive_comparison(searches):
    # The candidate lists from this case's two rounds can cover only a ninth of the pairs.
    assert searches["loose bounds"][1] > math.comb(300, 2) / 2
