"""Tests that approximate jobs stay within their stated error bounds of a brute-force result."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rostrum.functions.text import tokenize
from rostrum.operators import neighbours
from rostrum.operators.corpus import sample_corpus
from rostrum.operators.neighbours import SearchWidth, find_approx_nearest_documents
from rostrum.operators.weights import tfidf
from rostrum.plans import corpus, similarity, usage
from rostrum.sources.inputs import Inputs
from rostrum.sources.small import create_small_table
from tests.support import plain


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def pooled(speeches, key) -> dict[object, list[str]]:
    groups = defaultdict(list)
    for speech in speeches:
        groups[key(speech)] += speech["tokens"]
    return groups


def assert_near_optimal_pairs(pairs: list[tuple], documents: dict, n: int) -> None:
    """Assert that ``pairs`` has exact cosines in rank order, summing to at least 95% of the optimal total."""
    unit_vectors = {
        name: plain.unit(vector) for name, vector in plain.tfidf(documents).items()
    }
    cosines = {
        (b, a): plain.dot(unit_vectors[a], unit_vectors[b])
        for a, b in combinations(sorted(unit_vectors), 2)
    }
    assert [row[0] for row in pairs] == list(range(1, len(pairs) + 1)) and len(
        pairs
    ) <= n
    assert all(0 < score == pytest.approx(cosines[a, b]) for _, a, b, score in pairs)
    assert pairs == sorted(
        pairs, key=lambda row: (round(row[3], 9), row[1], row[2]), reverse=True
    )
    assert sum(row[3] for row in pairs) >= 0.95 * sum(sorted(cosines.values())[-n:])


def check_and_score_related_rows(rows, folder: str) -> float:
    """Validate each row and return the ratio of the total similarity to the optimal total."""
    speeches = plain.usable_speeches(folder)
    authors = {speech["speech_id"]: speech["member_name"] for speech in speeches}
    weights = plain.tfidf(
        {speech["speech_id"]: speech["tokens"] for speech in speeches}
    )
    vectors = {
        speech_id: plain.unit(vector)
        for speech_id, vector in weights.items()
        if len(vector) >= 20
    }
    assert len({row.speech_id for row in rows}) == len(rows)
    for speech_id, related_id, score in rows:
        assert authors[speech_id] != authors[related_id]
        assert (
            0
            < score
            == pytest.approx(plain.dot(vectors[speech_id], vectors[related_id]))
        )
    best_scores = (
        max(
            plain.dot(vectors[a], vectors[b])
            for b in vectors
            if authors[a] != authors[b]
        )
        for a in vectors
    )
    return sum(row.similarity for row in rows) / sum(best_scores)


def test_vocabulary_sizes(spark, folder):
    speeches = plain.usable_speeches(folder)
    speeches = [
        row
        for row in speeches
        if row["political_party"] is not None and plain.era_of(row) is not None
    ]
    groups = pooled(speeches, lambda row: (row["political_party"], plain.era_of(row)))
    groups |= pooled(speeches, lambda row: (row["political_party"], None))
    rows = usage.approx_vocabulary_sizes(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for row in rows:
        assert row.tokens == len(groups[row[:2]])
        assert row.distinct_terms == pytest.approx(len(set(groups[row[:2]])), rel=0.05)


def test_frequent_terms(spark, folder):
    era_tokens = pooled(plain.usable_speeches(folder), plain.era_of)
    counts = Counter(
        (era, term)
        for era, tokens in era_tokens.items()
        if era is not None
        for term in tokens
    )
    rows = usage.approx_frequent_terms(spark, folder).collect()
    assert {row[:2] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.002 * len(era_tokens[key[0]])
    }
    for row in rows:
        assert row.era_tokens == len(era_tokens[row.year_from])
        assert counts[row[:2]] >= 0.001 * row.era_tokens
        assert abs(row.occurrences - counts[row[:2]]) <= 0.0005 * row.era_tokens


def test_length_quantiles(spark, folder):
    lengths_by_party = defaultdict(list)
    for speech in plain.usable_speeches(folder, "speech"):
        lengths_by_party[speech["political_party"]].append(len(speech["tokens"]))
    rows = usage.approx_length_quantiles(spark, folder).collect()
    assert len(rows) == len(lengths_by_party)
    for row in rows:
        lengths = lengths_by_party[row.political_party]
        assert (row.speeches, row.longest) == (len(lengths), max(lengths))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in lengths
            assert sum(length <= value for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)
            assert sum(length < value for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)


def test_member_pairs(spark, folder):
    pairs = sorted(similarity.approx_member_similarity(spark, folder).collect())
    assert_near_optimal_pairs(
        pairs,
        pooled(plain.usable_speeches(folder), lambda row: row["member_name"]),
        100,
    )


def test_related_speeches(spark, folder):
    assert (
        check_and_score_related_rows(
            similarity.approx_related_speeches(spark, folder).collect(), folder
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_exact_search_finds_every_nearest_neighbour(spark, request, tables):
    folder = request.getfixturevalue(tables)
    related = similarity.approx_related_speeches(spark, folder, exact=True).collect()
    assert check_and_score_related_rows(related, folder) == pytest.approx(1)


def test_search_widens_to_meet_quality_target(spark, small):
    weights = tfidf(
        Inputs(spark, small).speeches(),
        ["speech_id", "member_name"],
        tokenize("clean_speech"),
    )
    related = find_approx_nearest_documents(
        weights, "speech_id", "member_name", quality=0.999, width=SearchWidth(1, 1)
    )
    assert check_and_score_related_rows(related.collect(), small) >= 0.999


def test_widened_search_skips_documents_with_close_neighbours(
    spark, medium, monkeypatch
):
    query_counts, original = [], neighbours._finalists
    monkeypatch.setattr(
        neighbours,
        "_finalists",
        lambda *args: query_counts.append(args[0].count()) or original(*args),
    )
    weights = tfidf(
        Inputs(spark, medium).speeches(),
        ["speech_id", "member_name"],
        tokenize("clean_speech"),
    )
    related = find_approx_nearest_documents(
        weights, "speech_id", "member_name", quality=0.96, width=SearchWidth(1, 1)
    )
    assert check_and_score_related_rows(related.collect(), medium) >= 0.94
    assert len(query_counts) > 1 and max(query_counts[1:]) < query_counts[0]


def test_same_author_duplicates_do_not_mask_nearest_neighbour(spark):
    words = [f"word{i}" for i in range(20)]
    rows = [(i, "chair", words) for i in range(500)] + [
        (500, "kim", [*words, "aside"]),
        (501, "bo", []),
    ]
    documents = create_small_table(
        spark, rows, "id bigint, name string, tokens array<string>"
    )
    related = find_approx_nearest_documents(
        tfidf(documents, ["id", "name"], "tokens"), "id", "name", quality=0
    ).collect()
    assert Counter(row.related_id for row in related)[500] == 500


def test_sample_contains_about_half_of_each_group(spark, medium):
    records = plain.read_rows(medium, "speeches")
    sampled_rows = corpus.sample_speeches(spark, medium).collect()
    for column in ("member_name", "political_party", "sitting_date"):
        sampled_counts = Counter(row[column] for row in sampled_rows)
        for value, count in Counter(record[column] for record in records).items():
            assert abs(sampled_counts[value] - count / 2) <= 3 * math.sqrt(count)


def test_sampling_is_independent_of_partitioning_and_other_rows(spark):
    full_sample = {
        row.id for row in sample_corpus(spark.range(-500, 500), key="id").collect()
    }
    subset_sample = {
        row.id
        for row in sample_corpus(spark.range(500).repartition(7), key="id").collect()
    }
    assert subset_sample == {row_id for row_id in full_sample if row_id >= 0}
