"""Tests for term tables, TF-IDF and the underlying lookup join."""

import math
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql.functions import col, when

from rostrum.operators.lookup import LookupTable
from rostrum.operators.weights import max_pool, max_pooled_tfidf, tfidf, drop_markers
from rostrum.plans import keywords, keywords_sql, weights, weights_sql
from rostrum.sources.small import collect_bounded, create_small_table
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)


@pytest.fixture
def documents(spark):
    rows = [
        (1, "x", ["debt", "tax", "tax", "army"]),
        (2, "x", ["tax"]),
        (3, None, ["tax", "army"]),
        (4, "y", []),
    ]
    return create_small_table(
        spark, rows, "doc int, party string, tokens array<string>"
    )


def murmur3(data: bytes, state: int = 42) -> int:
    """Return the 32-bit x86 MurmurHash3 of `data`, using `state` as the seed."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) % 2**32

    for offset in range(0, len(data), 4):
        block = data[offset : offset + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 % 2**32, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier % 2**32
    return state


def test_empty_documents_count_toward_idf(documents):
    def get_first_doc_weights(df):
        rows = drop_markers(tfidf(df, ["doc"], "tokens")).filter("doc = 1").collect()
        return {row.term: row.weight for row in rows}

    assert get_first_doc_weights(documents.filter("doc < 4")) == pytest.approx(
        {"tax": 0, "army": math.log(4 / 3), "debt": math.log(2)}
    )
    assert get_first_doc_weights(documents)["tax"] == pytest.approx(2 * math.log(5 / 4))


def test_tfidf_matches_mllib(documents):
    cv_model = CountVectorizer(inputCol="tokens", outputCol="counts").fit(documents)
    counts_df = cv_model.transform(documents)
    rows = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(counts_df)
        .transform(counts_df)
        .collect()
    )
    expected = [
        (row.doc, cv_model.vocabulary[i], row.weights[int(i)])
        for row in rows
        for i in row.counts.indices
    ]
    actual_df = drop_markers(tfidf(documents, ["doc"], "tokens")).select(
        "doc", "term", "weight"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_max_pooled_tfidf_matches_pooling_after_tfidf(documents):
    expected_df = max_pool(tfidf(documents, ["party"], "tokens"), ["party"])
    assert_same_rows(
        max_pooled_tfidf(documents, ["party"], "tokens").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("buckets", [2**18, 16])
def test_hashed_tfidf_matches_brute_force(spark, awkward, buckets):
    assert murmur3(b"tax") % 2**18 == 184523
    hashed_tokens = {
        speech["speech_id"]: [
            murmur3(token.encode()) % buckets for token in speech["tokens"]
        ]
        for speech in plain.usable_speeches(awkward)
    }
    bucket_counts = {
        speech_id: Counter(bucket_ids)
        for speech_id, bucket_ids in hashed_tokens.items()
    }
    expected = [
        (speech_id, bucket, bucket_counts[speech_id][bucket], weight)
        for speech_id, vector in plain.tfidf(hashed_tokens).items()
        for bucket, weight in vector.items()
    ]
    assert_same_rows(
        weights.hashed_tfidf(spark, awkward, buckets=buckets).collect(), expected
    )


def test_weights_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward, tight_budget
):
    actual_df = weights.speech_top_terms(spark, awkward)
    assert "SortMergeJoin" in get_physical_plan(actual_df)
    assert_matches_sql(actual_df, awkward, weights_sql.SPEECH_TOP_TERMS)


def test_pooled_weights_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward, tight_budget
):
    assert_matches_sql(
        weights.party_term_profiles(spark, awkward),
        awkward,
        weights_sql.PARTY_TERM_PROFILES,
    )
    assert_matches_sql(
        keywords.member_yearly_keywords(spark, awkward),
        awkward,
        keywords_sql.MEMBER_YEARLY_KEYWORDS,
    )


def test_large_lookup_broadcasts_only_hot_keys(spark, tight_budget):
    join_key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    facts_df = spark.range(3000).withColumn("key", join_key)
    lookup = LookupTable.of(facts_df.groupBy("key").count(), ["key"], "count")

    assert not lookup.fits
    assert {row.key for row in lookup.hot.collect()} == {"hot", None}
    assert Counter(row["count"] for row in lookup.attach(facts_df).collect()) == {
        1000: 2000,
        1: 1000,
    }


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="at most 4 rows of numbers"):
        collect_bounded(spark.range(5), 4, "numbers")
