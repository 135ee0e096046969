"""Jobs that compute term frequencies and TF-IDF weights for speeches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.functions.text import tokenize
from rostrum.operators.ranking import top_terms
from rostrum.operators.weights import (
    HASH_BUCKETS,
    bucket_tfidf,
    normalized_tf,
    max_pooled_tfidf,
    collect_term_weights,
    tfidf,
    drop_markers,
)
from rostrum.sources.inputs import Inputs, Location


def speech_term_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Compute term frequencies for each cleaned speech, both raw and normalized by its distinct term count."""
    return normalized_tf(
        Inputs(spark, source).speeches(), ["speech_id"], tokenize("clean_speech")
    )


def speech_tfidf(spark: SparkSession, source: Location) -> DataFrame:
    """Compute TF-IDF weights for each raw speech, using corpus-wide IDF."""
    return drop_markers(
        tfidf(Inputs(spark, source).speeches(), ["speech_id"], tokenize("speech"))
    )


def speech_weight_vectors(spark: SparkSession, source: Location) -> DataFrame:
    """Return one row per raw speech with its sparse TF-IDF vector as arrays of sorted terms and their weights."""
    vectors = collect_term_weights(
        tfidf(Inputs(spark, source).speeches(), ["speech_id"], tokenize("speech")),
        ["speech_id"],
    )
    return vectors.select(
        "speech_id",
        col("terms.term").alias("terms"),
        col("terms.weight").alias("weights"),
    )


def hashed_tfidf(
    spark: SparkSession, source: Location, *, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Compute fixed-size sparse TF-IDF vectors for cleaned speeches, using feature hashing instead of a vocabulary."""
    bucket_weights = bucket_tfidf(
        Inputs(spark, source).speeches(),
        ["speech_id"],
        tokenize("clean_speech"),
        buckets,
    )
    return drop_markers(bucket_weights).select(
        "speech_id", col("term").cast("int").alias("bucket"), "tf", "weight"
    )


def speech_top_terms(
    spark: SparkSession, source: Location, *, n: int = 20
) -> DataFrame:
    """Return each speech's top ``n`` terms by TF-IDF weight, with IDF computed per party."""
    weights = tfidf(
        Inputs(spark, source).speeches(),
        ["speech_id"],
        tokenize("clean_speech"),
        ["political_party"],
    )
    return top_terms(drop_markers(weights), ["speech_id"], n).select(
        "speech_id", "rank", "term", "weight"
    )


def party_term_profiles(spark: SparkSession, source: Location) -> DataFrame:
    """Build party profiles from each term's maximum TF-IDF weight across the party's raw speeches."""
    return drop_markers(
        max_pooled_tfidf(
            Inputs(spark, source).speeches(), ["political_party"], tokenize("speech")
        )
    )
