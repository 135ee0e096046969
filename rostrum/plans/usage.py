"""Jobs that measure how terms are used across the corpus."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.functions.dates import CRISIS_PERIODS, Periods
from rostrum.functions.text import normalize_tokens, tokenize
from rostrum.operators.corpus import drop_incomplete, with_era
from rostrum.operators.keywords import exclusive_terms
from rostrum.operators.ranking import top_n
from rostrum.operators.usage import (
    compute_core_vocabulary,
    estimate_frequent_terms,
    estimate_length_quantiles,
    compute_period_shift,
    count_rule_hits,
    estimate_vocabulary_sizes,
    find_rising_terms,
)
from rostrum.operators.weights import pooled_term_frequency, drop_markers
from rostrum.sources.inputs import Inputs, Location


def crisis_term_shift(
    spark: SparkSession, source: Location, *, periods: Periods = CRISIS_PERIODS
) -> DataFrame:
    """Compare each term's relative document frequency before and after the 2009 crisis."""
    inputs = Inputs(spark, source)
    return compute_period_shift(
        inputs.speeches(),
        tokenize("clean_speech"),
        inputs.stop_rules("keyword"),
        periods,
    )


def rising_terms(spark: SparkSession, source: Location, *, n: int = 20) -> DataFrame:
    """Return each year's top ``n`` terms by year-over-year gain in relative document frequency."""
    inputs = Inputs(spark, source)
    return find_rising_terms(
        inputs.speeches(), tokenize("clean_speech"), inputs.stop_rules("keyword"), n
    )


def party_exclusive_terms(
    spark: SparkSession, source: Location, *, n: int = 200
) -> DataFrame:
    """Find terms that rank in the top ``n`` by frequency for exactly one party."""
    inputs = Inputs(spark, source)
    group_cols = ["political_party"]
    tokens = normalize_tokens(tokenize("speech"), inputs.stop_rules("topic"))
    counts = drop_markers(pooled_term_frequency(inputs.speeches(), group_cols, tokens))
    top_terms = top_n(
        counts.withColumnRenamed("tf", "occurrences"),
        ["occurrences", "term"],
        n,
        group_cols,
    )
    return (
        exclusive_terms(top_terms)
        .filter("is_exclusive")
        .select("term", *group_cols, "rank", "occurrences")
    )


def party_core_vocabulary(
    spark: SparkSession, source: Location, *, n: int = 5000
) -> DataFrame:
    """Return each party's ``n`` most frequent terms with cumulative token coverage, to choose a vocabulary size."""
    return compute_core_vocabulary(
        Inputs(spark, source).speeches(),
        ["political_party"],
        tokenize("clean_speech"),
        n,
    )


def stop_rule_hits(spark: SparkSession, source: Location) -> DataFrame:
    """Count the tokens and distinct terms each stop rule matches, to identify unused or overly broad rules."""
    inputs = Inputs(spark, source)
    return count_rule_hits(
        inputs.speeches(), tokenize("clean_speech"), inputs.rows("stop_rules")
    )


def approx_vocabulary_sizes(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate each party's distinct term count per era and overall, to choose vocabulary sizes."""
    speeches = with_era(
        drop_incomplete(Inputs(spark, source).speeches(), ["political_party"])
    )
    return estimate_vocabulary_sizes(
        speeches, "political_party", "year_from", tokenize("clean_speech")
    )


def approx_frequent_terms(
    spark: SparkSession, source: Location, *, support: float = 0.002
) -> DataFrame:
    """Estimate each era's most frequent terms with a sketch, to identify stop word candidates."""
    speeches = with_era(Inputs(spark, source).speeches())
    frequent_terms = estimate_frequent_terms(
        speeches, ["year_from"], tokenize("clean_speech"), support
    )
    return frequent_terms.withColumnRenamed("tokens", "era_tokens")


def approx_length_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate speech length quantiles per party, since length differences bias shares and pooled profiles."""
    return estimate_length_quantiles(
        Inputs(spark, source).speeches(), ["political_party"], tokenize("speech")
    )
