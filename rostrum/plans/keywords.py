"""Jobs that extract keywords for members, parties, sittings and periods from the cleaned speeches."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.functions.dates import CRISIS_PERIODS, Periods
from rostrum.functions.text import tokenize
from rostrum.operators.corpus import (
    filter_contains_any,
    filter_entities,
    with_day,
    with_era,
)
from rostrum.operators.keywords import (
    find_keyword_streaks,
    entity_keywords,
    filter_keyword_stops,
    keyword_drift,
    keyword_shift,
    summarize_keyword_shift,
    voted_keywords,
    yearly_keywords,
)
from rostrum.operators.ranking import top_terms
from rostrum.operators.weights import pooled_tfidf
from rostrum.sources.inputs import Inputs, Location
from rostrum.sources.reports import Reports, write_matrices


def member_keywords(spark: SparkSession, source: Location, *, n: int = 40) -> DataFrame:
    """Return the top TF-IDF terms within each member's own speeches."""
    return entity_keywords(
        Inputs(spark, source).speeches(), "member_name", tokenize("clean_speech"), n
    )


def party_keywords(spark: SparkSession, source: Location, *, n: int = 40) -> DataFrame:
    """Return the top TF-IDF terms within each party's own speeches."""
    return entity_keywords(
        Inputs(spark, source).speeches(), "political_party", tokenize("clean_speech"), n
    )


def member_yearly_keywords(
    spark: SparkSession, source: Location, *, n: int = 50
) -> DataFrame:
    """Return each member's top TF-IDF terms relative to other members in the same year."""
    return yearly_keywords(
        Inputs(spark, source).speeches(), "member_name", tokenize("clean_speech"), n
    )


def party_yearly_keywords(
    spark: SparkSession, source: Location, *, n: int = 50
) -> DataFrame:
    """Return each party's top TF-IDF terms relative to other parties in the same year."""
    return yearly_keywords(
        Inputs(spark, source).speeches(), "political_party", tokenize("clean_speech"), n
    )


def keyword_streaks(spark: SparkSession, source: Location, *, n: int = 50) -> DataFrame:
    """Find terms that remain among a member's keywords for consecutive years."""
    return find_keyword_streaks(
        member_yearly_keywords(spark, source, n=n), "member_name"
    )


def member_keyword_drift(
    spark: SparkSession, source: Location, output: str | None = None, *, n: int = 50
) -> DataFrame:
    """Compute each member's keyword drift as a year-by-year overlap matrix.

    Writes the ``cells`` table and one greyscale matrix file per member under ``matrices``.
    """
    reports = Reports(spark, output)
    speeches = Inputs(spark, source).speeches()
    cells = reports.table(
        "cells", keyword_drift(speeches, "member_name", tokenize("clean_speech"), n)
    )
    write_matrices(cells, "member_name", reports.path("matrices"), reports.mode)
    return cells


def party_keyword_drift(
    spark: SparkSession, source: Location, *, n: int = 50
) -> DataFrame:
    """Compute each party's keyword drift as a year-by-year overlap matrix."""
    return keyword_drift(
        Inputs(spark, source).speeches(), "political_party", tokenize("clean_speech"), n
    )


def sitting_keywords(
    spark: SparkSession, source: Location, *, n: int = 20
) -> DataFrame:
    """Return each sitting day's top TF-IDF terms relative to other days."""
    inputs = Inputs(spark, source)
    weights = pooled_tfidf(
        with_day(inputs.speeches()), ["sitting_day"], tokenize("clean_speech")
    )
    keywords = top_terms(
        filter_keyword_stops(weights, inputs.stop_rules("keyword")), ["sitting_day"], n
    )
    return keywords.select("sitting_day", "rank", "term", "weight")


def era_keyword_votes(
    spark: SparkSession, source: Location, *, votes: int = 20, n: int = 40
) -> DataFrame:
    """Rank the terms in each five-year era by how often they are among a speech's top terms."""
    inputs = Inputs(spark, source)
    rules = inputs.stop_rules("keyword")
    return voted_keywords(
        with_era(inputs.speeches()),
        ["year_from"],
        tokenize("clean_speech"),
        rules,
        votes,
        n,
    )


def party_keyword_shift(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    periods: Periods = CRISIS_PERIODS
) -> DataFrame:
    """Compare each tracked party's keywords before and after the 2009 crisis.

    Writes the ``ranks`` table and a ``lists`` report with each party's two keyword lists and their difference.
    """
    inputs = Inputs(spark, source)
    speeches = filter_entities(
        inputs.speeches(), "political_party", inputs.values("tracked_parties")
    )
    return _report_keyword_shift(
        speeches, "political_party", periods, inputs, Reports(spark, output)
    )


def leader_keyword_shift(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    periods: Periods = CRISIS_PERIODS
) -> DataFrame:
    """Compare each tracked leader's keywords before and after the 2009 crisis.

    Includes only speeches for a tracked party or one of its coalitions. Writes ``ranks`` and ``lists``.
    """
    inputs = Inputs(spark, source)
    speeches = filter_entities(
        inputs.speeches(), "member_name", inputs.values("tracked_leaders")
    )
    speeches = filter_contains_any(
        speeches, "political_party", inputs.values("tracked_parties")
    )
    return _report_keyword_shift(
        speeches, "member_name", periods, inputs, Reports(spark, output)
    )


def _report_keyword_shift(
    speeches: DataFrame, entity: str, periods: Periods, inputs: Inputs, reports: Reports
) -> DataFrame:
    shift = keyword_shift(
        speeches,
        entity,
        tokenize("clean_speech"),
        inputs.stop_rules("keyword"),
        periods,
    )
    shift = reports.table("ranks", shift)
    reports.csv("lists", summarize_keyword_shift(shift, entity), [entity])
    return shift
