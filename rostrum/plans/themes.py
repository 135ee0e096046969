"""Jobs for lexicon-based theme analysis of the raw speeches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, inline, isnotnull

from rostrum.functions.text import tokenize
from rostrum.operators.corpus import sample_corpus, with_day, with_era, with_year
from rostrum.operators.lexicon import expand_lexicon
from rostrum.operators.themes import (
    compute_cooccurrence,
    dominant_theme_index,
    compute_group_share,
    rank_documents_by_theme,
    compute_rolling_share,
    compute_share_lift,
    tag_themes,
    theme_counts,
    rank_keys_by_theme_lift,
)
from rostrum.operators.topics import pivot_topics, topic_counts
from rostrum.plans.records import load_speech_exports
from rostrum.sources.inputs import Inputs, Location
from rostrum.sources.reports import Reports, read_trends, write_trends

# Columns of the daily theme time series. Ties for the dominant theme go to the one listed first.
SERIES_THEMES = ("defence", "economy", "environment", "health")


def speech_themes(spark: SparkSession, source: Location) -> DataFrame:
    """Tag each speech with its themes, counting whole-word and stem matches against the lexicon."""
    inputs = Inputs(spark, source)
    hits = inputs.speeches().select(
        "speech_id", inline(inputs.lexicon().hits(tokenize("speech")))
    )
    return hits.filter(col("stem_hits") > 0)


def theme_participation(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Compute each party's share of the speeches tagged with each theme.

    Writes the ``shares`` table and one CSV per theme under ``themes``, sorted by descending share.
    """
    inputs = Inputs(spark, source)
    reports = Reports(spark, output)
    tagged = tag_themes(inputs.speeches(), inputs.lexicon(), tokenize("speech"))
    shares = reports.table(
        "shares", compute_group_share(tagged, "political_party", ["theme"])
    )
    reports.csv_per(
        "themes", shares, "theme", [desc("participation"), "political_party"]
    )
    return shares


def sampled_theme_participation(
    spark: SparkSession, source: Location, *, fraction: float = 0.5
) -> DataFrame:
    """Estimate each party's theme shares from a random sample of the corpus."""
    inputs = Inputs(spark, source)
    tagged = tag_themes(
        sample_corpus(inputs.speeches(), fraction), inputs.lexicon(), tokenize("speech")
    )
    return compute_group_share(tagged, "political_party", ["theme"]).withColumnRenamed(
        "speeches", "sampled"
    )


def theme_lift(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Compute each party's lift per theme: its share of the theme's speeches divided by its overall share.

    Writes the ``lifts`` table and one CSV per theme under ``themes``, sorted by descending lift.
    """
    inputs = Inputs(spark, source)
    reports = Reports(spark, output)
    counts = theme_counts(
        inputs.speeches(), inputs.lexicon(), tokenize("speech"), ["political_party"]
    )
    lifts = compute_share_lift(counts, "political_party").select(
        "theme", "political_party", "participation", "baseline", "scaled_participation"
    )
    lifts = reports.table("lifts", lifts)
    reports.csv_per(
        "themes", lifts, "theme", [desc("scaled_participation"), "political_party"]
    )
    return lifts


def theme_reports(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Compute each party's overall share of speeches and its share and lift per theme in a single pass.

    Writes the ``lifts`` table, where a null theme denotes the whole corpus. Also writes the ``party_shares``
    CSV and one CSV per theme under ``theme_shares`` and ``theme_lifts``, sorted by descending share or lift.
    """
    inputs = Inputs(spark, source)
    reports = Reports(spark, output)
    party_col = "political_party"
    counts = theme_counts(
        inputs.speeches(), inputs.lexicon(), tokenize("speech"), [party_col]
    )
    lifts = compute_share_lift(counts, party_col, keep_overall=True)
    lifts = reports.table(
        "lifts",
        lifts.select(
            "theme", party_col, "speeches", "participation", "scaled_participation"
        ),
    )

    shares = lifts.drop("scaled_participation")
    has_theme = isnotnull("theme")
    reports.csv(
        "party_shares",
        shares.filter(~has_theme).drop("theme"),
        [desc("participation"), party_col],
    )
    reports.csv_per(
        "theme_shares",
        shares.filter(has_theme),
        "theme",
        [desc("participation"), party_col],
    )
    reports.csv_per(
        "theme_lifts",
        lifts.filter(has_theme),
        "theme",
        [desc("scaled_participation"), party_col],
    )
    return lifts


def full_run_theme_reports(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into ``speeches`` and ``quarantine``, then write ``theme_reports`` to the same output."""
    reports = Reports(spark, output)
    load_speech_exports(spark, source, reports.folder)
    return theme_reports(
        spark,
        replace(Inputs(spark, source).source, corpus=reports.path("speeches")),
        reports.folder,
    )


def yearly_theme_lift_by_stem(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each party's share and lift per theme and year, matching lexicon entries as prefixes."""
    inputs = Inputs(spark, source)
    group_cols = ["sitting_year", "political_party"]
    counts = theme_counts(
        with_year(inputs.speeches()),
        inputs.lexicon(),
        tokenize("speech"),
        group_cols,
        "prefix",
    )
    return compute_share_lift(counts, "political_party", ["sitting_year"]).select(
        "sitting_year",
        "theme",
        "political_party",
        "speeches",
        "participation",
        "scaled_participation",
    )


def theme_leading_members(
    spark: SparkSession, source: Location, *, n: int = 20, min_speeches: int = 3
) -> DataFrame:
    """Return the top ``n`` members by lift for each theme."""
    inputs = Inputs(spark, source)
    counts = theme_counts(
        inputs.speeches(), inputs.lexicon(), tokenize("speech"), ["member_name"]
    )
    return rank_keys_by_theme_lift(counts, "member_name", n, min_speeches)


def theme_cooccurrence(spark: SparkSession, source: Location) -> DataFrame:
    """Compute how often each pair of themes co-occurs in a speech, per era."""
    inputs = Inputs(spark, source)
    return compute_cooccurrence(
        with_era(inputs.speeches()), inputs.lexicon(), tokenize("speech"), ["year_from"]
    )


def theme_rolling_share(
    spark: SparkSession, source: Location, *, days: int = 365
) -> DataFrame:
    """Compute each theme's share of speeches over a rolling window of ``days`` days ending at each sitting."""
    inputs = Inputs(spark, source)
    return compute_rolling_share(
        inputs.speeches(), inputs.lexicon(), tokenize("speech"), days
    )


def theme_top_speeches(
    spark: SparkSession, source: Location, *, n: int = 100
) -> DataFrame:
    """Return the top ``n`` speeches per theme by cosine similarity to the theme's lexicon entries."""
    inputs = Inputs(spark, source)
    return rank_documents_by_theme(
        inputs.speeches(), inputs.lexicon(), tokenize("speech"), n=n
    )


def dominant_theme_trends(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Count each sitting's speeches by dominant theme, write the time series to ``trends`` and read it back."""
    inputs = Inputs(spark, source)
    reports = Reports(spark, output)
    theme_names = [*SERIES_THEMES, "unthemed"]
    dominant_index = dominant_theme_index(
        inputs.lexicon(), tokenize("speech"), SERIES_THEMES
    )
    counts = topic_counts(
        with_day(inputs.speeches()).withColumn("topic_id", dominant_index)
    )
    write_trends(
        pivot_topics(counts, theme_names), reports.path("trends"), reports.mode
    )
    return read_trends(spark, reports.path("trends"), theme_names)


def lexicon_expansion(
    spark: SparkSession, source: Location, *, steps: int = 5, per_step: int = 5
) -> DataFrame:
    """Iteratively expand each theme's lexicon with terms found mostly in the cleaned speeches it already matches."""
    inputs = Inputs(spark, source)
    stop_rules = inputs.stop_rules("keyword")
    return expand_lexicon(
        inputs.speeches(),
        inputs.lexicon(),
        tokenize("clean_speech"),
        stop_rules,
        steps,
        per_step,
    )
