"""Iterative expansion of a theme lexicon using the speeches it already matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    broadcast,
    col,
    explode,
    size,
    when,
)

from rostrum.functions.columns import bind_once
from rostrum.functions.matching import Lexicon, StopRules
from rostrum.operators.ranking import top_n
from rostrum.operators.weights import pooled_term_frequency
from rostrum.sources.scratch import stage
from rostrum.sources.small import create_small_table

MIN_MATCHING_SPEECHES = 3

_ADDED_TERMS_SCHEMA = (
    "theme string, term string, round_no int, marked_speeches bigint, doc_freq bigint"
)


def expand_lexicon(
    speeches: DataFrame,
    lexicon: Lexicon,
    tokens: Column,
    rules: StopRules,
    max_rounds: int = 5,
    terms_per_round: int = 5,
) -> DataFrame:
    """Return the terms added to each theme, with the round (``round_no``) that added them.

    Each round matches the speeches containing a current lexicon entry. A term qualifies if it occurs in at least
    three matched speeches and these make up at least two thirds of its document frequency. The terms with the
    most matches are added. The corpus is tokenised once, and each round counts only newly matched speeches.
    """
    speech_terms = stage(
        speeches.select(array_distinct(tokens).alias("terms")), "distinct-terms"
    )
    doc_freqs = pooled_term_frequency(speech_terms, [], "terms").withColumnRenamed(
        "tf", "doc_freq"
    )
    frequent_terms = stage(
        doc_freqs.filter(col("doc_freq") >= MIN_MATCHING_SPEECHES), "frequencies"
    )
    eligible_terms = frequent_terms.filter(rules.keeps("term"))

    additions = []
    counts = None
    seen_entries = []
    new_entries = lexicon.rows
    for round_no in range(1, max_rounds + 1):
        new_counts = _count_newly_matched_speeches(
            speech_terms, Lexicon.of(seen_entries), Lexicon.of(new_entries)
        ).join(eligible_terms, "term")
        if counts is not None:
            grouped_counts = new_counts.unionByName(counts).groupBy(
                "theme", "term", "doc_freq"
            )
            new_counts = grouped_counts.agg(
                F.sum("marked_speeches").alias("marked_speeches")
            )
        counts = stage(new_counts, "marked-counts")
        seen_entries = seen_entries + new_entries

        selected = _select_top_candidates(
            counts, seen_entries, terms_per_round
        ).collect()
        additions += [
            (row.theme, row.term, round_no, row.marked_speeches, row.doc_freq)
            for row in selected
        ]
        new_entries = [(row.theme, row.term) for row in selected]
        if not new_entries:
            break
    return create_small_table(speeches.sparkSession, additions, _ADDED_TERMS_SCHEMA)


def _count_newly_matched_speeches(
    speech_terms: DataFrame, seen_entries: Lexicon, new_entries: Lexicon
) -> DataFrame:
    """Count, per theme and term, the speeches that contain the term and match the theme only through new entries."""
    new_themes = bind_once(
        new_entries.themes("terms"),
        lambda themes: when(
            size(themes) > 0, array_except(themes, seen_entries.themes("terms"))
        ),
    )
    matched = speech_terms.withColumn("theme", explode(new_themes))
    return pooled_term_frequency(matched, ["theme"], "terms").withColumnRenamed(
        "tf", "marked_speeches"
    )


def _select_top_candidates(
    counts: DataFrame, entries: list[tuple[str, str]], n: int
) -> DataFrame:
    """Return the top ``n`` qualifying terms per theme, excluding those already in ``entries``."""
    match_count = col("marked_speeches")
    qualified = counts.filter(
        (match_count >= MIN_MATCHING_SPEECHES)
        & (match_count * 3 >= col("doc_freq") * 2)
    )
    existing = broadcast(
        create_small_table(counts.sparkSession, entries, "theme string, term string")
    )
    return top_n(
        qualified.join(existing, ["theme", "term"], "left_anti"),
        [match_count, "term"],
        n,
        ["theme"],
    )
