"""Shares, co-occurrence, trends and rankings for the lexicon's themes.

For shares and trends, the corpus is scanned once and aggregated to counts before any shuffle. Window functions
run only on those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from rostrum.functions.columns import bind_once
from rostrum.functions.matching import Lexicon, ThemeMatch, matches_any
from rostrum.functions.vectors import dominant_topic, round_score
from rostrum.operators.corpus import with_day
from rostrum.operators.lookup import join_null_safe
from rostrum.operators.ranking import top_n
from rostrum.operators.weights import tfidf, drop_markers
from rostrum.sources.scratch import stage


def tag_themes(
    speeches: DataFrame,
    lexicon: Lexicon,
    tokens: Column,
    match_mode: ThemeMatch = "exact",
) -> DataFrame:
    """Return one row per speech and matching ``theme``."""
    return speeches.withColumn("theme", explode(lexicon.themes(tokens, match_mode)))


def compute_group_share(
    df: DataFrame, key_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``speeches`` per key and compute the key's share of its group (``participation``). Null keys are kept."""
    counts = df.groupBy(*group_cols, key_col).agg(count("*").alias("speeches"))
    total = F.sum("speeches").over(Window.partitionBy(*group_cols))
    return counts.withColumn("participation", col("speeches") / total)


def theme_counts(
    speeches: DataFrame,
    lexicon: Lexicon,
    tokens: Column,
    key_cols: Sequence[str],
    match_mode: ThemeMatch = "exact",
) -> DataFrame:
    """Count ``speeches`` per key and ``theme``. The null-theme row holds the key's total. Supports streaming input."""
    themes = array_append(lexicon.themes(tokens, match_mode), _all_speeches_sentinel())
    tagged = speeches.select(*key_cols, explode(themes).alias("theme"))
    return tagged.groupBy(*key_cols, "theme").agg(count("*").alias("speeches"))


def compute_share_lift(
    counts: DataFrame,
    key_col: str,
    group_cols: Sequence[str] = (),
    subject_col: str = "theme",
    keep_overall: bool = False,
) -> DataFrame:
    """Compute each key's share of a subject, its share of all speeches, and their ratio from :func:`theme_counts`.

    These are ``participation``, ``baseline`` and ``scaled_participation``; ``all_speeches`` is the key's total
    speech count. With ``keep_overall``, the total rows, which have a null subject, are kept.
    """
    total = F.sum("speeches").over(Window.partitionBy(*group_cols, subject_col))
    shares = counts.withColumn("participation", col("speeches") / total)
    return _compare_to_baseline(shares, [*group_cols, key_col], subject_col).filter(
        isnotnull(subject_col) | keep_overall
    )


def rank_keys_by_theme_lift(
    counts: DataFrame, key_col: str, n: int, min_speeches: int
) -> DataFrame:
    """Rank each theme's top ``n`` keys by ``lift``, among those with at least ``min_speeches`` on the theme.

    ``counts`` comes from :func:`theme_counts`. Unlike :func:`compute_share_lift`, this scales to high-cardinality
    keys: it broadcasts one total per theme instead of shuffling all of a theme's rows to a single task.
    """
    counts = stage(counts, "theme-counts")
    totals = counts.groupBy("theme").agg(F.sum("speeches").alias("total"))
    shares = join_null_safe(counts, broadcast(totals), ["theme"])
    lifts = _compare_to_baseline(
        shares.withColumn("participation", col("speeches") / col("total")),
        [key_col],
        "theme",
    )
    eligible = lifts.filter(isnotnull("theme") & (col("speeches") >= min_speeches))
    top_keys = top_n(
        eligible.withColumnRenamed("scaled_participation", "lift"),
        [round_score("lift"), key_col],
        n,
        ["theme"],
    )
    return top_keys.select("theme", "rank", key_col, "speeches", "lift")


def compute_cooccurrence(
    speeches: DataFrame, lexicon: Lexicon, tokens: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` for each pair of themes present in a group."""
    combinations = speeches.groupBy(
        *group_cols, lexicon.themes(tokens).alias("themes")
    ).count()
    # Build one small matrix per group, bounded in size by the number of themes. Null acts as a wildcard,
    # so cell (a, null) counts the speeches with theme a, and cell (null, null) counts all speeches.
    cells = _explode_theme_pairs(
        combinations, array_append("themes", _all_speeches_sentinel())
    )
    counts = cells.groupBy(*group_cols, array("theme_a", "theme_b").alias("cell")).agg(
        F.sum("count").alias("n")
    )
    matrices = counts.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("cell", "n"))).alias("n")
    )

    def get_count(first: Column, second: Column) -> Column:
        return col("n")[array(first, second)]

    theme_a = col("theme_a")
    theme_b = col("theme_b")
    wildcard = _all_speeches_sentinel()
    joint_count = zeroifnull(get_count(theme_a, theme_b))
    lift = (
        joint_count
        / get_count(theme_a, wildcard)
        * get_count(wildcard, wildcard)
        / get_count(theme_b, wildcard)
    )
    pairs = _explode_theme_pairs(matrices, lexicon.names()).filter(
        (theme_a > theme_b) & lift.isNotNull()
    )
    return pairs.select(
        *group_cols, theme_a, theme_b, joint_count.alias("together"), lift.alias("lift")
    )


def compute_rolling_share(
    speeches: DataFrame, lexicon: Lexicon, tokens: Column, window_days: int = 365
) -> DataFrame:
    """Compute each theme's ``share`` of speeches over the trailing ``window_days`` ending on each sitting day."""
    combinations = (
        with_day(speeches)
        .groupBy("sitting_day", lexicon.themes(tokens).alias("themes"))
        .count()
    )
    grid = combinations.withColumn("theme", explode(lexicon.names()))
    has_theme = array_contains("themes", col("theme"))
    daily_counts = grid.groupBy("sitting_day", "theme").agg(
        F.sum(when(has_theme, col("count")).otherwise(0)).alias("themed"),
        F.sum("count").alias("speeches"),
    )
    window = (
        Window.partitionBy("theme")
        .orderBy(unix_date("sitting_day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_counts = daily_counts.withColumns(
        {name: F.sum(name).over(window) for name in ("themed", "speeches")}
    )
    return rolling_counts.withColumn("share", col("themed") / col("speeches"))


def dominant_theme_index(
    lexicon: Lexicon, tokens: Column, themes: Sequence[str]
) -> Column:
    """Return the index in ``themes`` of the first theme with the most hits, or ``len(themes)`` if none match."""
    sub_lexicon = Lexicon({theme: lexicon.entries.get(theme, []) for theme in themes})
    return bind_once(
        sub_lexicon.hits(tokens, "exact")["exact_hits"],
        lambda hits: when(array_max(hits) > 0, dominant_topic(hits)).otherwise(
            len(themes)
        ),
    )


def rank_documents_by_theme(
    speeches: DataFrame,
    lexicon: Lexicon,
    tokens: Column,
    doc_col: str = "speech_id",
    n: int = 100,
) -> DataFrame:
    """Return each theme's top ``n`` documents by cosine similarity to the theme's lexicon entries."""
    flagged = speeches.withColumn("tokens", tokens).withColumn(
        "themed", size(lexicon.themes("tokens")) > 0
    )
    weights = drop_markers(tfidf(flagged, [doc_col, "themed"], "tokens")).filter(
        "themed"
    )
    weight = col("weight")

    def score_theme(theme: str, entries: Sequence[str]) -> Column:
        dot_product = F.sum(when(matches_any("term", "exact", entries), weight))
        cosine = try_divide(dot_product, sqrt(F.sum(weight * weight) * len(entries)))
        return struct(lit(theme), cosine)

    scores = array(
        *(score_theme(theme, entries) for theme, entries in lexicon.entries.items())
    )
    scored = weights.groupBy(doc_col).agg(
        scores.cast("array<struct<theme: string, similarity: double>>").alias("matches")
    )
    candidates = scored.select(doc_col, inline("matches")).filter(col("similarity") > 0)
    top_documents = top_n(
        candidates, [round_score("similarity"), doc_col], n, ["theme"]
    )
    return top_documents.select("theme", "rank", doc_col, "similarity")


def _compare_to_baseline(
    shares: DataFrame, key_cols: Sequence[str], subject_col: str
) -> DataFrame:
    """Divide each row's ``participation`` by that of its baseline: the row with the same keys and a null subject."""

    def get_baseline(column: str) -> Column:
        return F.max(when(isnull(subject_col), col(column))).over(
            Window.partitionBy(*key_cols)
        )

    with_baseline = shares.withColumns(
        {
            "baseline": get_baseline("participation"),
            "all_speeches": get_baseline("speeches"),
        }
    )
    return with_baseline.withColumn(
        "scaled_participation", col("participation") / col("baseline")
    )


def _all_speeches_sentinel() -> Column:
    """Return the null theme that represents all speeches, themed or not. Real theme names are never null."""
    return lit(None).cast("string")


def _explode_theme_pairs(counts: DataFrame, themes: Column) -> DataFrame:
    return counts.withColumn("theme_a", explode(themes)).withColumn(
        "theme_b", explode(themes)
    )
