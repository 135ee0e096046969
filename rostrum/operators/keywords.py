"""Keyword extraction by speaker, party and period, and keyword trends over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rostrum.functions.columns import ColumnOrName, same
from rostrum.functions.dates import CRISIS_PERIODS, Periods
from rostrum.functions.matching import StopRules
from rostrum.functions.vectors import idf
from rostrum.operators.corpus import label_periods, with_year
from rostrum.operators.lookup import LookupTable
from rostrum.operators.ranking import top_n, top_terms
from rostrum.operators.weights import (
    is_marker,
    peak_counts,
    pooled_tfidf,
    tfidf,
    drop_markers,
)
from rostrum.sources.scratch import stage

# Lower bound on distance, so that a document exactly at its cluster's centroid gets a large but finite score.
MIN_DISTANCE = 1e-12


def filter_keyword_stops(terms: DataFrame, rules: StopRules) -> DataFrame:
    """Drop the rows whose ``term`` is too short or a stop word."""
    return terms.filter(rules.keeps("term"))


def select_best_per_term(
    terms: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate terms within each group, keeping the row with the highest ``order_by`` values."""
    return top_n(terms, order_by, 1, ["term", *group_cols]).drop("rank")


def entity_keywords(
    speeches: DataFrame, entity_col: str, tokens: Column, n: int = 40
) -> DataFrame:
    """Return each entity's top ``n`` terms by maximum per-speech TF-IDF, with IDF computed over its own speeches."""
    max_counts = stage(peak_counts(speeches, [entity_col], tokens), "peak-counts")
    doc_counts = max_counts.filter(is_marker()).select(
        entity_col, col("doc_freq").alias("documents")
    )
    max_counts = LookupTable.of(doc_counts, [entity_col], "documents").attach(
        drop_markers(max_counts)
    )
    weights = max_counts.withColumn("weight", col("tf") * idf("documents", "doc_freq"))
    return top_terms(weights, [entity_col], n).select(
        entity_col, "rank", "term", "weight"
    )


def yearly_weights(speeches: DataFrame, entity_col: str, tokens: Column) -> DataFrame:
    """Compute TF-IDF within each year, treating all of an entity's speeches that year as one document."""
    return pooled_tfidf(with_year(speeches), [entity_col], tokens, "sitting_year")


def yearly_keywords(
    speeches: DataFrame, entity_col: str, tokens: Column, n: int = 50
) -> DataFrame:
    """Return the top ``n`` terms by TF-IDF for each entity and year."""
    return drop_markers(_yearly_top_terms(speeches, entity_col, tokens, n))


def keyword_drift(
    speeches: DataFrame, entity_col: str, tokens: Column, n: int = 50
) -> DataFrame:
    """Build each entity's year-by-year keyword overlap matrix, with a heatmap ``intensity`` for each cell."""
    overlap = keyword_overlap(
        _yearly_top_terms(speeches, entity_col, tokens, n), entity_col
    )
    intensity = heatmap_intensity("overlap", "keywords").alias("intensity")
    return overlap.select(entity_col, "year_a", "year_b", "overlap", intensity)


def keyword_overlap(
    keywords: DataFrame, entity_col: str, time_col: str = "sitting_year"
) -> DataFrame:
    """Count shared keywords (``overlap``) and ``year_a``'s total (``keywords``) for each entity and pair of years.

    The data per entity is bounded by the list length times the number of years, regardless of corpus size,
    so it is safe to collect into a single row and explode into the matrix.
    """
    term_lists = keywords.groupBy(entity_col, time_col).agg(
        collect_list(when(~is_marker(), col("term"))).alias("terms")
    )
    histories = term_lists.groupBy(entity_col).agg(
        collect_list(struct(time_col, "terms")).alias("years")
    )
    year_pairs = histories.withColumn("a", explode("years")).withColumn(
        "b", explode("years")
    )
    return year_pairs.select(
        entity_col,
        col("a")[time_col].alias("year_a"),
        col("b")[time_col].alias("year_b"),
        size(array_intersect("a.terms", "b.terms")).alias("overlap"),
        size("a.terms").alias("keywords"),
    )


def heatmap_intensity(value_col: str, row_maximum: ColumnOrName) -> Column:
    """Scale a matrix cell to a grey level from 0 to 255, returning 0 if the row maximum is zero."""
    return zeroifnull(floor(try_divide(col(value_col) * 255, row_maximum))).cast("int")


def find_keyword_streaks(
    keywords: DataFrame, entity_col: str, min_years: int = 2
) -> DataFrame:
    """Find maximal runs of consecutive years (``first_year`` to ``last_year``) for each entity and keyword."""
    row_number = F.row_number().over(same(entity_col, "term").orderBy("sitting_year"))
    runs = keywords.withColumn("run", col("sitting_year") - row_number).groupBy(
        entity_col, "term", "run"
    )
    streaks = runs.agg(
        F.min("sitting_year").alias("first_year"),
        F.max("sitting_year").alias("last_year"),
    )
    return streaks.filter(col("last_year") - col("first_year") + 1 >= min_years).drop(
        "run"
    )


def count_keyword_votes(
    top_doc_terms: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count, as ``votes``, the documents in each group that have a term among their top terms."""
    return top_doc_terms.groupBy(*group_cols, "term").agg(count("*").alias("votes"))


def voted_keywords(
    speeches: DataFrame,
    group_cols: Sequence[str],
    tokens: Column,
    rules: StopRules,
    k: int = 20,
    n: int = 40,
) -> DataFrame:
    """Return each group's ``n`` most voted terms, where every speech votes for its top ``k`` terms by TF-IDF.

    Stop words are dropped after voting, so they count towards a speech's ``k`` votes.
    """
    weights = drop_markers(tfidf(speeches, ["speech_id"], tokens, group_cols))
    votes = count_keyword_votes(top_terms(weights, ["speech_id"], k), group_cols)
    top_keywords = top_n(
        filter_keyword_stops(votes, rules), ["votes", "term"], n, group_cols
    )
    return top_keywords.select(*group_cols, "rank", "term", "votes")


def keyword_shift(
    speeches: DataFrame,
    entity_col: str,
    tokens: Column,
    rules: StopRules,
    periods: Periods = CRISIS_PERIODS,
    k: int = 20,
    n: int = 40,
) -> DataFrame:
    """Compare each entity's voted keywords between the periods named ``before`` and ``after``."""
    keywords = voted_keywords(
        label_periods(speeches, periods), [entity_col, "period"], tokens, rules, k, n
    )
    return keyword_diff(keywords, entity_col)


def keyword_diff(keywords: DataFrame, entity_col: str) -> DataFrame:
    """Pivot keyword ranks by period and set each term's ``status`` to ``dropped``, ``new`` or ``kept``."""
    ranks = keywords.groupBy(entity_col, "term").agg(
        F.min(when(col("period") == "before", col("rank"))).alias("rank_before"),
        F.min(when(col("period") == "after", col("rank"))).alias("rank_after"),
    )
    status = (
        when(isnull("rank_after"), "dropped")
        .when(isnull("rank_before"), "new")
        .otherwise("kept")
    )
    return ranks.withColumn("status", status)


def summarize_keyword_shift(shift: DataFrame, entity_col: str) -> DataFrame:
    """Return one row per entity with comma-separated ``before``, ``after`` and ``difference`` keyword lists."""

    def collect_ranked_terms(rank_col: str, condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct(rank_col, "term"))))[
            "term"
        ]

    dropped_terms = collect_ranked_terms("rank_before", col("status") == "dropped")
    new_terms = collect_ranked_terms("rank_after", col("status") == "new")
    return shift.groupBy(entity_col).agg(
        array_join(
            collect_ranked_terms("rank_before", isnotnull("rank_before")), ", "
        ).alias("before"),
        array_join(
            collect_ranked_terms("rank_after", isnotnull("rank_after")), ", "
        ).alias("after"),
        array_join(concat(dropped_terms, new_terms), ", ").alias("difference"),
    )


def cluster_keywords(
    weights: DataFrame,
    cluster_cols: Sequence[str],
    doc_col: str,
    rules: StopRules,
    n: int = 40,
) -> DataFrame:
    """Label clusters with the highest-weighted terms of the documents near their centroids.

    ``weights`` holds term weights computed within each cluster, along with each document's ``distance``
    to the centroid. Each document contributes its top term as a candidate, with ``score = weight /
    distance``, and terms are ranked by their best score. Stop words are dropped after candidate selection.
    """
    candidates = filter_keyword_stops(
        top_terms(drop_markers(weights), [doc_col, *cluster_cols], 1), rules
    )
    scored = candidates.withColumn(
        "score", col("weight") / greatest("distance", lit(MIN_DISTANCE))
    )
    return top_terms(
        select_best_per_term(scored, cluster_cols, ["score", doc_col]),
        cluster_cols,
        n,
        "score",
    )


def exclusive_terms(keywords: DataFrame) -> DataFrame:
    """Add an ``is_exclusive`` flag that is true for terms appearing in only one keyword list."""
    return keywords.withColumn("is_exclusive", count("*").over(same("term")) == 1)


def _yearly_top_terms(
    speeches: DataFrame, entity_col: str, tokens: Column, n: int
) -> DataFrame:
    """Return yearly top terms with marker rows. Markers rank last, so they displace no term but keep empty years."""
    doc_cols = [entity_col, "sitting_year"]
    return top_terms(yearly_weights(speeches, entity_col, tokens), doc_cols, n).select(
        *doc_cols, "rank", "term", "weight"
    )
