"""Term usage statistics: trends over time, stop rule matches and sketch-based estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    when,
    zeroifnull,
)

from rostrum.functions.columns import typed_literal, same
from rostrum.functions.dates import CRISIS_PERIODS, Periods
from rostrum.functions.matching import StopRules, matches_rule
from rostrum.functions.vectors import round_score
from rostrum.operators.corpus import label_periods, with_year
from rostrum.operators.lookup import LookupTable
from rostrum.operators.ranking import top_n, top_terms
from rostrum.operators.weights import (
    document_frequency,
    is_marker,
    append_marker,
    pooled_term_frequency,
    drop_markers,
)
from rostrum.sources.scratch import stage, stage_with_metrics
from rostrum.sources.small import create_small_table

# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14


def compute_period_shift(
    speeches: DataFrame,
    tokens: Column,
    rules: StopRules,
    periods: Periods = CRISIS_PERIODS,
) -> DataFrame:
    """Return each term's speech counts in the ``before`` and ``after`` periods, and its smoothed ``lift``."""
    period_terms = label_periods(speeches, periods).select(
        "period", explode(append_marker(array_distinct(tokens))).alias("term")
    )
    counts = period_terms.groupBy("term").agg(
        count_if(col("period") == "before").alias("speeches_before"),
        count_if(col("period") == "after").alias("speeches_after"),
    )
    counts, totals = stage_with_metrics(
        counts,
        "period-counts",
        before=F.max("speeches_before"),
        after=F.max("speeches_after"),
    )
    shares = {
        period: (col(f"speeches_{period}") + 1) / (total + 1)
        for period, total in totals.items()
    }
    return counts.filter(rules.keeps("term")).withColumn(
        "lift", shares["after"] / shares["before"]
    )


def find_rising_terms(
    speeches: DataFrame, tokens: Column, rules: StopRules, n: int = 20
) -> DataFrame:
    """Return each year's top ``n`` terms by gain in ``share`` of speeches over the previous calendar year."""
    year = col("sitting_year")
    counts = stage(
        document_frequency(with_year(speeches), tokens, ["sitting_year"]), "year-counts"
    )
    # Safe to broadcast: years have four digits, so there are at most 10,000 rows.
    totals = broadcast(
        counts.filter(is_marker()).select(year, col("doc_freq").alias("speeches"))
    )
    shares = counts.filter(rules.keeps("term")).join(totals, "sitting_year")
    shares = shares.select(
        year, "term", (col("doc_freq") / col("speeches")).alias("share")
    )

    prev_year_window = same("term").orderBy(year).rangeBetween(-1, -1)
    gains = shares.withColumn(
        "gain", col("share") - zeroifnull(F.max("share").over(prev_year_window))
    )
    years_with_baseline = totals.select((year + 1).alias("sitting_year"))
    rising = gains.filter(round_score("gain") > 0).join(
        years_with_baseline, "sitting_year", "left_semi"
    )
    return top_terms(rising, ["sitting_year"], n, "gain").select(
        year, "rank", "term", "share", "gain"
    )


def compute_core_vocabulary(
    speeches: DataFrame, scope: Sequence[str], tokens: Column, n: int
) -> DataFrame:
    """Rank the top ``n`` terms per scope by ``occurrences``, breaking ties by term in descending order.

    ``coverage`` is the cumulative share of the scope's tokens up to and including each ``rank``.
    """
    counts = drop_markers(
        pooled_term_frequency(speeches, scope, tokens)
    ).withColumnRenamed("tf", "occurrences")
    counts = stage(counts, "term-counts")
    totals = counts.groupBy(*scope).agg(
        F.sum("occurrences").alias("tokens"), count("*").alias("terms")
    )
    ranked = top_n(counts, ["occurrences", "term"], n, scope)
    # The running total follows the top-n filter, so each window partition has at most n rows.
    ranked = ranked.withColumn(
        "covered", F.sum("occurrences").over(same(*scope).orderBy("rank"))
    )
    coverage = (col("covered") / col("tokens")).alias("coverage")
    return (
        LookupTable.of(totals, scope, "terms")
        .attach(ranked)
        .select(*scope, "rank", "term", "occurrences", coverage)
    )


def count_rule_hits(
    speeches: DataFrame, tokens: Column, rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Count the ``tokens`` and distinct ``terms`` matched by each ``(rule_set, match_kind, fragment)`` rule."""
    rule_cols = ["rule_set", "match_kind", "fragment"]
    schema = ", ".join(f"{name} string" for name in rule_cols)
    rules_array = typed_literal(
        [dict(zip(rule_cols, rule, strict=True)) for rule in rules],
        f"array<struct<{schema}>>",
    )
    matching_rules = F.filter(
        rules_array,
        lambda rule: matches_rule(col("term"), rule.match_kind, rule.fragment),
    )
    matches_any_rule = StopRules.of(rule[1:] for rule in rules).is_stop("term")

    vocabulary = drop_markers(pooled_term_frequency(speeches, [], tokens))
    hits = vocabulary.select(inline(when(matches_any_rule, matching_rules)), "tf")
    all_rules = create_small_table(speeches.sparkSession, rules, schema)
    return (
        hits.unionByName(all_rules, allowMissingColumns=True)
        .groupBy(*rule_cols)
        .agg(zeroifnull(F.sum("tf")).alias("tokens"), count("tf").alias("terms"))
    )


def estimate_vocabulary_sizes(
    speeches: DataFrame, group_col: str, subgroup_col: str, tokens: Column
) -> DataFrame:
    """Count ``tokens`` and estimate ``distinct_terms`` per subgroup, with a subtotal (null subgroup) per group.

    Shuffles HyperLogLog sketches instead of terms; a group's sketch is the union of its subgroup sketches.
    """
    terms = speeches.select(
        group_col, subgroup_col, explode_outer(tokens).alias("term")
    )
    sketches = terms.groupBy(group_col, subgroup_col).agg(
        count("term").alias("tokens"), hll_sketch_agg("term", _HLL_BITS).alias("sketch")
    )
    return sketches.groupingSets(
        [[group_col, subgroup_col], [group_col]], group_col, subgroup_col
    ).agg(
        F.sum("tokens").alias("tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
    )


def estimate_frequent_terms(
    speeches: DataFrame, scope: Sequence[str], tokens: Column, support: float = 0.002
) -> DataFrame:
    """Find the terms that account for at least ``support`` of a scope's tokens, using a fixed-size sketch.

    Regardless of row order, the error in ``occurrences`` is below ``support / 4`` times the exact ``tokens``
    count. There are therefore no false negatives, and no term below half the support is reported.
    """
    error, threshold = support / 4, support * 3 / 4
    # The frequent-items sketch's error is at most 3.5 / max_items_tracked of the stream length.
    max_items_tracked = math.ceil(3.5 / error)
    k = math.ceil(2 / support)
    terms = speeches.select(*scope, explode(tokens).alias("term"))
    sketched = terms.groupBy(*scope).agg(
        count("*").alias("tokens"),
        call_function(
            "approx_top_k", col("term"), lit(k), lit(max_items_tracked)
        ).alias("leaders"),
    )
    candidates = sketched.select(
        *scope, inline("leaders").alias("term", "occurrences"), "tokens"
    )
    return candidates.filter(col("occurrences") >= col("tokens") * threshold)


def estimate_length_quantiles(
    speeches: DataFrame,
    scope: Sequence[str],
    tokens: Column,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return each scope's speech count, token count percentiles (rank error 0.0001) and maximum token count."""
    lengths = speeches.select(*scope, size(tokens).cast("bigint").alias("length"))
    quantiles = percentile_approx(
        "length", [percent / 100 for percent in percentiles], 10_000
    )
    return lengths.groupBy(*scope).agg(
        count("*").alias("speeches"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)),
        F.max("length").alias("longest"),
    )
