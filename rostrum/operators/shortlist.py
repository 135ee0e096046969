"""Linear-time candidate generation for the closest-pair search.

Each term has a champion list of the few vectors in which its weight is highest. Pairs on those lists get a partial
cosine, a lower bound, in time linear in the table size. The remainder can only come from frequent terms, whose
lists are truncated, and is at most the product of the two vectors' norms over those terms (their residual norms).
Only vectors whose bounds allow a significantly better pair need to be searched further.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    size,
    sqrt,
    struct,
    zeroifnull,
)

from rostrum.operators.cosine import TermVectors
from rostrum.operators.lookup import LookupTable
from rostrum.operators.ranking import top_n
from rostrum.sources.scratch import stage, stage_with_metrics


class Shortlist(NamedTuple):
    """Seed ``pairs`` of ``entity`` and ``partner``, and all ``entities`` that may form significantly better pairs."""

    pairs: DataFrame
    entities: DataFrame


def build_shortlist(vectors: TermVectors, n: int, quality: float) -> Shortlist:
    """Select up to ``n`` seed pairs, each at least ``quality`` times as similar as any pair with a pruned entity."""
    normalized = stage(_normalize_entries(vectors), "units")
    # Long enough for a single group of identical vectors to yield all n pairs.
    list_size = math.isqrt(2 * n) + 2
    top_postings = top_n(normalized, ["unit", "entity"], list_size + 1, ["term"])
    champion_lists = top_postings.groupBy("term").agg(
        collect_list(struct("entity", "unit")).alias("holders")
    )
    champion_lists = stage(champion_lists.filter(size("holders") > 1), "term-leaders")

    frequent_entries = normalized.join(
        champion_lists.filter(size("holders") > list_size), "term", "left_semi"
    )
    residuals = frequent_entries.groupBy("entity").agg(
        sqrt(F.sum(col("unit") ** 2)).alias("doubt")
    )
    residuals, residual_metrics = stage_with_metrics(
        residuals, "doubts", doubt=F.max("doubt")
    )

    pairs = stage(_compute_cosine_lower_bounds(champion_lists), "partial-cosines")
    top_pairs = top_n(pairs, ["floor", "entity", "partner"], n)
    top_pairs, pair_metrics = stage_with_metrics(
        top_pairs, "best-floors", pairs=count("*"), floor=F.min("floor")
    )
    threshold = pair_metrics["floor"] / quality if pair_metrics["pairs"] == n else 0.0

    joined = pairs.join(residuals, "entity", "left").join(
        residuals.toDF("partner", "other_doubt"), "partner", "left"
    )
    candidates = joined.filter(
        col("floor") + zeroifnull(col("doubt") * col("other_doubt")) > threshold
    )
    high_residual = residuals.filter(
        col("doubt") * residual_metrics["doubt"] > threshold
    ).select("entity")
    endpoints = explode(array("entity", "partner"))
    entities = (
        high_residual.union(top_pairs.select(endpoints))
        .union(candidates.select(endpoints))
        .distinct()
    )
    return Shortlist(
        top_pairs.select("entity", "partner"), entities.toDF(vectors.entity)
    )


def _normalize_entries(vectors: TermVectors) -> DataFrame:
    entries = vectors.table.filter(col("weight") > 0).withColumnRenamed(
        vectors.entity, "entity"
    )
    norms = entries.groupBy("entity").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm"), count("*").alias("n")
    )
    unit_weight = col("weight") / col("norm")
    return (
        LookupTable.of(norms, ["entity"], "n")
        .attach(entries)
        .select("entity", "term", unit_weight.alias("unit"))
    )


def _compute_cosine_lower_bounds(champion_lists: DataFrame) -> DataFrame:
    """Compute a cosine lower bound (``floor``) for pairs that share a list. Short lists keep the pair count bounded."""
    postings = champion_lists.select("holders", inline("holders"))
    pairs = postings.select(
        "entity", "unit", inline("holders").alias("partner", "other_unit")
    )
    by_pair = pairs.filter(col("entity") > col("partner")).groupBy("entity", "partner")
    return by_pair.agg(F.sum(col("unit") * col("other_unit")).alias("floor"))
