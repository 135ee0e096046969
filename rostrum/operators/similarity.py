"""Exact similarity between speakers and parties. Inputs are weighted term tables that include marker rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from rostrum.functions.columns import same
from rostrum.functions.vectors import round_score
from rostrum.operators.corpus import with_row_id
from rostrum.operators.cosine import (
    TermVectors,
    top_n_overall,
    top_k_per_row,
    cosine_similarity,
    every_cell,
)
from rostrum.operators.lookup import LookupTable, join_null_safe
from rostrum.operators.ranking import top_n
from rostrum.operators.weights import is_marker, max_pool
from rostrum.sources.scratch import stage, stage_bucketed

# Mean cosines below this are treated as floating-point error.
_NEGLIGIBLE = 1e-12

_PAIR = ("entity", "partner")


def find_closest_pairs(vectors: TermVectors, n: int = 100) -> DataFrame:
    """Return the ``n`` most similar pairs with their ``rank``. Each appears once, with ``entity`` > ``partner``."""
    pairs = cosine_similarity(vectors, None, top_n_overall(n)).filter(
        col("entity") > col("partner")
    )
    return top_n(
        pairs, [round_score("similarity"), "entity", "partner"], n, vectors.scope
    )


def find_nearest_neighbours(
    vectors: TermVectors, k: int = 5, threshold: float = 0.0
) -> DataFrame:
    """Return each ``entity``'s ``k`` nearest neighbours whose cosine exceeds ``threshold``, with their ``rank``."""
    neighbours = cosine_similarity(vectors, None, top_k_per_row(k, threshold))
    return top_n(
        neighbours,
        [round_score("similarity"), "partner"],
        k,
        [*vectors.scope, "entity"],
    )


def compute_similarity_matrix(
    left: TermVectors, right: TermVectors | None = None
) -> DataFrame:
    """Compute the full similarity matrix for small sets such as parties. Without ``right``, each pair appears once."""
    cells = cosine_similarity(left, right, every_cell)
    return cells if right else cells.filter(col("entity") > col("partner"))


def compute_profile_similarity(
    left: DataFrame, entity: str, right: DataFrame, partner: str
) -> DataFrame:
    """Compute the pairwise ``similarity`` between two small sets of profiles by joining on term.

    Marker rows join like any other term, so pairs with no words in common are kept with a similarity of 0.
    """

    def join_squared_norms(
        pairs: DataFrame, profiles: DataFrame, name: str
    ) -> DataFrame:
        squared_norms = profiles.groupBy(name).agg(
            F.sum(col("weight") ** 2).alias(f"{name}_squares")
        )
        return join_null_safe(pairs, squared_norms, [name])

    joined = left.join(right.withColumnRenamed("weight", "other_weight"), "term")
    dot_products = joined.groupBy(entity, partner).agg(
        F.sum(col("weight") * col("other_weight")).alias("dot")
    )
    cosine = try_divide(
        "dot", sqrt(col(f"{entity}_squares") * col(f"{partner}_squares"))
    )
    similarity = least(zeroifnull(cosine), lit(1.0)).alias("similarity")
    return join_squared_norms(
        join_squared_norms(dot_products, left, entity), right, partner
    ).select(entity, partner, similarity)


def cohesion(weights: DataFrame, group: Sequence[str], member_col: str) -> DataFrame:
    """Compute the mean pairwise cosine within each group that has at least two ``members``.

    This avoids a self-join: for unit vectors, each term's contribution over all ordered pairs is the square
    of the sum minus the sum of the squares.
    """
    doc_cols = [*group, member_col]
    weight = col("weight")
    weights = stage(weights.select(*doc_cols, "term", weight), "weights")
    norms = weights.groupBy(doc_cols).agg(
        sqrt(F.sum(weight * weight)).alias("norm"), count("*").alias("entries")
    )
    unit_weight = zeroifnull(try_divide("weight", "norm"))
    by_term = (
        LookupTable.of(norms, doc_cols, "entries")
        .attach(weights)
        .groupBy(*group, "term")
    )
    term_stats = by_term.agg(
        (
            F.sum(unit_weight) * F.sum(unit_weight) - F.sum(unit_weight * unit_weight)
        ).alias("products"),
        count("*").alias("holders"),
    )
    totals = term_stats.groupBy(*group).agg(
        F.max("holders").alias("members"), F.sum("products").alias("products")
    )
    mean = try_divide("products", col("members") * (col("members") - 1))
    return totals.filter(col("members") >= 2).select(
        *group,
        "members",
        when(mean >= _NEGLIGIBLE, mean).otherwise(0.0).alias("cohesion"),
    )


def compute_successive_similarity(
    weights: DataFrame, entity: str, time_col: str
) -> DataFrame:
    """Compute the cosine between an entity's vector in each period and its vector in the ``previous`` one."""
    term_window = same("term", entity).orderBy(time_col)
    lagged = weights.select(
        entity,
        time_col,
        "weight",
        lag(time_col).over(term_window).alias("last_used"),
        lag("weight").over(term_window).alias("last_weight"),
    )
    partial_sums = lagged.groupBy(entity, time_col, "last_used").agg(
        F.sum(col("weight") * col("last_weight")).alias("dot"),
        F.sum(col("weight") * col("weight")).alias("squares"),
    )
    # Every vector has a marker row, so the maximum ``last_used`` is the entity's previous period.
    period_stats = partial_sums.groupBy(entity, time_col).agg(
        F.max("last_used").alias("previous"),
        max_by("dot", "last_used").alias("dot"),
        sqrt(F.sum("squares")).alias("norm"),
    )
    norm_product = col("norm") * lag("norm").over(
        Window.partitionBy(entity).orderBy(time_col)
    )
    cosine = least(zeroifnull(try_divide("dot", norm_product)), lit(1.0))
    return period_stats.select(
        entity, time_col, "previous", cosine.alias("similarity")
    ).filter(isnotnull("previous"))


def find_closest_group(profiles: DataFrame, member_col: str, group: str) -> DataFrame:
    """Find each member's most similar group, leaving that member out of the group's max-pooled profile.

    ``profiles`` has one profile per member and group. Returns the member, the closest group, their positive
    ``similarity``, and ``spoke_for``: whether the member has speeches in that group.

    Members and groups get numeric IDs to avoid shuffling their names with every term. A single shuffle by term is
    reused for both kinds of profile and their join, and each task emits only a few sums per member and group.
    """
    profiles = stage(
        profiles.withColumnsRenamed({member_col: "entity", group: "partner"}), "peaks"
    )
    entry_counts = stage(
        profiles.groupBy(*_PAIR).agg(count("*").alias("entries")), "memberships"
    )
    member_lookup, group_lookup = (
        _build_id_lookup(entry_counts, name) for name in _PAIR
    )
    encoded = group_lookup.attach(
        member_lookup.attach(profiles.filter(col("weight") > 0)).drop("entries")
    )
    group_id = when(isnotnull("partner"), col("partner_id")).alias("partner_id")
    entries = stage_bucketed(
        encoded.select("entity_id", group_id, "term", "weight"),
        "numbered-peaks",
        "term",
    )

    cosines = _compute_leave_one_out_similarity(
        max_pool(entries, ["entity_id"]),
        _get_top_two_weights(entries.filter(isnotnull("partner_id"))),
    )
    candidates = cosines.filter(col("similarity") > 0).join(
        group_lookup.table.drop("entries"), "partner_id"
    )
    closest = top_n(
        candidates, [round_score("similarity"), "partner"], 1, ["entity_id"]
    )
    closest = join_null_safe(
        closest.join(member_lookup.table.drop("entries"), "entity_id"),
        entry_counts,
        _PAIR,
        "left",
    )
    return closest.select(*_PAIR, "similarity", isnotnull("entries")).toDF(
        member_col, group, "similarity", "spoke_for"
    )


def _build_id_lookup(entry_counts: DataFrame, name: str) -> LookupTable:
    """Build a lookup that assigns a surrogate key, ``<name>_id``, to each distinct value of a column."""
    distinct_values = entry_counts.groupBy(name).agg(F.sum("entries").alias("entries"))
    return LookupTable.of(with_row_id(distinct_values, f"{name}_id"), [name], "entries")


def _get_top_two_weights(profiles: DataFrame) -> DataFrame:
    """Return the top ``weight``, its member (``holder``) and the second weight (``runner_up``) per group and term."""
    group_cols = ["term", "partner_id"]
    is_top = col("rank") == 1
    top_two = top_n(profiles, ["weight", "entity_id"], 2, group_cols)
    return top_two.groupBy(*group_cols).agg(
        F.max("weight").alias("weight"),
        F.max(when(is_top, col("entity_id"))).alias("holder"),
        zeroifnull(F.max(when(~is_top, col("weight")))).alias("runner_up"),
    )


def _compute_leave_one_out_similarity(
    members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute each member's cosine to every group it shares a term with, excluding it from the group's profile."""
    member_weight = col("mine")
    weight = col("weight")
    pair_cols = ("entity_id", "partner_id")
    groups = stage_bucketed(groups, "group-profiles", "term")
    loo_weight = when(col("holder") == col("entity_id"), col("runner_up")).otherwise(
        weight
    )
    joined = members.withColumnRenamed("weight", "mine").join(
        groups.hint("merge"), "term"
    )
    pair_sums = joined.groupBy(*pair_cols).agg(
        F.sum(member_weight * loo_weight).alias("dot"),
        F.sum(weight * weight - loo_weight * loo_weight).alias("lost_squares"),
    )
    member_totals = members.groupBy("entity_id").agg(
        F.sum(weight * weight).alias("my_squares")
    )
    group_totals = groups.groupBy("partner_id").agg(
        F.sum(weight * weight).alias("squares")
    )
    norm_product = sqrt(col("my_squares") * (col("squares") - col("lost_squares")))
    cosine = least(try_divide("dot", norm_product), lit(1.0))
    pair_sums = (
        pair_sums.filter(col("dot") > 0)
        .join(member_totals, "entity_id")
        .join(group_totals, "partner_id")
    )
    return pair_sums.select(*pair_cols, cosine.alias("similarity"))
