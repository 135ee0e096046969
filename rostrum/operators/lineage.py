"""Tracking of topic clusters across consecutive eras."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from rostrum.functions.vectors import difference, dot, norm, weighted_vector_mean

_ERA_COLUMNS = ("year_from", "next_year_from")
_CLUSTER_COLUMNS = ("cluster_id", "cluster_size", "direction", "keywords")


def link_clusters(
    clusters: DataFrame, vector_size: int, min_similarity: float = 0.5
) -> DataFrame:
    """Link each era's clusters to those of the next available era by the cosine similarity of their centroids.

    ``clusters`` has a few rows per era: ``year_from``, ``cluster_id``, ``cluster_size``, a ``centre`` in a
    vector space shared by all eras, and ``keywords``. The corpus mean is subtracted from each centroid
    to remove the component common to all speeches. A link's ``relation`` is ``persists``, ``splits``,
    ``merges`` or, if both clusters have other links, ``regroups``. A cluster is labelled ``vanishes`` if it has
    no successor, ``emerges`` if it has no predecessor, and ``stands alone`` if the corpus has only one era.
    """
    summary = clusters.agg(
        weighted_vector_mean("centre", "cluster_size", vector_size),
        collect_set("year_from"),
    )
    corpus_mean, eras = summary.first()
    offset = difference("centre", lit(corpus_mean).cast("array<double>"))
    next_era = array_min(
        F.filter(lit(eras).cast("array<int>"), lambda era: era > col("year_from"))
    )
    clusters = clusters.withColumns(
        {"direction": offset, "next_year_from": next_era}
    ).select(*_ERA_COLUMNS, *_CLUSTER_COLUMNS)
    successors = clusters.select(
        *(col(name).alias(f"next_{name}") for name in ("year_from", *_CLUSTER_COLUMNS))
    )

    cosine = try_divide(
        dot("direction", "next_direction"), norm("direction") * norm("next_direction")
    )
    is_linked = col("similarity") >= min_similarity
    pairs = clusters.join(successors, "next_year_from").withColumn(
        "similarity", zeroifnull(cosine)
    )
    pairs = pairs.drop("direction", "next_direction").withColumns(
        {
            "heirs": count_if(is_linked).over(
                Window.partitionBy("year_from", "cluster_id")
            ),
            "sources": count_if(is_linked).over(
                Window.partitionBy("year_from", "next_cluster_id")
            ),
        }
    )

    is_split = col("heirs") > 1
    is_merge = col("sources") > 1
    relation = (
        when(is_split & is_merge, "regroups")
        .when(is_split, "splits")
        .when(is_merge, "merges")
    )
    links = pairs.filter(is_linked).withColumn(
        "relation", relation.otherwise("persists")
    )
    for link_count_col, prefix, label in (
        ("heirs", "", "vanishes"),
        ("sources", "next_", "emerges"),
    ):
        cluster_cols = [
            f"{prefix}{field}" for field in _CLUSTER_COLUMNS if field != "direction"
        ]
        unlinked = pairs.filter(col(link_count_col) == 0).select(
            *_ERA_COLUMNS, *cluster_cols, lit(label).alias("relation")
        )
        links = links.unionByName(unlinked.distinct(), allowMissingColumns=True)
    if len(eras) == 1:
        links = links.unionByName(
            clusters.withColumn("relation", lit("stands alone")),
            allowMissingColumns=True,
        )

    return links.select(
        "year_from",
        "cluster_id",
        "next_year_from",
        "next_cluster_id",
        "relation",
        "similarity",
        "cluster_size",
        "next_cluster_size",
        "keywords",
        "next_keywords",
    )
