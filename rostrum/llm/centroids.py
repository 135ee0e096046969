"""K-means clustering of embeddings in integer arithmetic, so results are independent of partitioning and retries.

Vectors are quantised and staged once, together with their apexes (projections over a simplex of pivots). Each
iteration scans that table once, uses the apexes to prune candidate centroids, and aggregates partial sums per
centroid. Only pivots and centroids are collected to the driver, so skewed cluster sizes are safe.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    expr,
    floor,
    lit,
    sha2,
    transform,
)

from rostrum.functions.vectors import is_finite_vector
from rostrum.llm.documents import unique_column_name, with_struct_fields
from rostrum.llm.simplex import Simplex, find_nearest_centroids, widened
from rostrum.operators.matrices import vectors_to_matrix, matrix_to_vectors
from rostrum.sources.scratch import stage
from rostrum.sources.small import collect_bounded, create_small_table

_LARGEST_BIGINT = 2**63 - 1

_CENTROIDS = "cluster int, centroid array<bigint>"
_PLACED = "cluster int, distance bigint, n_measured int"
_SUMMARY = "cluster_inertia bigint, inertia bigint, centroid array<bigint>"


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for fitting ``k`` centroids to ``size``-dimensional vectors in at most ``rounds`` iterations.

    Components are quantised to ``floor(scale * x)``. Vectors are ordered by the SHA-256 of ``<seed>:<vec_id>``:
    the first ``k`` are the initial centroids and the first ``pivots`` span the simplex. More pivots prune more
    centroids without changing the clustering. Fitting stops early once an iteration leaves all centroids unchanged.
    """

    k: int = 16
    rounds: int = 3
    size: int = 64
    scale: int = 64
    seed: int = 1
    pivots: int = 48

    def __post_init__(self):
        if min(self.k, self.size, self.scale, self.pivots) < 1 or self.rounds < 0:
            raise ValueError(
                "k, size, scale and pivots must be positive, and rounds not negative"
            )


def cluster_embeddings(
    embeddings: DataFrame, config: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows using Lloyd's algorithm with floored means.

    Adds ``cluster``, its final ``centroid``, ``distance`` (squared distance to that centroid), ``cluster_inertia``
    (sum of ``distance`` per cluster), ``inertia`` (overall sum) and ``n_measured`` (number of centroids compared
    exactly after pruning). Ties go to the lowest cluster id, and an empty cluster keeps its previous centroid.
    With fewer than ``k`` vectors, the number of centroids equals the number of vectors.

    Rows are dropped if the embedding is null, has the wrong dimension, or contains a null or non-finite value.
    Duplicate rows are all counted. During initialisation, ties on id are broken by vector and null ids sort last.
    Components are clamped to the bigint range, and distances or sums that overflow it are null. Other columns pass
    through unless overwritten by an output column of the same name. Empty input produces empty output.
    """
    points, vector, apex = _quantise_embeddings(embeddings, config)
    initial_vectors = _sample_initial_vectors(points, vector, config)
    if not len(initial_vectors):
        return with_struct_fields(
            points.drop(vector), lit(None).cast(f"struct<{_PLACED}, {_SUMMARY}>")
        )
    points, simplex, centroids = _fit_kmeans(
        points, vector, apex, initial_vectors, config
    )
    assignments = with_struct_fields(
        points,
        _assign_nearest_centroid(vector, apex, centroids, simplex.apexes(centroids)),
    )
    return _with_cluster_summary(
        stage(assignments.drop(vector, apex), "placed-vectors"), centroids
    )


def fit_centroids(
    embeddings: DataFrame, config: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Fit as in :func:`cluster_embeddings` and return reusable ``(cluster, centroid)`` rows, including empty clusters."""
    points, vector, apex = _quantise_embeddings(embeddings, config)
    initial_vectors = _sample_initial_vectors(points, vector, config)
    centroids = (
        _fit_kmeans(points.select(vector), vector, apex, initial_vectors, config)[2]
        if len(initial_vectors)
        else initial_vectors
    )
    return create_small_table(
        embeddings.sparkSession, list(enumerate(centroids.tolist())), _CENTROIDS
    )


def assign_to_centroids(
    embeddings: DataFrame, centroids: DataFrame, config: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Add ``cluster``, ``distance`` and ``n_measured`` using centroids from :func:`fit_centroids` with the same config.

    Requires no shuffle or staging, so ``embeddings`` may be a streaming DataFrame. Invalid embeddings, ties,
    duplicate rows, other columns and empty input are handled as in :func:`cluster_embeddings`. If ``centroids``
    is empty, all three output columns are null.
    """
    points, vector, apex = _quantise_embeddings(embeddings, config)
    rows = sorted(
        collect_bounded(centroids.select("cluster", "centroid"), config.k, "centroids")
    )
    if [(row.cluster, len(row.centroid)) for row in rows] != [
        (i, config.size) for i in range(len(rows))
    ]:
        raise ValueError(
            f"the centroids must be numbered from 0 and have {config.size} components"
        )
    if not rows:
        return with_struct_fields(
            points.drop(vector), lit(None).cast(f"struct<{_PLACED}>")
        )
    centroid_matrix = np.array([row.centroid for row in rows], np.int64)
    # A centroid used as a pivot has zero altitude above the simplex, so its lower and upper distance bounds are tight.
    simplex = Simplex.spanned_by(centroid_matrix[: config.pivots])
    projected = points.withColumn(apex, _project_to_simplex(vector, simplex))
    return with_struct_fields(
        projected,
        _assign_nearest_centroid(
            vector, apex, centroid_matrix, simplex.apexes(centroid_matrix)
        ),
    ).drop(vector, apex)


def _quantise_embeddings(
    embeddings: DataFrame, config: KMeansConfig
) -> tuple[DataFrame, str, str]:
    """Return the valid rows with a quantised vector column, its name, and an unused name for the apex column."""
    vector, apex = (
        unique_column_name(embeddings, prefix) for prefix in ("_vector", "_apex")
    )
    quantised = transform("embedding", lambda x: floor(x.cast("double") * config.scale))
    return (
        embeddings.filter(is_finite_vector("embedding", config.size)).withColumn(
            vector, quantised
        ),
        vector,
        apex,
    )


def _fit_kmeans(
    points: DataFrame,
    vector: str,
    apex: str,
    initial_vectors: np.ndarray,
    config: KMeansConfig,
) -> tuple[DataFrame, Simplex, np.ndarray]:
    """Run k-means and return the staged points with their apexes, the pivot simplex and the final centroids."""
    simplex = Simplex.spanned_by(initial_vectors[: config.pivots])
    centroids = initial_vectors[: config.k]
    points = stage(
        points.withColumn(apex, _project_to_simplex(vector, simplex)), "apexes"
    )
    for _ in range(config.rounds):
        prev_centroids = centroids
        centroids = _moved(
            points.select(vector, apex), centroids, simplex.apexes(centroids)
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return points, simplex, centroids


def _project_to_simplex(vector: str, simplex: Simplex) -> Column:
    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(simplex.apexes(vectors_to_matrix(vectors)))

    return project(vector)


def _sample_initial_vectors(
    points: DataFrame, vector: str, config: KMeansConfig
) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    ordered = points.select(sort_key.alias("lot"), col(vector).alias("vector")).orderBy(
        asc_nulls_last("lot"), "vector"
    )
    return np.array(
        [row.vector for row in ordered.take(max(config.k, config.pivots))], np.int64
    )


def _moved(points: DataFrame, centroids: np.ndarray, apexes: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration, returning the floored mean of the vectors assigned to each centroid."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(centroids), np.int64)
        totals = np.zeros(centroids.shape, object)
        for batch in batches:
            vectors = widened(vectors_to_matrix(batch[0]))
            cluster = find_nearest_centroids(
                vectors, vectors_to_matrix(batch[1]), centroids, apexes
            ).cluster
            nonempty, counts = np.unique(cluster, return_counts=True)
            sizes[nonempty] += counts
            totals[nonempty] += np.add.reduceat(
                vectors[np.argsort(cluster)], np.cumsum(counts) - counts
            ).astype(object)
        cluster, axis = np.nonzero(np.broadcast_to(sizes[:, None], centroids.shape))
        total = pa.array(totals[cluster, axis].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {"cluster": cluster, "axis": axis, "size": sizes[cluster], "total": total}
        )

    partial_sums = points.mapInArrow(
        compute_partial_sums,
        "cluster bigint, axis bigint, size bigint, total decimal(38, 0)",
    )
    new_centroids = centroids.copy()
    for cluster, axis, size, total in (
        partial_sums.groupBy("cluster", "axis").sum("size", "total").collect()
    ):
        new_centroids[cluster, axis] = int(total) // size
    return new_centroids


def _assign_nearest_centroid(
    vector: str, apex: str, centroids: np.ndarray, centroid_apexes: np.ndarray
) -> Column:
    @arrow_udf(_PLACED)
    def assign_clusters(vectors: pa.Array, apexes: pa.Array) -> pa.Array:
        nearest = find_nearest_centroids(
            vectors_to_matrix(vectors),
            vectors_to_matrix(apexes),
            centroids,
            centroid_apexes,
        )
        overflow_mask = nearest.distance > _LARGEST_BIGINT
        distance = pa.array(
            np.where(overflow_mask, 0, nearest.distance).astype(np.int64),
            mask=overflow_mask,
        )
        columns = [
            pa.array(nearest.cluster, pa.int32()),
            distance,
            pa.array(nearest.measured),
        ]
        return pa.StructArray.from_arrays(
            columns, ["cluster", "distance", "n_measured"]
        )

    return assign_clusters(vector, apex)


def _with_cluster_summary(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Join the per-cluster summary onto the assignments, broadcasting it since it has at most ``k`` rows."""

    def bigint_or_none(value: int) -> int | None:
        return value if value <= _LARGEST_BIGINT else None

    decimal_distance = expr(
        f"coalesce(cast(distance AS decimal(38, 0)), {_LARGEST_BIGINT + 1})"
    )
    sums = {
        cluster: int(total)
        for cluster, total in assignments.groupBy("cluster")
        .agg(F.sum(decimal_distance))
        .collect()
    }
    inertia = bigint_or_none(sum(sums.values()))
    summary_cols = ("cluster_inertia", "inertia", "centroid")
    rows = [
        (cluster, bigint_or_none(total), inertia, centroids[cluster].tolist())
        for cluster, total in sums.items()
    ]
    summary = create_small_table(
        assignments.sparkSession, rows, f"cluster int, {_SUMMARY}"
    )
    base = assignments.drop(*summary_cols)
    return base.join(broadcast(summary), "cluster").select(base["*"], *summary_cols)
