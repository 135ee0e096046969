"""Tests that simplex bounds are valid and prune distance computations, and that clustering matches Lloyd's k-means."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, lit

from rostrum.llm import centroids as clustering
from rostrum.llm import reports, reports_sql
from rostrum.llm.centroids import (
    KMeansConfig,
    assign_to_centroids,
    cluster_embeddings,
    fit_centroids,
)
from rostrum.llm.simplex import Simplex, find_nearest_centroids, squared_distance_bounds
from rostrum.sources.small import create_small_table
from tests.llm import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows

RESULT_COLUMNS = [
    "vec_id",
    "cluster",
    "distance",
    "cluster_inertia",
    "inertia",
    "centroid",
]
CLUSTERING_2D = KMeansConfig(k=4, size=2)


def create_embeddings_df(spark, rows):
    return create_small_table(spark, rows, "vec_id bigint, embedding array<double>")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors.astype(object)[:, None] - centroids.astype(object)) ** 2).sum(
        axis=2
    )


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.integers(0, 2**32),
    st.integers(1, 9),
    st.sampled_from([2, 50, 10**7, 10**17]),
    st.sampled_from([0, 10**8]),
)
def test_bounds_hold_and_ties_resolve_to_first_centroid(seed, dim, value_range, offset):
    rng = np.random.default_rng(seed)
    # Uneven axis scales produce near-degenerate simplexes; a small value range produces ties and duplicate pivots.
    vectors = (
        rng.integers(0, value_range, (40, dim)) // rng.choice([1, 1, 900], dim) + offset
    )
    centroids = vectors[rng.integers(40, size=6)]
    simplex = Simplex.spanned_by(vectors[: rng.integers(1, 12)])
    apexes = [simplex.apexes(rows) for rows in (vectors, centroids)]
    exact = squared_distances(vectors, centroids)

    lower, upper = squared_distance_bounds(*apexes)
    assert (lower <= exact).all() and (exact <= upper).all()
    nearest = find_nearest_centroids(vectors, apexes[0], centroids, apexes[1])
    assert (nearest.cluster == exact.argmin(axis=1)).all() and (
        nearest.distance == exact.min(axis=1)
    ).all()
    assert (
        nearest.measured <= 1 + (lower <= exact.min(axis=1, keepdims=True)).sum(axis=1)
    ).all()


def test_peak_memory_is_bounded_with_thousands_of_centroids():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-200, 200, (4000, 16))
    vectors = centroids[rng.integers(4000, size=5000)] + rng.integers(
        -60, 60, (5000, 16)
    )
    simplex = Simplex.spanned_by(centroids[:14])
    tracemalloc.start()
    try:
        nearest = find_nearest_centroids(
            vectors, simplex.apexes(vectors), centroids, simplex.apexes(centroids)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Materializing the full bounds matrix would take 160 MB.
    assert peak_bytes < 25e6
    assert nearest.cluster.tolist() == [
        ((centroids - vector) ** 2).sum(axis=1).argmin() for vector in vectors
    ]


def test_fit_stops_early_on_convergence(spark):
    rows = [(i, [i % 2 * 9.0, i / 64]) for i in range(10)]
    with mock.patch.object(clustering, "_moved", wraps=clustering._moved) as update_spy:
        centroids_df = fit_centroids(
            create_embeddings_df(spark, rows), KMeansConfig(k=2, rounds=50, size=2)
        )
    assert (
        sorted(row.centroid for row in centroids_df.collect()) == [[0, 4], [576, 5]]
        and update_spy.call_count < 5
    )


def test_pivots_reduce_distance_computations_without_changing_results(spark):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(12, 64))[rng.integers(12, size=600)] + rng.normal(
        scale=0.3, size=(600, 64)
    )
    rows = list(enumerate(vectors.tolist()))
    results = [
        cluster_embeddings(
            create_embeddings_df(spark, rows), KMeansConfig(pivots=count)
        )
        for count in (1, 32)
    ]
    expected = brute_force.run_lloyd_kmeans(rows)
    for df in results:
        assert_same_rows(df.select(RESULT_COLUMNS).collect(), expected)
    avg_with_one_pivot, avg_with_many_pivots = (
        df.agg(avg("n_measured")).first()[0] for df in results
    )
    assert avg_with_one_pivot > 12 and avg_with_many_pivots < 2.5


EDGE_CASE_TABLES = {
    "unsound": [
        (1, None),
        (2, []),
        (3, [1.0]),
        (4, [1.0, None]),
        (5, [float("nan"), 0.0]),
        (6, [0.0, float("-inf")]),
    ],
    "empty": [],
    "fewer than k": [(1, [-0.001, 0.5]), (2, [1.0, 2.0, 3.0]), (3, [0.0, -0.0])],
    "all equal": [(i, [0.3, -0.3]) for i in range(9)],
    "ties and repeats": [
        (i % 7 or None, [i % 5 / 64, -(i % 3) / 64]) for i in range(60)
    ]
    * 2,
    "beyond doubles": [(i, [1e6 * (i % 6) + i / 64, i / 64]) for i in range(30)],
    "beyond bigints": [
        *((i, [i / 9, 1.0]) for i in range(30)),
        (30, [1e12, 0.0]),
        (31, [3e38, -3e38]),
    ],
}


@pytest.fixture(scope="module")
def started(spark, pool):
    def run_clustering(rows):
        return (
            cluster_embeddings(create_embeddings_df(spark, rows), CLUSTERING_2D)
            .select(RESULT_COLUMNS)
            .collect()
        )

    return {
        name: pool.submit(run_clustering, rows)
        for name, rows in EDGE_CASE_TABLES.items()
    }


@pytest.mark.parametrize("name", EDGE_CASE_TABLES)
def test_edge_cases_match_brute_force(started, name):
    assert_same_rows(
        started[name].result(),
        brute_force.run_lloyd_kmeans(EDGE_CASE_TABLES[name], k=4, size=2),
    )


@pytest.mark.parametrize(
    "name", ["unsound", "all equal", "ties and repeats", "beyond bigints"]
)
def test_saved_centroids_reproduce_full_run_assignments(spark, tmp_path, name):
    df = create_embeddings_df(spark, EDGE_CASE_TABLES[name])
    path = str(tmp_path / "centroids")
    fit_centroids(df, CLUSTERING_2D).write.parquet(path)
    assigned_df = assign_to_centroids(
        df, spark.read.parquet(path), CLUSTERING_2D
    ).select(RESULT_COLUMNS[:3])
    assert_same_rows(
        assigned_df.collect(),
        [
            row[:3]
            for row in brute_force.run_lloyd_kmeans(EDGE_CASE_TABLES[name], k=4, size=2)
        ],
    )


def test_assigns_streaming_vectors_to_centroids(spark, tmp_path):
    input_path, output_path, checkpoint = (
        str(tmp_path / name) for name in ("arrivals", "placed", "checkpoint")
    )
    df = create_embeddings_df(
        spark, [(1, [0.0, 0.25]), (2, [0.5, 0.0]), (3, [1.0, -1 / 64]), (4, None)]
    )
    df.write.parquet(input_path)
    centroids_df = create_small_table(
        spark, [(1, [64, 0]), (0, [0, 0])], "cluster int, centroid array<bigint>"
    )
    stream = assign_to_centroids(
        spark.readStream.schema(df.schema).parquet(input_path),
        centroids_df,
        CLUSTERING_2D,
    )
    stream.writeStream.trigger(availableNow=True).start(
        output_path, checkpointLocation=checkpoint
    ).awaitTermination()
    assert sorted(
        spark.read.parquet(output_path).select(RESULT_COLUMNS[:3]).collect()
    ) == [(1, 0, 256), (2, 0, 1024), (3, 1, 1)]
    with pytest.raises(ValueError, match="numbered from 0"):
        assign_to_centroids(df, centroids_df.filter("cluster = 1"), CLUSTERING_2D)


def test_preserves_extra_columns_and_overwrites_result_columns(spark):
    rows = [(i, [i / 7, i % 3.0]) for i in range(20)]
    extra_cols = ["_vector", "_apex", "_result", "vector", "lot", "size"]
    df = create_embeddings_df(spark, rows).withColumns(
        {name: lit(name) for name in [*extra_cols, *RESULT_COLUMNS[1:]]}
    )
    actual = (
        cluster_embeddings(df, CLUSTERING_2D)
        .select(*RESULT_COLUMNS, *extra_cols)
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (*row, *extra_cols)
            for row in brute_force.run_lloyd_kmeans(rows, k=4, size=2)
        ],
    )


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_report_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        reports.centroid_clusters(spark, data_dir),
        data_dir,
        reports_sql.CENTROID_CLUSTERS,
    )
