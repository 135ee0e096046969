"""Tests for the scans, shuffles and convergence of iterative operators."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rostrum.operators import graph
from rostrum.sources.small import create_small_table
from tests.support.compare import get_physical_plan

RNG = np.random.default_rng(3)
DOCUMENTS = [
    [f"w{term}" for term in RNG.zipf(1.3, length)]
    for length in [0, 1, 0, 2, 400, *range(40), 0]
]


def get_join_input_plan(plan: str) -> str:
    """Return the part of the plan below its last sort-merge join."""
    return plan.rpartition("SortMergeJoin")[2]


def test_pagerank_shuffles_scores_but_never_edges(spark, tight_budget, monkeypatch):
    iterations, propagate = [], graph._pass_on
    monkeypatch.setattr(
        graph,
        "_pass_on",
        lambda *args: iterations.append(propagate(*args)) or iterations[-1],
    )
    nodes = spark.range(20).toDF("node")
    graph.pagerank(
        nodes,
        nodes.selectExpr("node AS source", "node % 3 AS target", "1e0 AS weight"),
        0.1,
        1e-6,
    )
    plan = get_physical_plan(iterations[-1])
    assert plan.count("Bucketed: true") == graph.PASSES_PER_CHECKPOINT
    assert plan.count("Exchange") == graph.PASSES_PER_CHECKPOINT + 1


def make_knn_edges() -> list[tuple[int, int]]:
    """Build 5-NN edges over clustered points. Closed clusters give worst-case convergence for power iteration."""
    rng = np.random.default_rng(5)
    points = 3 * rng.normal(size=(10, 6))[rng.integers(10, size=300)] + rng.normal(
        size=(300, 6)
    )
    nearest = np.argsort(((points[:, None] - points) ** 2).sum(axis=2))[:, 1:6]
    return [
        (source, target)
        for source, targets in enumerate(nearest.tolist())
        for target in targets
    ]


def check_pagerank_and_count_iterations(
    spark, monkeypatch, edges: list[tuple[int, int]], damping: float
) -> int:
    """Check PageRank against a direct linear solve and return the number of iterations after the first."""
    calls = []
    propagate = graph._pass_on
    num_nodes = np.max(edges).item() + 1
    monkeypatch.setattr(
        graph, "_pass_on", lambda *args: calls.append(None) or propagate(*args)
    )
    edges_df = create_small_table(
        spark, edges, "source bigint, target bigint"
    ).withColumn("weight", lit(1.0))
    scores = dict(
        graph.pagerank(spark.range(num_nodes).toDF("node"), edges_df, damping).collect()
    )
    adjacency = np.zeros((num_nodes, num_nodes))
    adjacency[tuple(np.transpose(edges))] = 1
    solution = np.linalg.solve(
        np.eye(num_nodes)
        - damping * adjacency.T / np.maximum(adjacency.sum(axis=1), 1),
        np.ones(num_nodes),
    )
    assert (
        np.abs(
            [scores[node] for node in range(num_nodes)] - solution / solution.sum()
        ).sum()
        < 2e-11
    )
    return len(calls) - 1


def test_extrapolation_reduces_pagerank_iterations(spark, monkeypatch):
    # Without extrapolation, convergence takes about 120 iterations.
    assert (
        check_pagerank_and_count_iterations(spark, monkeypatch, make_knn_edges(), 0.85)
        <= 56
    )


def test_extrapolation_converges_quickly_on_oscillating_scores(spark, monkeypatch):
    star_edges = [(0, 1), *((leaf, 0) for leaf in range(1, 40))]
    assert (
        check_pagerank_and_count_iterations(spark, monkeypatch, star_edges, 0.85)
        <= 3 * graph.PASSES_PER_CHECKPOINT
    )


def test_pagerank_abandons_extrapolation_that_hurts_convergence(spark, monkeypatch):
    first_iterate_weights = np.eye(graph.PASSES_PER_CHECKPOINT + 1)[0]
    monkeypatch.setattr(graph, "_calmest_blend", lambda sums: first_iterate_weights)
    assert (
        check_pagerank_and_count_iterations(spark, monkeypatch, make_knn_edges(), 0.2)
        <= 3 * graph.PASSES_PER_CHECKPOINT
    )


@pytest.fixture
def eras(spark):
    """Return two tight clusters in era 0 (immediate convergence) and uniform points in era 1 (slow convergence)."""
    rows = [(i, 0, [i % 2 * 9.0, 0.0]) for i in range(400)]
    rows += [
        (i, 1, point)
        for i, point in enumerate(
            np.random.default_rng(4).random((400, 2)).tolist(), 400
        )
    ]
    return create_small_table(spark, rows, "id int, era int, vector array<double>")
