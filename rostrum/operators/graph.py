"""Connected components and PageRank, implemented as iterative joins and aggregations.

Iterations are checkpointed to shared storage to truncate lineage, and each checkpoint releases the previous one.
High-degree nodes are only aggregated or joined to a single staged row, so Spark can handle the skew with
partial aggregation or by splitting the partition.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from rostrum.functions.columns import same
from rostrum.operators.lookup import LookupTable
from rostrum.sources.scratch import IterationCheckpoint, stage_bucketed

PASSES_PER_CHECKPOINT = 8

# Columns holding a node's mass delta at a checkpoint and in each iteration up to the next one.
_MOVES = [f"move_{i}" for i in range(PASSES_PER_CHECKPOINT + 1)]
_MOVE_PRODUCTS = [
    f"{left} * {right}" for left, right in combinations_with_replacement(_MOVES, 2)
]

# Regularisation term that stops nearly collinear deltas from amplifying rounding errors during extrapolation.
_RIDGE = 1e-12


def find_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return one ``(source, target)`` row per pair linked in both directions. Input edges must be distinct."""
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return (
        edges.select(*endpoints)
        .groupBy("source", "target")
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (labelled by its smallest node) and the component's ``size``."""
    labelled = nodes.join(component_labels(links), "node", "left")
    labelled = labelled.select("node", coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("component").agg(count("*").alias("size"))
    return (
        LookupTable.of(sizes, ["component"], "size")
        .attach(labelled)
        .select("node", "component", "size")
    )


def component_labels(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the ``(source, target)`` edges with the smallest node in its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star centred
    on its smallest node. The edge count never grows, and a chain converges in a logarithmic number of steps.
    """
    spark = links.sparkSession
    link_checkpoint = IterationCheckpoint(spark, "links")
    node_checkpoint = IterationCheckpoint(spark, "nodes")
    links = links.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    is_unconverged = (col("component") < col("node")) & (col("degree") > 1)
    while True:
        links, _ = link_checkpoint.advance(
            links.filter(col("high") != col("low")).distinct()
        )
        endpoints = links.select(explode(array("high", "low")).alias("node"), "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("component"), count("*").alias("degree")
        )
        nodes, metrics = node_checkpoint.advance(
            nodes, unsettled=count_if(is_unconverged)
        )
        if not metrics["unsettled"]:
            return nodes.drop("degree")
        links = _small_star(_large_star(links, nodes))


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each ``node``'s PageRank ``centrality`` from ``(source, target, weight)`` edges of bounded out-degree.

    Teleportation and dangling nodes distribute mass uniformly. PageRank is therefore the normalised fixed point
    at which each node's ``mass`` is ``1 - damping`` plus the damped contributions of its incoming edges. Nodes start
    with unit mass and propagate only their latest delta (the ``move_*`` columns), so positive and negative deltas
    cancel out. Iteration stops when the last delta bounds the error to ``tolerance`` times the total mass.

    Edges are staged once, bucketed by source, so each iteration shuffles only the scores. Scores are extrapolated
    at each checkpoint for as long as that beats the guaranteed convergence rate of plain iteration.
    """
    outgoing = edges.withColumn(
        "share", damping * col("weight") / F.sum("weight").over(same("source"))
    )
    # A self-loop with a null share carries each node's current mass into the next iteration.
    self_loops = nodes.select(col("node").alias("source"), col("node").alias("target"))
    routes = stage_bucketed(
        outgoing.drop("weight").unionByName(self_loops, allowMissingColumns=True),
        "routes",
        "source",
    )

    scores = _pass_on(
        nodes.select("node", lit(1.0).alias("mass"), lit(1.0).alias("move_0")), routes
    )
    scores = scores.select("node", col("mass") - damping, col("move_1") - damping).toDF(
        "node", "mass", "move_0"
    )
    checkpoint = IterationCheckpoint(nodes.sparkSession, "ranks")
    dot_products = {name: expr(f"sum({name})") for name in _MOVE_PRODUCTS}
    scores, _ = checkpoint.advance(scores)
    residual_bound = math.inf
    should_extrapolate = True
    while True:
        for _ in range(PASSES_PER_CHECKPOINT):
            scores = _pass_on(scores, routes)
        scores, metrics = checkpoint.advance(
            scores, mass=F.sum("mass"), moving=F.sum(F.abs(_MOVES[-1])), **dot_products
        )
        if metrics["moving"] * damping / (1 - damping) <= tolerance * metrics["mass"]:
            return scores.select(
                "node", (col("mass") / metrics["mass"]).alias("centrality")
            )
        should_extrapolate = should_extrapolate and metrics["moving"] <= residual_bound
        residual_bound = metrics["moving"] * damping**PASSES_PER_CHECKPOINT
        scores = _weighted_average_scores(
            scores,
            _calmest_blend(metrics) if should_extrapolate else np.eye(len(_MOVES))[-1],
        )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = nodes.select(col("node").alias("low"), "component")
    return links.join(min_neighbours, "low").select(
        "high", col("component").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(min_neighbours, "high")
        .select(explode(array("high", "low")), "least")
        .toDF("high", "low")
    )


def _pass_on(scores: DataFrame, routes: DataFrame) -> DataFrame:
    """Run one iteration, appending a delta column. Its only shuffle keeps the scores co-partitioned with ``routes``."""
    delta_cols = scores.columns[2:]
    contributions = routes.join(scores.withColumnRenamed("node", "source"), "source")
    new_delta = expr(f"coalesce(sum({delta_cols[-1]} * share), 0D)")

    def carry_forward(col_name: str) -> Column:
        return expr(f"sum({col_name}) FILTER (WHERE share IS NULL)")

    return contributions.groupBy(col("target").alias("node")).agg(
        (carry_forward("mass") + new_delta).alias("mass"),
        *(carry_forward(delta_col).alias(delta_col) for delta_col in delta_cols),
        new_delta.alias(_MOVES[len(delta_cols)]),
    )


def _calmest_blend(metrics: dict) -> np.ndarray:
    """Compute reduced rank extrapolation weights (Eddy, 1979), which sum to 1 and minimise the combined residual."""
    gram_matrix = np.zeros((len(_MOVES), len(_MOVES)))
    upper_indices = np.triu_indices(len(_MOVES))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = [
        metrics[name] for name in _MOVE_PRODUCTS
    ]
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + _RIDGE * np.eye(len(_MOVES)), 1 / norms) / norms
    return weights / weights.sum()


def _weighted_average_scores(scores: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the weighted average of the iterates. The update is linear, so iteration can resume from the result."""

    def combine_deltas(factors: np.ndarray) -> Column:
        return expr(
            " + ".join(
                f"{factor}D * {delta}"
                for factor, delta in zip(factors.tolist(), _MOVES, strict=True)
            )
        )

    correction = combine_deltas(np.cumsum(weights) - weights)
    return scores.select(
        "node",
        (col("mass") - correction).alias("mass"),
        combine_deltas(weights).alias("move_0"),
    )
