"""Nearest-centroid search for integer vectors using the n-simplex projection (Connor et al., 2017).

A set of pivots spans a base simplex. Each vector is projected to an apex over that base using its distances to
the pivots, giving one coordinate per edge plus an altitude. The distance between two apexes is a lower bound on
the true distance when they are on the same side of the base, and an upper bound when they are on opposite sides.
Exact distances are computed only for centroids that these bounds cannot prune.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# A pivot is accepted only if the base's condition number stays below this limit. That keeps the rounding error
# in a squared bound well below ``_SLACK`` times the apexes' squared norms.
_MAX_CONDITION, _SLACK = 1e3, 1e-3

# For vectors with a norm below this, the sum of two squared distances fits in 64 bits.
_MAX_SAFE_NORM = 2**29

# Doubles represent every integer up to this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53

# Maximum number of (vector, centroid) pairs whose bounds a task holds in memory at once.
_BOUNDS_PER_BATCH = 2**18


@dataclass(frozen=True, eq=False)
class Simplex:
    """A simplex of affinely independent ``pivots``. The first maps to the origin, the rest to rows of ``corners``."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def spanned_by(cls, candidates: np.ndarray) -> Self:
        """Build a simplex incrementally, skipping candidates that lie nearly in the affine span of earlier pivots."""
        simplex = cls(candidates[:1], np.zeros((0, 0)))
        for candidate in candidates[1:, None]:
            corners = np.vstack(
                [np.pad(simplex.corners, [(0, 0), (0, 1)]), simplex.apexes(candidate)]
            )
            singular_values = np.linalg.svd(corners, compute_uv=False)
            if singular_values[-1] * _MAX_CONDITION > singular_values[0]:
                simplex = cls(np.vstack([simplex.pivots, candidate]), corners)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Project each vector to apex coordinates (altitude last) using only its distances to the pivots."""
        vectors = widened(vectors)
        pivots = widened(self.pivots)
        distances = _squared_distances(vectors, pivots)
        # By the law of cosines, these are twice the dot products with the edges from the first pivot.
        products = (
            distances[:, :1] + _squares(pivots[1:] - pivots[0]) - distances[:, 1:]
        )
        base_coords = np.linalg.solve(self.corners, products.astype(float).T / 2).T
        altitudes = np.sqrt(
            np.maximum(distances[:, 0].astype(float) - _squares(base_coords), 0)
        )
        return np.column_stack([base_coords, altitudes])


class CentroidAssignment(NamedTuple):
    """Each vector's ``cluster``, squared ``distance`` and number of exact distance computations (``measured``)."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def squared_distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise squared distances between vectors, given their apexes."""
    norm_sums = _squares(apexes)[:, None] + _squares(other_apexes)
    midpoint = norm_sums - 2 * apexes[:, :-1] @ other_apexes[:, :-1].T
    margin = 2 * np.outer(apexes[:, -1], other_apexes[:, -1]) + _SLACK * norm_sums
    return midpoint - margin, midpoint + margin


def find_nearest_centroids(
    vectors: np.ndarray,
    apexes: np.ndarray,
    centroids: np.ndarray,
    centroid_apexes: np.ndarray,
) -> CentroidAssignment:
    """Return each vector's nearest centroid, breaking ties by lowest index.

    The batch size shrinks as the number of centroids grows, so memory does not scale with vectors times centroids.
    """
    vectors, centroids, batch_size = (
        widened(vectors),
        widened(centroids),
        max(1, _BOUNDS_PER_BATCH // len(centroids)),
    )
    batch_results = [
        _best_first_search(
            vectors[i : i + batch_size],
            centroids,
            *squared_distance_bounds(apexes[i : i + batch_size], centroid_apexes),
        )
        for i in range(0, len(vectors), batch_size)
    ]
    return CentroidAssignment(*map(np.concatenate, zip(*batch_results, strict=True)))


def _best_first_search(
    vectors: np.ndarray, centroids: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> CentroidAssignment:
    """Evaluate the centroid with the smallest upper bound, then the rest by ascending lower bound.

    The search for a vector stops once the lower bound exceeds its best distance so far (Seidl and Kriegel, 1998).
    Each iteration processes all vectors at once, so the iteration count depends only on the unpruned centroids.
    """
    initial = upper.argmin(axis=1)
    best = CentroidAssignment(
        initial, _squares(vectors - centroids[initial]), np.ones(len(vectors), np.int32)
    )
    pair_rows, candidates = np.nonzero(
        (lower <= best.distance[:, None])
        & (initial[:, None] != np.arange(len(centroids)))
    )
    candidates = candidates[np.lexsort((lower[pair_rows, candidates], pair_rows))]
    pair_lower = lower[pair_rows, candidates]
    has_next = np.diff(pair_rows, append=-1) == 0
    cursors = np.flatnonzero(np.diff(pair_rows, prepend=-1))
    while len(
        cursors := cursors[pair_lower[cursors] <= best.distance[pair_rows[cursors]]]
    ):
        rows = pair_rows[cursors]
        clusters = candidates[cursors]
        distances = _squares(vectors[rows] - centroids[clusters])
        best_distances = best.distance[rows]
        is_better = (distances < best_distances) | (
            (distances == best_distances) & (clusters < best.cluster[rows])
        )
        best.cluster[rows[is_better]], best.distance[rows[is_better]] = (
            clusters[is_better],
            distances[is_better],
        )
        best.measured[rows] += 1
        cursors = cursors[has_next[cursors]] + 1
    return best


def widened(vectors: np.ndarray) -> np.ndarray:
    """Upcast integer vectors to Python integers if 64-bit arithmetic could overflow."""
    return (
        vectors
        if _squares(vectors.astype(float)).max() < _MAX_SAFE_NORM**2
        else vectors.astype(object)
    )


def _squared_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute exact pairwise squared distances with one matrix product, using doubles when that is lossless."""
    norm_sums = _squares(vectors)[:, None] + _squares(pivots)
    if norm_sums.max() < _MAX_EXACT_DOUBLE_INT:
        return norm_sums - 2 * (vectors.astype(float) @ pivots.T.astype(float)).astype(
            np.int64
        )
    return norm_sums - 2 * (vectors @ pivots.T)


def _squares(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)
