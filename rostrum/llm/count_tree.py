"""An R-tree over the count vectors of a bounded number of sets (Zhang et al., 2017).

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The sum of
the element-wise minima of two vectors is an upper bound on the overlap of their sets. The upper corner of
a node's bounding box gives that bound for every set in its subtree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rostrum.llm.batches import lengths_to_offsets, sum_segments

FANOUT = 16

# A similar pair: the row indices of both sets and the size of their intersection.
Link = tuple[int, int, int]


def is_similar(overlap, size_sum, percent: int):
    """Return whether two sets with this overlap and total size have a Jaccard similarity of at least ``percent``."""
    return (100 + percent) * overlap >= percent * size_sum


@dataclass(frozen=True)
class _TreeLevel:
    """One tree level: each node's upper corner, minimum set size and number of remaining sets."""

    corners: np.ndarray
    smallest: np.ndarray
    remaining: np.ndarray


class CountTree:
    """A similarity search index over the sets that have not been removed.

    Set ``i`` has ``sizes[i]`` elements. The hashes of the elements it may share with other sets are stored
    in ``elements[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(
        self, elements: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int
    ):
        self._sets = np.split(elements, offsets[1:-1])
        self._sizes = sizes
        self._percent = percent
        self._points = _build_count_vectors(elements, offsets)
        self._rows = _bulk_load_order(self._points, np.arange(len(sizes)))
        self._leaves = np.argsort(self._rows)
        self._levels = [
            _TreeLevel(
                self._points[self._rows],
                sizes[self._rows],
                np.ones(len(sizes), np.int64),
            )
        ]
        while len((level := self._levels[-1]).smallest) > FANOUT:
            starts = np.arange(0, len(level.smallest), FANOUT)
            corners = np.maximum.reduceat(level.corners, starts)
            min_sizes = np.minimum.reduceat(level.smallest, starts)
            self._levels.append(
                _TreeLevel(corners, min_sizes, np.add.reduceat(level.remaining, starts))
            )

    def all_links(self) -> Iterator[Link]:
        """Yield each similar pair once. This empties the tree."""
        for row in range(len(self._sizes)):
            self._remove([row])
            yield from self._search(row)

    def spanning_links(self, labels: np.ndarray) -> Iterator[Link]:
        """Yield a spanning forest of the similarity graph, treating sets with equal labels as already connected.

        Each set is removed from the tree when first visited, so a cluster of near-duplicates costs one
        comparison per set instead of one per pair. Each link goes from a visited set to an unvisited one.
        """
        unvisited: dict[int, list[int]] = {}
        for row, label in enumerate(labels.tolist()):
            unvisited.setdefault(label, []).append(row)
        for label in list(unvisited):
            stack = unvisited.pop(label, [])
            self._remove(stack)
            while stack and unvisited:
                for link in self._search(stack.pop()):
                    if rows := unvisited.pop(labels[link[1]], None):
                        self._remove(rows)
                        stack += rows
                        yield link

    def candidates(self, row: int) -> np.ndarray:
        """Return the remaining rows whose upper bound on similarity to ``row`` meets the threshold."""
        nodes = np.zeros(1, np.int64)
        for level in reversed(self._levels):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(level.smallest)]
            nodes = nodes[level.remaining[nodes] > 0]
            max_overlap = np.minimum(level.corners[nodes], self._points[row]).sum(
                axis=1, dtype=np.int64
            )
            nodes = nodes[
                is_similar(
                    max_overlap, self._sizes[row] + level.smallest[nodes], self._percent
                )
            ]
        return self._rows[nodes]

    def _search(self, row: int) -> list[Link]:
        candidates = self.candidates(row)
        if not len(candidates):
            return []
        query_set = np.sort(self._sets[row])
        candidate_sets = [self._sets[candidate] for candidate in candidates]
        elements = np.concatenate(candidate_sets)
        is_common = (
            query_set.take(np.searchsorted(query_set, elements), mode="clip")
            == elements
        )
        overlaps = sum_segments(
            is_common, lengths_to_offsets([len(hashes) for hashes in candidate_sets])
        )
        is_match = is_similar(
            overlaps, self._sizes[row] + self._sizes[candidates], self._percent
        )
        return [
            (row, *match)
            for match in zip(
                candidates[is_match].tolist(), overlaps[is_match].tolist(), strict=True
            )
        ]

    def _remove(self, rows: list[int]) -> None:
        for node in self._leaves[rows].tolist():
            for level in self._levels:
                level.remaining[node] -= 1
                node //= FANOUT


def _build_count_vectors(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one vector per set. Using the mean set size as the bucket count keeps the bound tight and memory linear."""
    n_sets = len(offsets) - 1
    n_buckets = max(1, len(elements) // n_sets)
    flat_indices = (
        np.repeat(np.arange(n_sets) * n_buckets, np.diff(offsets))
        + (elements >> 32) % n_buckets
    )
    vectors = np.bincount(flat_indices, minlength=n_sets * n_buckets).reshape(
        n_sets, n_buckets
    )
    return vectors.astype(np.min_scalar_type(vectors.max()))


def _bulk_load_order(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return rows in leaf order, bisecting along the widest axis at node boundaries until each part fits in a node."""
    if len(rows) <= FANOUT:
        return rows
    rows = rows[
        np.argsort(vectors[rows, np.ptp(vectors[rows], axis=0).argmax()], kind="stable")
    ]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(rows):
        subtree_size *= FANOUT
    middle = subtree_size * max(1, len(rows) // (2 * subtree_size))
    return np.concatenate(
        [
            _bulk_load_order(vectors, rows[:middle]),
            _bulk_load_order(vectors, rows[middle:]),
        ]
    )
