"""Tests for block matrix products and graph algorithms, using many small blocks and a brute-force reference."""

import random

import numpy as np
import pytest

from rostrum.operators import cosine
from rostrum.operators.cosine import TermVectors
from rostrum.operators.graph import connected_components, pagerank
from rostrum.operators.similarity import (
    find_closest_pairs,
    find_nearest_neighbours,
    compute_similarity_matrix,
)
from rostrum.operators.weights import DOC_MARKER
from rostrum.plans import similarity, similarity_sql
from rostrum.sources.small import create_small_table
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)


def make_sparse_vectors(count: int, seed: int) -> dict[str, plain.Vector]:
    """Generate sparse vectors: a third are identical, a few are empty and one shares no terms with the rest."""
    rng = random.Random(seed)

    def make_vector(index: int) -> plain.Vector:
        if index % 3 == 0:
            return {"t0": 1.0, "t1": 2.0}
        return {
            f"t{int(rng.paretovariate(0.4))}": rng.choice([0.0, 0.5, 1.0, 3.0])
            for _ in range(index % 11)
        }

    return {f"m{i}": make_vector(i) for i in range(count)} | {
        "𐐨": {"own": 1.0},
        "ｚ": {},
    }


def stage_term_vectors(
    spark, vectors_by_year: dict[int, dict], block_vectors: int, scope=()
) -> TermVectors:
    rows = [
        (year, name, term, weight)
        for year, vectors in vectors_by_year.items()
        for name, vector in vectors.items()
        for term, weight in (vector | {DOC_MARKER: 0.0}).items()
    ]
    weights_df = create_small_table(
        spark, rows, "year int, name string, term string, weight double"
    )
    return TermVectors.of(weights_df, "name", scope, block_vectors)


def compute_pairwise_cosines(left: dict, right: dict) -> list[tuple]:
    return [
        (a, b, plain.dot(plain.unit(left[a]), plain.unit(right[b])))
        for a in left
        for b in right
    ]


def rank_top_pairs(pairs, n: int) -> list[tuple]:
    top_pairs = sorted(
        pairs, key=lambda pair: (round(pair[2], 9), *pair[:2]), reverse=True
    )[:n]
    return [(*pair, rank) for rank, pair in enumerate(top_pairs, 1)]


@pytest.fixture
def small_pieces(monkeypatch):
    """Split even small inputs into many slices, so that their partial tiles must be summed."""
    monkeypatch.setattr(cosine, "_PIECE_ENTRIES", (1, 9))
    monkeypatch.setattr(cosine, "_DENSE_TERMS_AT_ONCE", 2)
    monkeypatch.setattr(cosine, "_SPARSE_CELLS_AT_ONCE", 3)


@pytest.fixture(params=["one slice", "many slices"])
def any_pieces(request):
    if request.param == "many slices":
        request.getfixturevalue("small_pieces")


@pytest.mark.parametrize("n", [7, 600, 10_000])
def test_closest_pairs_across_blocks(spark, small_pieces, n):
    vectors = make_sparse_vectors(90, 1)
    expected = rank_top_pairs(
        (
            pair
            for pair in compute_pairwise_cosines(vectors, vectors)
            if pair[0] > pair[1]
        ),
        n,
    )
    assert_same_rows(
        find_closest_pairs(stage_term_vectors(spark, {0: vectors}, 32), n).collect(),
        expected,
    )


def test_nearest_neighbours_across_blocks(spark, small_pieces):
    vectors = make_sparse_vectors(90, 2)
    pairs = [
        pair
        for pair in compute_pairwise_cosines(vectors, vectors)
        if pair[0] != pair[1] and pair[2] > 0
    ]
    expected = [
        row
        for name in vectors
        for row in rank_top_pairs((pair for pair in pairs if pair[0] == name), 5)
    ]
    assert_same_rows(
        find_nearest_neighbours(stage_term_vectors(spark, {0: vectors}, 32)).collect(),
        expected,
    )


def test_tile_sums_use_partial_aggregation_before_shuffle(spark, small_pieces):
    plan = get_physical_plan(
        find_closest_pairs(
            stage_term_vectors(spark, {0: make_sparse_vectors(90, 1)}, 32)
        )
    )
    assert "partial_sum(cells" in plan and plan.count("FlatMapGroupsInArrow") == 2


def test_single_tile_is_computed_in_one_grouped_map(spark, any_pieces):
    vectors = make_sparse_vectors(70, 7)
    pairs = compute_pairwise_cosines(vectors, vectors)
    term_vectors = stage_term_vectors(spark, {0: vectors}, 128)
    closest_df = find_closest_pairs(term_vectors, 20)
    assert get_physical_plan(closest_df).count("FlatMapGroupsInArrow") == 1
    assert_same_rows(
        closest_df.collect(),
        rank_top_pairs((pair for pair in pairs if pair[0] > pair[1]), 20),
    )
    assert_same_rows(
        compute_similarity_matrix(term_vectors).collect(),
        [pair for pair in pairs if pair[0] > pair[1]],
    )


def test_only_half_of_a_symmetric_tile_is_shuffled(spark):
    term_vectors = stage_term_vectors(
        spark, {0: {f"m{i}": {"t0": 1.0} for i in range(319)}}, 512
    )
    entries = cosine._replicate_to_tiles(
        term_vectors, None, lambda vectors: cosine._nonzero_entries(vectors, 1)
    )
    strips = cosine._compute_partial_strips(
        entries, ["row_block", "column_block"], symmetric=True
    )
    assert strips.count() * cosine._STRIP_CELLS < 0.6 * 320**2


@pytest.mark.parametrize("levels", [2, 40, 10**6])
@pytest.mark.parametrize("n", [1, 12, 500])
def test_top_n_cells_are_selected_even_if_all_in_one_row(levels, n):
    tile = np.random.default_rng(n).integers(levels, size=(50, 60)) / (2 * levels)
    tile[17] += 0.5
    cells = [(row, column, tile[row, column]) for row, column in np.ndindex(tile.shape)]
    mask = cosine.top_n_overall(n)(tile)
    assert rank_top_pairs(
        (cell for cell in cells if mask[cell[:2]]), n
    ) == rank_top_pairs(cells, n)


def test_zero_vectors_have_zero_cosine_similarity(spark, any_pieces):
    vectors = {f"m{i}": {"t0": 0.0, "t1": 0.0} for i in range(6)}
    assert [
        row.similarity
        for row in compute_similarity_matrix(
            stage_term_vectors(spark, {0: vectors}, 8)
        ).collect()
    ] == [0.0] * 15


def test_similarity_matrix_of_two_sets_across_blocks(spark, any_pieces):
    left = make_sparse_vectors(9, 3)
    right = make_sparse_vectors(14, 4) | {None: {"t1": 1.0}}
    matrix_df = compute_similarity_matrix(
        stage_term_vectors(spark, {0: left}, 1),
        stage_term_vectors(spark, {0: right}, 6),
    )
    assert_same_rows(matrix_df.collect(), compute_pairwise_cosines(left, right))


@pytest.mark.parametrize("block_vectors", [4, 64])
def test_scopes_are_isolated_and_allow_empty_blocks(spark, any_pieces, block_vectors):
    vectors_by_year = {
        2000: make_sparse_vectors(20, 5),
        2001: make_sparse_vectors(1, 6),
        2002: {"alone": {"t1": 1.0}},
    }
    expected = [
        (year, *pair)
        for year, vectors in vectors_by_year.items()
        for pair in compute_pairwise_cosines(vectors, vectors)
        if pair[0] > pair[1]
    ]
    assert_same_rows(
        compute_similarity_matrix(
            stage_term_vectors(spark, vectors_by_year, block_vectors, ["year"])
        ).collect(),
        expected,
    )


def test_closest_party_matches_sql_without_broadcast(spark, awkward, tight_budget):
    assert_matches_sql(
        similarity.member_closest_party(spark, awkward),
        awkward,
        similarity_sql.MEMBER_CLOSEST_PARTY,
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = [f"c{i:03}" for i in range(200)]
    star = [f"s{i:03}" for i in range(100)]
    edges = [
        *zip(chain[1:], chain, strict=False),
        *((star[-1], leaf) for leaf in star[:-1]),
    ]
    nodes_df = create_small_table(
        spark, [(node,) for node in [*chain, *star, "alone"]], "node string"
    )
    components_df = connected_components(
        nodes_df, create_small_table(spark, edges, "source string, target string")
    )
    expected = [
        *((node, "c000", 200) for node in chain),
        *((node, "s000", 100) for node in star),
    ]
    assert_same_rows(components_df.collect(), [*expected, ("alone", "alone", 1)])


@pytest.mark.parametrize("damping", [0.85, 0.2])
def test_pagerank_matches_direct_linear_solve(spark, damping):
    rng, num_nodes = random.Random(8), 30
    edges = [
        (a, b, rng.random() + 0.1)
        for a in range(num_nodes - 4)
        for b in rng.sample(range(num_nodes), 3)
        if a != b
    ]
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[source, target] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )

    nodes_df = create_small_table(
        spark, [(str(node),) for node in range(num_nodes)], "node string"
    )
    edge_rows = [(str(source), str(target), weight) for source, target, weight in edges]
    edges_df = create_small_table(
        spark, edge_rows, "source string, target string, weight double"
    )
    scores = dict(pagerank(nodes_df, edges_df, damping, tolerance=1e-7).collect())
    assert [scores[str(node)] for node in range(num_nodes)] == pytest.approx(
        expected, abs=1e-7
    )
