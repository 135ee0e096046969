"""Tests that the count-vector tree has no false negatives and the Jaccard join is exact under any partitioning."""

import random
from itertools import combinations

import numpy as np
import pytest

from rostrum.llm import jaccard
from rostrum.llm.batches import lengths_to_offsets
from rostrum.llm.count_tree import CountTree
from rostrum.llm.jaccard import JaccardJoin, group_near_duplicates, find_similar_texts
from rostrum.sources.small import create_small_table
from tests.llm import brute_force
from tests.llm.corpora import edited, prose
from tests.support.compare import assert_same_rows


def make_similar_sets() -> list[set[int]]:
    rng = random.Random(3)
    sets = []
    for _ in range(60):
        parent = [rng.getrandbits(63) for _ in range(rng.randint(1, 150))]
        sets += [
            set(rng.sample(parent, rng.randint(-(-3 * len(parent) // 4), len(parent))))
            for _ in range(6)
        ]
    return sets


def build_count_tree(sets: list[set[int]]) -> CountTree:
    sizes = np.array([len(items) for items in sets])
    return CountTree(
        np.array([item for items in sets for item in items]),
        lengths_to_offsets(sizes),
        sizes,
        80,
    )


def brute_force_similar_pairs(sets: list[set[int]]) -> set[tuple[int, int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    }


def make_chained_near_duplicates() -> list[tuple[int, str]]:
    """Build chains of edited copies, so many pairs are near the threshold and no text matches its entire group."""
    rng = random.Random(5)
    versions = [prose(seed, size) for seed, size in enumerate((30, 60, 90))]
    for seed in range(150):
        parent = rng.choice(versions)
        versions.append(
            edited(parent, seed, rng.randint(0, 2))[rng.randint(0, 3) :]
            + prose(seed % 7, seed % 4)
        )
    return list(enumerate(dict.fromkeys(" ".join(words) for words in versions)))


def make_pair_with_filtered_leader() -> list[tuple[int, str]]:
    """Build rows where texts 0 and 1 share only unigram bucket "rare", whose leader (text 2) is pruned as too short."""
    pair = ["one rare a b c d e f g", "two rare a b c d e f g"]
    common = ["a b c d e f g"] * 2 + ["x y z"] * 20
    filler_texts = [
        f"{words} first{i} second{i} third{i}" for i, words in enumerate(common)
    ]
    return list(enumerate([*pair, "three rare x y z", *filler_texts]))


@pytest.fixture(scope="module")
def started(spark, pool):
    docs = create_small_table(
        spark, make_chained_near_duplicates(), "doc_id int, text string"
    )
    strict = JaccardJoin(part_shingles=1500)
    loose = JaccardJoin(percent=70, block_bytes=2000, part_shingles=1500)
    return {
        "groups": pool.submit(
            lambda: group_near_duplicates(docs, strict).drop("text").collect()
        ),
        "links": pool.submit(
            lambda: [df.collect() for df in find_similar_texts(docs, loose)]
        ),
    }


def test_groups_are_exact_when_hubs_are_split_into_many_cells(started):
    assert_same_rows(
        started["groups"].result(),
        brute_force.components(make_chained_near_duplicates()),
    )


def test_each_similar_pair_is_returned_once(started):
    id_by_text = {text: doc_id for doc_id, text in make_chained_near_duplicates()}
    pairs, membership = started["links"].result()
    assert_same_rows(
        pairs,
        [
            (id_by_text[a], id_by_text[b], score)
            for a, b, score in brute_force.similar_pairs(id_by_text, 70)
        ],
    )
    assert_same_rows(membership, [(doc_id, doc_id) for doc_id in id_by_text.values()])


def test_finds_pair_when_bucket_leader_is_filtered_out(spark):
    docs = create_small_table(
        spark, make_pair_with_filtered_leader(), "doc_id int, text string"
    )
    pairs_df, _ = find_similar_texts(docs, JaccardJoin(width=1))
    assert_same_rows(pairs_df.collect(), [(0, 1, 0.8)])


def test_large_group_is_split_even_if_it_fits_in_one_cell(spark, monkeypatch):
    rows = [
        (doc_id, " ".join([*prose(1, 60), f"ending{doc_id}"])) for doc_id in range(400)
    ]
    cell_sizes, original_search = [], jaccard._search

    def search_spy(cells, *args, **kwargs):
        cell_sizes.extend(
            row["count"]
            for row in cells.groupBy("hub", "low", "high").count().collect()
        )
        return original_search(cells, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    groups_df = group_near_duplicates(
        create_small_table(spark, rows, "doc_id int, text string")
    )
    assert [row.component_id for row in groups_df.collect()] == [0] * len(rows)
    assert max(cell_sizes) < len(rows) / 4


def test_count_tree_pairs_match_brute_force():
    assert set(
        build_count_tree(make_similar_sets()).all_links()
    ) == brute_force_similar_pairs(make_similar_sets())


def test_bound_prunes_most_candidates_that_pass_length_filter():
    sets = make_similar_sets()
    tree = build_count_tree(make_similar_sets())
    n_length_candidates = sum(
        5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) for a in sets for b in sets
    )
    assert (
        sum(len(tree.candidates(row)) for row in range(len(sets)))
        < n_length_candidates / 5
    )


def test_near_duplicate_group_yields_only_spanning_tree_edges():
    common = random.Random(1).sample(range(2**62), 100)
    sets = [{*common, i} for i in range(2000)]
    assert len(list(build_count_tree(sets).spanning_links(np.arange(2000)))) == 1999
