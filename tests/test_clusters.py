"""Tests for word vectors, k-means and cluster keywords."""

from collections import defaultdict

import numpy as np
import pytest
from rostrum.operators.lineage import link_clusters
from rostrum.sources.small import create_small_table
from tests.support import plain
from tests.support.tables import make_topic_speeches, write_tables


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rules = [("keyword", "suffix", "0")]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        speeches=make_topic_speeches(),
        stop_rules=rules,
    )


@pytest.fixture(scope="module")
def share_a_speech(large):
    speech_ids_by_word = defaultdict(set)
    for speech in plain.read_rows(large, "speeches"):
        for word in (speech["clean_speech"] or "").split():
            speech_ids_by_word[word].add(speech["speech_id"])
    return lambda word_a, word_b: bool(
        speech_ids_by_word[word_a] & speech_ids_by_word[word_b]
    )


def assert_converged(vectors, labels, distances, k: int) -> None:
    """Assert that distances are to the assigned centroids and at least 99% of vectors have the nearest one."""
    vectors, labels = np.array(vectors), np.array(labels)
    assert set(labels) == set(range(k))
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    distance_matrix = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(labels)), labels], abs=1e-6
    )
    assert np.mean(distance_matrix.argmin(axis=1) == labels) >= 0.99


def test_lineage_detects_splits_and_merges(spark):
    centroids_by_era = {
        2000: [(1, 0), (-1, 0.3), (-1, -0.3)],
        2005: [(1, 0.3), (1, -0.3), (-1, 0)],
    }
    rows = [
        (era, cluster_id, 10, list(centroid), "")
        for era, centroids in centroids_by_era.items()
        for cluster_id, centroid in enumerate(centroids)
    ]
    schema = "year_from int, cluster_id int, cluster_size bigint, centre array<double>, keywords string"
    links = link_clusters(create_small_table(spark, rows, schema), 2).select(
        "cluster_id", "next_cluster_id", "relation"
    )
    assert sorted(links.collect()) == [
        (0, 0, "splits"),
        (0, 1, "splits"),
        (1, 2, "merges"),
        (2, 2, "merges"),
    ]


@pytest.mark.parametrize(
    ("eras", "link"),
    [((1989, 1999), (1999, "persists")), ((1989,), (None, "stands alone"))],
)
def test_lineage_reports_non_adjacent_and_single_eras(spark, eras, link):
    rows = [
        (era, cluster_id, 10, [x, 0.0], "")
        for era in eras
        for cluster_id, x in enumerate((1.0, -1.0))
    ]
    schema = "year_from int, cluster_id int, cluster_size bigint, centre array<double>, keywords string"
    links = link_clusters(create_small_table(spark, rows, schema), 2).select(
        "year_from", "next_year_from", "relation"
    )
    assert links.collect() == [(1989, *link)] * 2
