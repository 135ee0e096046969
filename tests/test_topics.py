"""Tests for topic models, their vocabulary, and the party classifier."""

import numpy as np
import pyarrow as pa
import pytest

from rostrum.operators.classifier import LabelClassifier
from rostrum.plans import corpus, saved
from rostrum.sources.small import create_small_table
from tests.support.compare import read_output_lines
from tests.support.tables import make_topic_speeches, write_tables


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"), speeches=make_topic_speeches()
    )


def test_classifier_handles_high_cardinality_labels(spark):
    rows = [(f"party {i}", [f"word{i}", f"slogan{i}"]) for i in range(5000)]
    documents_df = create_small_table(spark, rows, "party string, tokens array<string>")
    predictions = (
        LabelClassifier.fit(documents_df, "party")
        .predict(documents_df, "party", "guess")
        .collect()
    )
    assert len(predictions) == 5000 and all(
        row.guess == row.party for row in predictions
    )


def test_exclusive_topic_terms_requires_only_topics_file(spark, tmp_path):
    (tmp_path / "topics.txt").write_text(
        "tax, debt, tax, φόρος \t\r\n\ndebt\nArmy, a,b, army\n", encoding="utf-8"
    )
    rows = saved.exclusive_topic_terms(
        spark, str(tmp_path / "topics.txt"), str(tmp_path / "out")
    ).collect()
    assert sorted(rows) == [
        (1, 1, "tax"),
        (1, 4, "φόρος"),
        (4, 1, "Army"),
        (4, 2, "a,b"),
        (4, 3, "army"),
    ]
    expected_lines = [
        "topic_no,terms",
        '1,"tax, φόρος"',
        '2,""',
        '3,""',
        '4,"Army, a,b, army"',
    ]
    assert read_output_lines(tmp_path / "out" / "exclusive_terms") == expected_lines
