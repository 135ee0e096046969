"""Tests for the classifier's shuffle behaviour."""

from rostrum.operators.classifier import LabelClassifier
from rostrum.sources.small import create_small_table
from tests.support.compare import get_physical_plan


def test_scores_are_partially_aggregated_before_shuffle(spark, tight_budget):
    rows = [
        (doc_id, f"party{doc_id % 3}", ["all", f"own{doc_id % 3}", f"rare{doc_id}"])
        for doc_id in range(90)
    ]
    documents = create_small_table(
        spark, rows, "id int, party string, tokens array<string>"
    )
    predictions = LabelClassifier.fit(documents, "party").predict(
        documents, "id", "guess"
    )
    assert (
        "hashpartitioning(_key"
        not in get_physical_plan(predictions).rpartition("partial_sum")[2]
    )
    assert sorted(predictions.collect()) == [
        (doc_id, party, party) for doc_id, party, _ in rows
    ]
