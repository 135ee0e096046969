"""Tests for finding each member's most similar group."""

import numpy as np

from rostrum.operators import similarity
from rostrum.operators.weights import DOC_MARKER
from rostrum.sources.small import create_small_table
from tests.support import plain
from tests.support.compare import assert_same_rows


def test_term_shuffle_excludes_member_and_group_names(spark, tight_budget, monkeypatch):
    rng = np.random.default_rng(0)
    memberships = [("ann", "x"), ("ann", "y"), ("bo", "x"), ("cy", "z"), ("di", None)]
    rows = [
        (*key, f"t{term}", rng.random())
        for key in memberships
        for term in rng.choice(30, 12, replace=False)
    ]
    schema = "member string, party string, term string, weight double"
    max_weights = create_small_table(
        spark, [*rows, *((*key, DOC_MARKER, 0.0) for key in memberships)], schema
    )
    staged_dtypes = []
    stage_bucketed = similarity.stage_bucketed
    monkeypatch.setattr(
        similarity,
        "stage_bucketed",
        lambda *args: staged_dtypes.extend(args[0].dtypes) or stage_bucketed(*args),
    )

    def build_profile(predicate):
        return plain.unit(
            {
                term: weight
                for *key, term, weight in sorted(rows, key=lambda r: r[3])
                if predicate(*key)
            }
        )

    def cosine_similarity(member, party):
        return plain.dot(
            build_profile(lambda m, _: m == member),
            build_profile(lambda m, p: p == party and m != member),
        )

    best_matches = {
        member: max((cosine_similarity(member, party), party) for party in "xyz")
        for member, _ in memberships
    }
    expected = [
        (member, party, score, (member, party) in memberships)
        for member, (score, party) in best_matches.items()
    ]
    assert_same_rows(
        similarity.find_closest_group(max_weights, "member", "party").collect(),
        expected,
    )
    assert {name for name, dtype in staged_dtypes if dtype == "string"} == {"term"}
