"""Tests for blockwise selection of each document's highest-weighted terms."""

import numpy as np
import pytest

from rostrum.functions.matching import StopRules
from rostrum.operators import blocks
from rostrum.operators.keywords import cluster_keywords
from rostrum.operators.weights import tfidf
from rostrum.sources.small import create_small_table


@pytest.mark.parametrize("scope", [[], ["era", "label"]])
def test_top_terms_give_same_cluster_keywords_as_full_table(spark, monkeypatch, scope):
    monkeypatch.setattr(blocks, "_BLOCK_TOKENS", 300)
    rng = np.random.default_rng(0)
    texts = [
        [f"word{term}" for term in rng.zipf(1.6, length)]
        for length in [0, 1, 900, *range(80)]
    ]
    rows = [
        (i, [None, 1][i % 2], [None, "", "a"][i % 3], 1.0 + i, text)
        for i, text in enumerate([*texts, None])
    ]
    rows += [rows[9], (200, 7, "alone", 0.0, ["same", "weight"])]
    documents = create_small_table(
        spark,
        rows,
        "id int, era int, label string, distance double, words array<string>",
    )
    full_df, top_df = (
        tfidf(documents, ["id", "distance"], "words", scope, heaviest=top_only)
        for top_only in (False, True)
    )

    all_rows = full_df.collect()
    top_rows = top_df.collect()
    max_weights = {
        row.id: row.weight for row in sorted(all_rows, key=lambda row: row.weight)
    }
    assert sorted(top_rows, key=str) == sorted(
        (row for row in all_rows if row.weight > max_weights[row.id] - 1e-9), key=str
    )
    keywords = [
        cluster_keywords(weights, scope, "id", StopRules.of()).collect()
        for weights in (full_df, top_df)
    ]
    assert keywords[0] and sorted(keywords[0], key=str) == sorted(keywords[1], key=str)
