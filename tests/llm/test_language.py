"""Tests that the GRU computes correct gradients and learns to identify languages from the training data alone."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from rostrum.llm.gru import PAD, BidirectionalGRU
from rostrum.llm.language import LanguageModel, TrainingConfig, identify_languages

SYMBOLS = np.array([[1, 2, 3], [2, 2, 1], [3, PAD, 1], [1, PAD, PAD]])
LABELS = np.array([0, 2, 1])


@pytest.fixture(scope="module")
def docs(spark, medium):
    return spark.read.parquet(f"{medium}/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return LanguageModel.fit(docs.filter(col("doc_id") % 3 > 0))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU(
        *(weight.astype(float) for weight in BidirectionalGRU.random(3, 4, rng).weights)
    )

    def loss(weights) -> float:
        label_probs = BidirectionalGRU(*weights).probabilities(SYMBOLS)[
            :, LABELS, np.arange(3)
        ]
        return -np.log(label_probs[SYMBOLS != PAD]).mean()

    for i, gradient in enumerate(network.gradients(SYMBOLS, LABELS).weights):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        weights_plus = list(network.weights)
        weights_minus = list(network.weights)
        weights_plus[i], weights_minus[i] = (
            weights_plus[i] + delta,
            weights_minus[i] - delta,
        )
        assert np.sum(gradient * delta) == pytest.approx(
            (loss(weights_plus) - loss(weights_minus)) / 2, rel=1e-5
        )


def test_network_ignores_padding_and_is_bidirectional():
    network = BidirectionalGRU.random(3, 4, np.random.default_rng(0))
    assert network.probabilities(SYMBOLS)[:2, :, 1] == pytest.approx(
        network.probabilities(SYMBOLS[:2])[:, :, 1]
    )
    first_byte_probs = network.probabilities(np.array([[1, 1], [2, 3]]))[0]
    assert first_byte_probs[:, 0] != pytest.approx(first_byte_probs[:, 1])


def reference_probabilities(network: BidirectionalGRU, window: bytes) -> np.ndarray:
    """Compute per-byte probabilities with the standard GRU equations, one byte and one direction at a time."""
    logits = np.tile(network.bias.T.astype(float), (len(window), 1))
    for direction, positions in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(network.recurrent.shape[-1])
        for pos in positions:
            input_proj = network.inputs[direction, :, window[pos]]
            hidden_proj = state @ network.recurrent[direction]
            reset_gate, update_gate = 1 / (
                1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            logits[pos] += network.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_scores_match_mean_of_reference_byte_probabilities():
    network = BidirectionalGRU.random(3, 4, np.random.default_rng(1))
    texts = ["a", "exactly8", "Grüße aus 中文, and more"]
    predictions = LanguageModel(["de", "en", "fr"], network, 8).classify(
        pa.array(texts)
    )
    for data, scores in zip(
        map(str.encode, texts), predictions["lang_scores"], strict=True
    ):
        expected = np.vstack(
            [
                reference_probabilities(network, data[i : i + 8])
                for i in range(0, len(data), 8)
            ]
        )
        assert list(scores.values()) == pytest.approx(expected.mean(axis=0), abs=1e-6)


def test_ties_resolve_to_alphabetically_first_language(docs):
    model = LanguageModel.fit(docs, TrainingConfig(documents_per_language=5, updates=1))
    model.network.outputs[:], model.network.bias[:] = 0, 0
    actual = model.classify(pa.array(["any text"]))
    assert (actual["lang_pred"], actual["score"]) == (
        [docs.agg(F.min("lang")).first()[0]],
        [1 / len(model.languages)],
    )


def test_identifies_languages_of_held_out_documents(docs, model):
    predictions_df = identify_languages(docs.filter(col("doc_id") % 3 == 0), model)
    assert (
        predictions_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_long_text_is_scored_without_truncation(docs, model):
    long_docs = docs.filter(col("n_chars") > 3000)
    english, german = (
        long_docs.filter(col("lang") == lang).first().text for lang in ("en", "de")
    )
    (scores,) = model.classify(pa.array([english[:3000] * 10 + german[:3000] * 30]))[
        "lang_scores"
    ]
    assert (
        scores["de"] > 0.6
        and scores["en"] > 0.15
        and sum(scores.values()) == pytest.approx(1)
    )


def test_training_is_independent_of_partitioning(docs):
    config = TrainingConfig(documents_per_language=20, updates=3)
    baseline, repartitioned = (
        LanguageModel.fit(df, config).network for df in (docs, docs.repartition(5))
    )
    assert all(
        np.array_equal(*pair)
        for pair in zip(baseline.weights, repartitioned.weights, strict=True)
    )
