"""Language identification using a byte-level bidirectional recurrent network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from rostrum.functions.columns import typed_literal
from rostrum.llm.batches import Fields, get_string_buffers, make_text_udf
from rostrum.llm.documents import with_struct_fields
from rostrum.llm.gru import PAD, BidirectionalGRU
from rostrum.sources.small import collect_bounded

UNDETERMINED = "und"

# Number of windows per inference batch. A larger batch would not fit in the CPU cache.
_LANES = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Training uniformly samples at most ``documents_per_language`` documents per language and takes
    ``excerpt_chars`` characters from a random offset in each. More than ``max_languages`` labels raise an error.
    The network has ``units`` hidden units per direction and reads ``window`` bytes at a time.
    """

    documents_per_language: int = 1000
    excerpt_chars: int = 1024
    max_languages: int = 256
    units: int = 16
    window: int = 64
    updates: int = 300
    batch: int = 32
    learning_rate: float = 0.03
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels."""

    languages: Sequence[str]
    network: BidirectionalGRU
    window: int

    @classmethod
    def fit(
        cls, labelled: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> Self:
        """Train on the rows whose ``lang`` is not null and whose ``text`` contains a letter.

        The model is deterministic given those rows and the seed, regardless of row order or partitioning.
        """
        excerpts = _sample_training_excerpts(
            labelled.filter(col("lang").isNotNull() & _has_letter()), config
        )
        rng = np.random.default_rng(config.seed)
        network = BidirectionalGRU.random(len(excerpts), config.units, rng)
        if excerpts:
            learning_rates = np.linspace(
                config.learning_rate, 0, config.updates, endpoint=False
            ).tolist()
            network.train(
                _generate_training_batches(list(excerpts.values()), config, rng),
                learning_rates,
            )
        return cls(list(excerpts), network, config.window)

    def classify(self, texts: pa.Array) -> Fields:
        """Predict each text's language by mean-pooling the per-byte probabilities over all its windows."""
        pooled = self._pool(texts) if self.languages else np.zeros((len(texts), 0))
        lang_scores = [
            dict(zip(self.languages, row, strict=True)) if any(row) else {}
            for row in pooled.tolist()
        ]
        return {
            "lang_pred": [
                max(scores, key=scores.get, default=UNDETERMINED)
                for scores in lang_scores
            ],
            "score": [max(scores.values(), default=0.0) for scores in lang_scores],
            "lang_scores": lang_scores,
        }

    def _pool(self, texts: pa.Array) -> np.ndarray:
        data, offsets = get_string_buffers(texts)
        lengths = np.diff(offsets)
        text_ids = np.repeat(np.arange(len(texts)), -(-lengths // self.window))
        remaining = (
            lengths[text_ids]
            - (np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids))
            * self.window
        )
        windows = np.full((len(text_ids), self.window), PAD, np.int16)
        windows[np.arange(self.window) < remaining[:, None]] = data

        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_ids), _LANES):
            batch = slice(start, start + _LANES)
            symbols = np.ascontiguousarray(windows[batch].T, np.intp)
            np.add.at(
                sums,
                text_ids[batch],
                self.network.probabilities(symbols).sum(axis=0, dtype=float).T,
            )
        return sums / np.where(lengths, sums.sum(axis=1), 1)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_scores`` (mean per-byte probability by language), the top prediction ``lang_pred`` and its ``score``.

    Reads only the text column and requires no shuffle. A text that is null, empty or has no letters gets
    ``und`` with score 0, as does every text if the model has no languages. Long texts are not truncated.
    Ties go to the language that sorts first. Null ids and duplicate rows do not affect the result. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    classify_udf = make_text_udf(
        model.classify,
        "lang_pred string, score double, lang_scores map<string, double>",
    )
    return with_struct_fields(docs, classify_udf(when(_has_letter(), col("text"))))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_training_excerpts(
    labelled: DataFrame, config: TrainingConfig
) -> dict[str, list[bytes]]:
    """Sample training excerpts for each language. A hash threshold downsamples the rows before the shuffle."""
    max_docs = config.documents_per_language
    length = config.excerpt_chars
    counts = collect_bounded(
        labelled.groupBy("lang").count(), config.max_languages, "languages"
    )
    fractions = typed_literal(
        {lang: (2 * max_docs + 20) / count for lang, count in counts},
        "map<string, double>",
    )
    row_hash = pmod(xxhash64("doc_id", "text", lit(config.seed)), lit(2**52))
    start = (
        pmod(row_hash, greatest(F.length("text") - length + 1, lit(1))).cast("int") + 1
    )
    candidates = labelled.filter(row_hash < 2**52 * fractions[col("lang")]).select(
        "lang",
        row_hash.alias("draw"),
        substring("text", start, length).cast("binary").alias("excerpt"),
    )
    row_num = row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    sampled = (
        candidates.distinct()
        .withColumn("turn", row_num)
        .filter(col("turn") <= max_docs)
    )
    excerpts: dict[str, list[bytes]] = {}
    for lang, _, excerpt, _ in sorted(sampled.collect()):
        excerpts.setdefault(lang, []).append(bytes(excerpt))
    return excerpts


def _generate_training_batches(
    excerpts: Sequence[Sequence[bytes]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling languages uniformly.

    Some windows are short, to mimic the last window of a text.
    """
    while True:
        labels = rng.integers(len(excerpts), size=config.batch)
        symbols = np.full((config.window, config.batch), PAD)
        for i, label in enumerate(labels):
            excerpt = excerpts[label][rng.integers(len(excerpts[label]))]
            length = min(
                len(excerpt), config.window, rng.integers(1, 4 * config.window)
            )
            symbols[:length, i] = np.frombuffer(
                excerpt, np.uint8, length, rng.integers(len(excerpt) - length + 1)
            )
        yield symbols, labels
