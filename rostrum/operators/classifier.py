"""Predict a speech's party from its terms."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rostrum.operators.lookup import LookupTable
from rostrum.operators.ranking import top_n
from rostrum.operators.weights import document_frequency, is_marker, drop_markers
from rostrum.sources.scratch import stage

_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelClassifier:
    """Naive Bayes classifier on binary term-presence features.

    The model is stored as two tables, so there is no limit on the number of terms or labels. ``terms`` holds
    each term's score contribution to the labels it occurred with, and ``labels`` the per-label baseline statistics.
    """

    terms: LookupTable
    labels: LookupTable
    commonest: str | None

    @classmethod
    def fit(cls, documents: DataFrame, label_col: str) -> Self:
        """Fit the model on documents that have ``tokens`` and a non-null label."""
        examples = documents.select(col(label_col).alias("label"), "tokens")
        counts = stage(
            document_frequency(examples, "tokens", ["label"]), "label-counts"
        )
        vote = struct(
            "label", _fixed_point_log(1 + col("doc_freq") / _SMOOTHING).alias("gain")
        )
        by_term = drop_markers(counts).groupBy("term")
        terms = by_term.agg(
            collect_list(vote).alias("votes"), F.sum("doc_freq").alias("holders")
        )
        terms = LookupTable.of(terms, ["term"], "holders").widened()

        total_freq = zeroifnull(F.sum(when(~is_marker(), col("doc_freq"))))
        labels = counts.groupBy("label").agg(
            F.max("doc_freq").alias("documents"),
            _fixed_point_log(total_freq / _SMOOTHING + terms.table.count()).alias(
                "cost_per_term"
            ),
        )
        labels = LookupTable.of(labels, ["label"], "documents")
        most_frequent = labels.table.orderBy(desc("documents"), "label").first()
        return cls(terms, labels, most_frequent.label if most_frequent else None)

    def predict(self, documents: DataFrame, key: str, column: str) -> DataFrame:
        """Replace ``tokens`` with the most likely label seen with any of them, or else the most frequent label.

        ``key`` must be unique. A classifier fitted on an empty training set returns no rows.
        """
        doc_terms = documents.select(
            col(key).alias("_key"), explode(array_distinct("tokens")).alias("term")
        )
        votes = self.terms.attach(doc_terms).select(
            "_key", posexplode("votes").alias("place", "vote")
        )
        # Votes are summed before the shuffle. Known terms are counted by their single vote at position 0.
        gains = votes.groupBy("_key", col("vote.label").alias("label")).agg(
            F.sum("vote.gain").alias("gain"),
            count_if(col("place") == 0).alias("firsts"),
        )
        gains = gains.withColumn(
            "known", F.sum("firsts").over(Window.partitionBy("_key"))
        )
        score = (
            _fixed_point_log(col("documents"))
            + col("gain")
            - col("known") * col("cost_per_term")
        )
        best = (
            top_n(self.labels.attach(gains), [score, "label"], 1, ["_key"])
            .select("_key", "label")
            .toDF(key, column)
        )
        prediction = coalesce(column, lit(self.commonest))
        return (
            documents.drop("tokens")
            .join(best, key, "left")
            .withColumn(column, prediction)
            .filter(isnotnull(column))
        )


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row with the ``labelled`` and ``correct`` row counts and the ``accuracy``."""
    counts = predictions.agg(
        count(label_col).alias("labelled"),
        count_if(col(label_col) == col(prediction_col)).alias("correct"),
    )
    return counts.withColumn("accuracy", try_divide("correct", "labelled"))


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm in integer millionths, so that sums are order-independent."""
    return F.round(log(value) * 1e6).cast("bigint")
