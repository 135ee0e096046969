"""Assign speeches to previously trained subject clusters."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rostrum.functions.text import tokenize
from rostrum.operators.clustering import Models, assign_clusters, saved_models
from rostrum.operators.embeddings import WordVectors, embed_documents
from rostrum.sources.files import join_path


@dataclass(frozen=True)
class SubjectModel:
    """Word vectors and the centroids of speech clusters in the same embedding space."""

    words: WordVectors
    clusters: Models

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model from the ``word_vectors`` and ``centres`` tables in a job's output directory."""
        centroids = spark.read.parquet(join_path(model_dir, "centres"))
        return cls(
            WordVectors.load(spark, join_path(model_dir, "word_vectors")),
            saved_models(centroids),
        )

    def place(self, speeches: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
        """Embed each speech and add the ``cluster_id`` of, and ``distance`` to, its nearest centroid.

        ``unknown_tokens`` counts the out-of-vocabulary tokens and ``vector`` is the mean embedding of the rest.
        A speech with no known tokens gets the zero vector.
        """
        documents = speeches.select(*doc_cols, tokenize("clean_speech").alias("tokens"))
        embeddings = embed_documents(
            documents.withColumn("length", size("tokens")),
            doc_cols,
            self.words,
            ["length"],
        )
        unknown_count = (col("length") - col("tokens")).alias("unknown_tokens")
        return self.assign(embeddings.select(*doc_cols, unknown_count, "vector"))

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``cluster_id`` and ``distance`` to rows that already have a ``vector``."""
        return assign_clusters(embeddings, self.clusters).drop("cluster_size")
