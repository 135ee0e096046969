"""Vocabulary statistics and keywords over a stream of speeches."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.functions.text import tokenize
from rostrum.functions.vectors import idf
from rostrum.operators.corpus import drop_incomplete
from rostrum.operators.ranking import top_terms
from rostrum.operators.weights import (
    document_count,
    pooled_term_frequency,
    term_statistics,
    apply_pooled_idf,
    drop_markers,
)
from rostrum.sources.tables import shard_column, upsert_partitions
from rostrum.streaming.base import StreamingAggregationJob


class TermStatistics(StreamingAggregationJob):
    """Maintains term counts in ``vocabulary``. IDFs are computed on read because each speech changes all of them."""

    def totals(self, stream: DataFrame) -> DataFrame:
        return term_statistics(drop_incomplete(stream), tokenize("clean_speech"))

    def publish(self, totals_df: DataFrame) -> None:
        upsert_partitions(
            totals_df.select("*", shard_column("term")),
            self.path("vocabulary"),
            "shard",
        )

    def result(self) -> DataFrame:
        counts_df = self.table(
            "vocabulary", "term string, occurrences bigint, doc_freq bigint"
        )
        return drop_markers(counts_df).withColumn(
            "idf", idf(document_count(counts_df), "doc_freq")
        )


class PartyKeywords(StreamingAggregationJob):
    """Maintains term counts per party and refreshes each party's top ``n`` ``keywords`` after every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, n: int = 50):
        super().__init__(spark, folder)
        self.n = n

    def totals(self, stream: DataFrame) -> DataFrame:
        return pooled_term_frequency(
            drop_incomplete(stream), ["political_party"], tokenize("clean_speech")
        )

    def publish(self, totals_df: DataFrame) -> None:
        keywords_df = top_terms(
            drop_markers(apply_pooled_idf(totals_df)), ["political_party"], self.n
        )
        keywords_df.write.parquet(self.path("keywords"), "overwrite")

    def result(self) -> DataFrame:
        return self.table(
            "keywords", "political_party string, rank int, term string, weight double"
        )
