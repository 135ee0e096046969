"""Score a stream of speeches with a saved topic model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rostrum.functions.matching import StopRules
from rostrum.operators.topics import TopicModel, topic_documents, topic_mixtures
from rostrum.operators.vocabulary import count_vectorize
from rostrum.streaming.base import StreamJob

_SCORES = "speech_id bigint, tokens bigint, topic_id int, mixture array<double>"


class TopicScoring(StreamJob):
    """Appends each speech's topic mixture to ``scores``. Spark's file sink writes each micro-batch exactly once."""

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, rules: StopRules
    ):
        super().__init__(spark, folder)
        self.model = TopicModel.load(spark, model_path)
        self.rules = rules

    def result(self) -> DataFrame:
        return self.spark.read.schema(_SCORES).parquet(self.path("scores"))

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        vectors_df = count_vectorize(
            topic_documents(stream, self.rules), self.model.terms
        )
        scores_df = topic_mixtures(vectors_df, self.model)
        return {
            "checkpoint": scores_df.writeStream.format("parquet").option(
                "path", self.path("scores")
            )
        }
