"""Base classes for streaming jobs, each with a directory for its checkpoints and output tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rostrum.sources.files import join_path
from rostrum.sources.scratch import scratch_block, stage
from rostrum.sources.tables import read_table


class StreamJob(ABC):
    """A streaming job that maintains its output in a directory and resumes when restarted on the same directory.

    No job uses a watermark, so late-arriving speeches are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start one query per sink. Keyword arguments such as ``processingTime="1 minute"`` set the trigger."""
        queries = []
        for checkpoint, writer in self._writers(stream).items():
            writer = writer.option("checkpointLocation", self.path(checkpoint))
            queries.append((writer.trigger(**trigger) if trigger else writer).start())
        return queries

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of the job directory."""
        return join_path(self.folder, name)

    def table(self, name: str, schema: str) -> DataFrame:
        """Read one of the job's output tables. The table is empty before the first micro-batch."""
        return read_table(self.spark, self.path(name), schema)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Transform the stream and return its writers, keyed by checkpoint name."""


class StreamingAggregationJob(StreamJob):
    """A job whose state is a streaming aggregation checkpointed by Spark.

    The output tables are plain Parquet, derived from that state after each micro-batch and never from their previous
    contents. Replaying a batch after a restart is therefore idempotent and repairs any partial writes.
    """

    @abstractmethod
    def totals(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def publish(self, totals_df: DataFrame) -> None:
        """Update the output tables from the running totals, which are already staged."""

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "checkpoint": self.totals(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(self._take)
        }

    def _take(self, totals_df: DataFrame, _batch_id: int) -> None:
        with scratch_block(self.spark):
            self.publish(stage(totals_df, "totals"))
