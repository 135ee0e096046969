"""Maintain the latest state of corrected speeches from a stream of corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter

from rostrum.operators.corrections import (
    PRECEDENCE,
    corrected_states,
    filter_invalid_corrections,
    filter_valid_corrections,
)
from rostrum.schemas import QUARANTINE_SCHEMA, STATE_SCHEMA, TEXT_COLUMNS
from rostrum.sources.tables import shard_column, upsert_partitions
from rostrum.streaming.base import StreamingAggregationJob


class CorrectionLog(StreamingAggregationJob):
    """Maintains the highest-precedence correction for each speech in ``winners``.

    Handles late, duplicate and out-of-order corrections. Invalid corrections are written to ``quarantine``.
    """

    def totals(self, stream: DataFrame) -> DataFrame:
        states_df = corrected_states(
            filter_valid_corrections(stream).dropDuplicates(["correction_id"])
        )
        latest_state = F.max(struct(*PRECEDENCE, "withdrawn", *TEXT_COLUMNS)).alias(
            "winner"
        )
        return states_df.groupBy("speech_id").agg(
            latest_state, count("*").alias("revisions")
        )

    def publish(self, totals_df: DataFrame) -> None:
        latest_df = totals_df.select(
            "speech_id", "winner.*", "revisions", shard_column("speech_id")
        )
        upsert_partitions(latest_df, self.path("winners"), "shard")

    def result(self) -> DataFrame:
        latest_df = self.table("winners", f"{STATE_SCHEMA}, revisions bigint")
        return latest_df.select(
            "speech_id", "correction_id", "withdrawn", "revisions", *TEXT_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid corrections, each written exactly once, with the rejection ``reason``."""
        return self.table("quarantine", QUARANTINE_SCHEMA)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        quarantine_writer = (
            filter_invalid_corrections(stream)
            .writeStream.format("parquet")
            .option("path", self.path("quarantine"))
        )
        return super()._writers(stream) | {"quarantine-checkpoint": quarantine_writer}
