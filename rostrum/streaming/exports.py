"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from rostrum.sources.exports import (
    get_accepted_records,
    get_rejected_lines,
    validate_lines,
)
from rostrum.sources.files import join_path, write_once
from rostrum.sources.scratch import scratch_block, stage
from rostrum.streaming.base import StreamJob


class ExportIngest(StreamJob):
    """Appends a stream of export lines to the tables ``speeches`` and ``quarantine``, and their counts to ``tally``.

    Each micro-batch writes one partition per table, so replays are idempotent and the job is stateless.
    """

    def result(self) -> DataFrame:
        counts_df = self.table(
            "tally", "file_name string, status string, line_count bigint"
        )
        return counts_df.groupBy("file_name", "status").agg(
            F.sum("line_count").alias("line_count")
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "checkpoint": validate_lines(stream).writeStream.foreachBatch(self._append)
        }

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_block(self.spark):
            lines_df = stage(batch_df, "validated-lines")
            tables = {
                "speeches": get_accepted_records(lines_df),
                "quarantine": get_rejected_lines(lines_df),
                "tally": lines_df.groupBy("file_name", "status").agg(
                    count("*").alias("line_count")
                ),
            }
            for name, df in tables.items():
                write_once(
                    self.spark,
                    join_path(self.path(name), f"batch={batch_id}"),
                    df.write.parquet,
                )
