"""Replay a stored table as a stream to backfill a streaming job with existing records."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.sources.files import join_path, iter_data_file_names, exists, write_once

# Maximum number of files per micro-batch, and minimum number of micro-batches per backlog.
BATCH_FILES = 256
MIN_BATCHES = 3

# A file with a single row group is read by one core. Below this many files per core, some cores sit idle.
_FILES_PER_CORE = 3


def count_files(spark: SparkSession, path: str, max_batch_files: int) -> int:
    """Count the files at a path, stopping once more files would not affect :func:`files_per_batch`."""
    return sum(
        1
        for _ in islice(
            iter_data_file_names(spark, path), MIN_BATCHES * max_batch_files
        )
    )


def files_per_batch(num_files: int, max_batch_files: int) -> int:
    """Return the ``maxFilesPerTrigger`` value for a backlog of ``num_files`` files."""
    return max(1, min(max_batch_files, num_files // MIN_BATCHES))


def replay_table(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    max_batch_files: int = BATCH_FILES,
    partition_key: str | None = None,
) -> DataFrame:
    """Stream a Parquet table in multiple micro-batches of at most ``max_batch_files`` files.

    A table with enough files is streamed in place. If it starts with too few, each file is split once into
    ``staging_dir``. In both cases a restart sees the same files, plus any new ones.
    For expensive per-row work, set ``partition_key`` to repartition batches with few files across all cores.
    """
    df = spark.read.parquet(path)
    num_files = count_files(spark, path, max_batch_files)
    if num_files < MIN_BATCHES or exists(spark, staging_dir):
        num_partitions = MIN_BATCHES * spark.sparkContext.defaultParallelism
        for (file_name,) in (
            df.select("_metadata.file_name").distinct().toLocalIterator()
        ):
            file_df = df.filter(col("_metadata.file_name") == file_name)
            write_once(
                spark,
                join_path(staging_dir, file_name),
                file_df.repartition(num_partitions).write.parquet,
            )
        path = join_path(staging_dir, "*")
        num_files = num_files * num_partitions
    batch_size = files_per_batch(num_files, max_batch_files)
    cores = spark.sparkContext.defaultParallelism
    stream = (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", batch_size)
        .parquet(path)
    )
    return (
        stream.repartition(cores, partition_key)
        if partition_key and batch_size < _FILES_PER_CORE * cores
        else stream
    )
