"""Stage intermediate tables in the cluster's shared checkpoint folder.

A DataFrame that is read more than once is materialised there first. This avoids recomputation, truncates its
lineage, gives Spark accurate size statistics and protects against executor loss.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rostrum.sources.files import TemporaryFolder, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# By default, Parquet buffers 100 rows before its first size check.
_LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# Parquet falls back to plain encoding once a row group's dictionary is full, at about 50,000 terms by default.
# Use a larger dictionary and smaller row groups so that each row group's vocabulary fits.
_TOKEN_LIST_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 2**20),
    "parquet.dictionary.page.size": str(16 * 2**20),
}

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_run_folders_lock = threading.Lock()
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when the enclosing scratch block or the application exits."""
    return join_path(
        (_block_folder.get() or _get_run_folder(spark)).path,
        f"{label}-{uuid4().hex[:12]}",
    )


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread staged inside the block. Write or collect results before exiting."""
    with closing(
        TemporaryFolder(spark, get_checkpoint_folder(spark))
    ) as folder, _use_staging_folder(folder):
        yield


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless running in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def stage(frame: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to shared scratch storage as Parquet and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def stage_large_rows(frame: DataFrame, label: str) -> DataFrame:
    """Stage already compressed, megabyte-sized rows, buffering only a few in memory at a time."""
    return _stage_with_options(frame, label, _LARGE_ROW_OPTIONS)


def stage_tokens(frame: DataFrame, label: str, tokens_col: str = "tokens") -> DataFrame:
    """Stage a DataFrame, dictionary-encoding the ``tokens_col`` array so that each row group stores a term once."""
    return _stage_with_options(
        frame,
        label,
        _TOKEN_LIST_OPTIONS
        | {f"parquet.enable.dictionary#{tokens_col}.list.element": "true"},
    )


def stage_with_metrics(
    frame: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and return it with numeric metrics observed during the write. Null or missing metrics are 0."""
    observation = Observation()
    observed = frame.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    staged = stage(observed, label)
    values = observation.get
    return staged, {name: values.get(name) or 0 for name in metrics}


def stage_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the DataFrame returned by ``build``, then delete the intermediate tables staged while building it."""
    outer_folder = _block_folder.get() or _get_run_folder(spark)
    with scratch_block(spark):
        frame = build()
        with _use_staging_folder(outer_folder):
            return stage(frame, label)


def stage_bucketed(frame: DataFrame, label: str, key: str) -> DataFrame:
    """Stage a DataFrame bucketed and sorted by ``key``, for repeated joins on that key.

    The bucket count equals the shuffle partition count, so joining to another bucketed table or an aggregate
    on the same key needs no shuffle. Spark reads bucketing metadata only from the catalog, so a table is
    registered and then dropped once the scan is resolved.
    """
    spark = frame.sparkSession
    table_name = f"rostrum_{uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    writer = (
        frame.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, label))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class IterationCheckpoint:
    """A rolling checkpoint for iterative jobs. Each successful write deletes the previous iteration's table."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._parent = new_scratch_path(spark, label)
        self._folder: TemporaryFolder | None = None

    def advance(self, frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next iteration with :func:`stage_with_metrics`. ``frame`` may read the table it replaces."""
        folder = TemporaryFolder(self._spark, self._parent)
        with _use_staging_folder(folder):
            staged = stage_with_metrics(frame, self._label, rows=count("*"), **metrics)
        if self._folder:
            self._folder.close()
        self._folder = folder
        return staged


def _stage_with_options(
    frame: DataFrame, label: str, options: Mapping[str, str]
) -> DataFrame:
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def _use_staging_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)


def _get_run_folder(spark: SparkSession) -> TemporaryFolder:
    key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
    with _run_folders_lock:
        if key not in _run_folders:
            _run_folders[key] = TemporaryFolder(spark, key[1])
        return _run_folders[key]
