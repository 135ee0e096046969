"""A sink that concatenates each group's texts, in order, into one plain text file of any size.

Spark's text writer appends a separator to every row, and a single value is limited to 2 GB, so Spark cannot produce
such files directly. Instead, rows are range-partitioned and sorted, which splits a large group across tasks, and each
task streams its rows to disk. A group contained in one partition is then complete. The first and last groups of a
partition may span other partitions, so they are kept as segments that a second step concatenates byte for byte.

Each file is committed by a rename once it is complete. Every task attempt writes the same bytes, so failed and
retried tasks are safe.
"""

import hashlib
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)

from rostrum.operators.matrices import build_list_array, build_output_schema
from rostrum.sources.files import TemporaryFolder, qualify_uri
from rostrum.sources.scratch import stage

_FILE = "file_name string, texts bigint, size_bytes bigint, sha256 string"
_COPY_BYTES = 8 * 2**20


def write_text_files(
    df: DataFrame,
    output_dir: str,
    text: str,
    order: str,
    keys: Sequence[str] = (),
    separator: str = " ",
) -> DataFrame:
    """Write one UTF-8 file per ``file_name`` and return a manifest of the files.

    Each file contains its rows' texts sorted by ascending ``order``, a unique integer, and joined by the separator,
    with no leading or trailing separator. Null texts are treated as empty. The manifest contains the ``keys``, which
    must be constant within a file, the ``file_name``, the number of ``texts``, ``size_bytes`` and ``sha256``.

    Existing files with the same name are overwritten; other files are left in place. Executors write through PyArrow,
    so the output directory must be on a file system it supports: a shared mount, HDFS or an object store.
    """
    spark = df.sparkSession
    separator_bytes = separator.encode()
    content = coalesce(text, lit("")).cast("binary").alias("text")
    texts_df = df.select(
        *keys, "file_name", col(order).cast("bigint").alias("order"), content
    )
    texts_df = texts_df.repartitionByRange("file_name", "order").sortWithinPartitions(
        "file_name", "order"
    )

    with closing(TemporaryFolder(spark, output_dir)) as temp_dir:
        sink = _Sink(qualify_uri(spark, temp_dir.path), separator_bytes)
        runs_df = texts_df.mapInArrow(
            sink.write_runs,
            build_output_schema(texts_df, keys, f"{_FILE}, order bigint, draft string"),
        )
        runs_df = stage(runs_df, "text-runs")

        segments = sort_array(collect_list(struct("order", "draft")))["draft"].alias(
            "drafts"
        )
        pending_by_file = runs_df.filter(isnotnull("draft")).groupBy(*keys, "file_name")
        segments_df = pending_by_file.agg(F.sum("texts").alias("texts"), segments)
        # Each row is tiny but represents a whole file, so prevent Spark from coalescing them into one task.
        segments_df = segments_df.repartition(
            spark.sparkContext.defaultParallelism, "file_name"
        )
        merged_df = segments_df.mapInArrow(
            sink.chain_segments, build_output_schema(texts_df, keys, _FILE)
        )
        return stage(
            merged_df.union(runs_df.filter(isnull("draft")).select(merged_df.columns)),
            "text-files",
        )


@dataclass(frozen=True)
class _Sink:
    """Executor-side writer. Temporary files (drafts) go in a per-write subdirectory of the output directory."""

    drafts_uri: str
    separator: bytes

    def write_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each file's run of sorted rows. The first and last runs stay uncommitted and keep their ``draft``."""
        pending_run, is_first = None, True
        for _, slices in groupby(
            _split_batches_by_file(batches), lambda batch: batch["file_name"][0].as_py()
        ):
            if pending_run is not None:
                yield pending_run if is_first else self._published(pending_run)
                is_first = False
            pending_run = self._write_run(slices)
        if pending_run is not None:
            yield pending_run

    def chain_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Concatenate the segments listed in each row's ``drafts`` into its output file."""
        for file_row in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            draft, file_stats = self._write_draft(
                map(self._read_draft, file_row["drafts"][0].as_py())
            )
            self._publish(draft, file_row)
            yield _with_values(file_row.drop_columns("drafts"), file_stats)

    def _write_run(self, slices: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        first_slice, row_counts = next(slices), []

        def join_texts(batch: pa.RecordBatch) -> list[pa.Buffer]:
            row_counts.append(batch.num_rows)
            separator = pa.scalar(self.separator, batch["text"].type)
            return [
                pc.binary_join(
                    build_list_array(batch["text"], [batch.num_rows]), separator
                )[0].as_buffer()
            ]

        draft, file_stats = self._write_draft(
            map(join_texts, chain([first_slice], slices))
        )
        metadata = {
            "texts": sum(row_counts),
            **file_stats,
            "order": first_slice["order"][0].as_py(),
            "draft": draft,
        }
        return _with_values(first_slice[:1].drop_columns(["order", "text"]), metadata)

    def _write_draft(
        self, parts: Iterable[Iterable[bytes | pa.Buffer]]
    ) -> tuple[str, dict]:
        """Stream parts, each an iterable of chunks, to a new temporary file. Return its name, size and checksum."""
        (fs, temp_dir), draft, digest = self._place, uuid4().hex, hashlib.sha256()
        with fs.open_output_stream(f"{temp_dir}/{draft}") as stream:
            for part_index, chunks in enumerate(parts):
                for chunk in chain([self.separator] if part_index else [], chunks):
                    stream.write(chunk)
                    digest.update(chunk)
            return draft, {"size_bytes": stream.tell(), "sha256": digest.hexdigest()}

    def _read_draft(self, draft: str) -> Iterator[bytes]:
        fs, temp_dir = self._place
        with fs.open_input_stream(f"{temp_dir}/{draft}") as stream:
            yield from iter(lambda: stream.read(_COPY_BYTES), b"")

    def _published(self, run: pa.RecordBatch) -> pa.RecordBatch:
        self._publish(run["draft"][0].as_py(), run)
        return run.drop_columns("draft").append_column(
            "draft", pa.nulls(1, pa.string())
        )

    def _publish(self, draft: str, file_row: pa.RecordBatch) -> None:
        fs, temp_dir = self._place
        fs.move(
            f"{temp_dir}/{draft}",
            f"{posixpath.dirname(temp_dir)}/{file_row['file_name'][0].as_py()}",
        )

    @cached_property
    def _place(self) -> tuple[FileSystem, str]:
        # Hadoop and PyArrow use different URI schemes for S3.
        return FileSystem.from_uri(self.drafts_uri.replace("s3a://", "s3://", 1))


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _with_values(row: pa.RecordBatch, values: dict) -> pa.RecordBatch:
    new_columns = {name: [value] for name, value in values.items()}
    return pa.record_batch(
        dict(zip(row.schema.names, row.columns, strict=True)) | new_columns
    )
