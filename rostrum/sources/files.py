"""File operations using the Hadoop FileSystem API, so that paths resolve as they do in Spark's readers."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_OWNER_MARKER = "_ROSTRUM"


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves the same way on every node and outside Hadoop."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_data_file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of files at or below a path, skipping marker and checksum files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def has_min_total_size(
    spark: SparkSession, uris: Iterable[str], min_bytes: int
) -> bool:
    """Return whether the files or folders total at least ``min_bytes``, stopping once the threshold is reached."""
    resolved_paths = (_resolve_hadoop_path(spark, unquote(uri)) for uri in uris)
    sizes = (
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )
    return any(total >= min_bytes for total in accumulate(sizes))


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Take a new or empty folder for output, or one taken before. Other people's files are never replaced."""
    fs, marker = _resolve_hadoop_path(spark, join_path(folder, _OWNER_MARKER))
    if fs.exists(marker):
        return
    if list_names(spark, folder):
        raise FileExistsError(
            f"{folder} holds files that rostrum did not write; choose a new or empty folder"
        )
    fs.createNewFile(marker)


def commit(spark: SparkSession, folder: str, note: str = "") -> None:
    """Write a commit marker with a short note to mark a folder as complete. Readers ignore uncommitted folders."""
    fs, marker = _resolve_hadoop_path(spark, join_path(folder, _COMMIT_MARKER))
    temp_marker = marker.suffix(".draft")
    with closing(fs.create(temp_marker, True)) as stream:
        stream.write(note.encode())
    if not fs.rename(temp_marker, marker):
        raise OSError(f"could not commit {folder}")


def read_commit_note(spark: SparkSession, folder: str) -> str:
    """Return the note stored in a folder's commit marker."""
    fs, marker = _resolve_hadoop_path(spark, join_path(folder, _COMMIT_MARKER))
    with closing(fs.open(marker)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a marker written by :func:`commit`."""
    return exists(spark, join_path(folder, _COMMIT_MARKER))


def write_once(
    spark: SparkSession, folder: str, write: Callable[[str, str], object]
) -> None:
    """Write a folder with ``write(path, save_mode)`` and commit it, unless it is already committed."""
    if not is_committed(spark, folder):
        write(folder, "overwrite")
        commit(spark, folder)


class TemporaryFolder:
    """A uniquely named folder, created on construction and deleted on close or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join_path(parent, f"rostrum-{uuid4().hex}")
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
