"""Locate and read a job's input tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostrum.functions.matching import Lexicon, StopRules
from rostrum.operators.corpus import drop_incomplete, repartition_small_scan
from rostrum.schemas import LIST_COLUMNS
from rostrum.sources.corpus import read_corpus
from rostrum.sources.exports import write_export_files
from rostrum.sources.files import join_path, exists, write_once
from rostrum.sources.greek import GREEK_LISTS
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.small import collect_bounded

# Reference lists are maintained manually and compiled into expressions; exceeding this limit indicates bad input.
MAX_LIST_ROWS = 50_000


@dataclass(frozen=True)
class Source:
    """The locations of a job's inputs.

    ``folder`` contains each table as ``<name>.parquet`` or ``<name>.csv`` with a header. ``corpus`` overrides
    the location of the speeches, and ``multiline_csv`` indicates that their CSV records span multiple lines.
    ``exports`` is a folder of export files to load. ``greek_lists`` enables falling back to the built-in
    reference lists for any that are missing from the folder.
    """

    folder: str
    corpus: str | None = None
    multiline_csv: bool = False
    exports: str | None = None
    greek_lists: bool = False


Location = Source | str


class Inputs:
    """Reader for the input tables and reference lists at a location."""

    def __init__(self, spark: SparkSession, source: Location):
        self.spark = spark
        self.source = source if isinstance(source, Source) else Source(str(source))

    def path(self, name: str) -> str:
        """Return the path of the named table, preferring Parquet over CSV."""
        for extension in ("parquet", "csv"):
            path = join_path(self.source.folder, f"{name}.{extension}")
            if exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"{self.source.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def table(self, name: str) -> DataFrame:
        """Read the named table. CSV columns are all read as strings."""
        path = self.path(name)
        if path.endswith(".csv"):
            return self.spark.read.csv(path, header=True)
        return self.spark.read.parquet(path)

    def corpus_path(self) -> str:
        """Return the location of the speech table."""
        return self.source.corpus or self.path("speeches")

    def export_folder(self, restore_folder: str | None = None) -> str:
        """Return the configured export folder, or restore one from the ``export_lines`` table."""
        if self.source.exports:
            return self.source.exports
        folder = restore_folder or new_scratch_path(self.spark, "exports")
        write_once(
            self.spark, folder, partial(write_export_files, self.table("export_lines"))
        )
        return folder

    def records(self) -> DataFrame:
        """Read all rows of the speech table, including incomplete ones."""
        return read_corpus(self.spark, self.corpus_path(), self.source.multiline_csv)

    def speeches(self) -> DataFrame:
        """Return the usable speeches, in enough partitions to tokenise them on every core."""
        return drop_incomplete(repartition_small_scan(self.records()))

    def rows(self, name: str) -> list[tuple[str, ...]]:
        """Collect a reference list as sorted, deduplicated rows, dropping any that contain nulls."""
        try:
            rows = collect_bounded(
                self.table(name).select(*LIST_COLUMNS[name]), MAX_LIST_ROWS, name
            )
        except FileNotFoundError:
            if not self.source.greek_lists:
                raise
            rows = GREEK_LISTS[name]
        return sorted({tuple(row) for row in rows if None not in tuple(row)})

    def values(self, name: str) -> list[str]:
        """Return the values of a single-column reference list."""
        return [value for (value,) in self.rows(name)]

    def stop_rules(self, rule_set: str) -> StopRules:
        """Load the ``keyword`` or ``topic`` stop-word rules."""
        return StopRules.of(
            rule for name, *rule in self.rows("stop_rules") if name == rule_set
        )

    def lexicon(self) -> Lexicon:
        """Load the theme lexicon."""
        return Lexicon.of(self.rows("theme_lexicon"))
