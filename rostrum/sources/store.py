"""A versioned corpus store that merges corrections and updates term statistics incrementally.

Each version (edition) is a full snapshot in plain Parquet in its own folder, and version 0 is the uncorrected corpus.
A merge writes the next version to a new folder, so the previous one stays readable even if the merge fails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from rostrum.functions.text import tokenize
from rostrum.operators.corpus import drop_incomplete, repartition_small_scan
from rostrum.operators.corrections import (
    compute_doc_freq_delta,
    filter_invalid_corrections,
    filter_newer_states,
    filter_valid_corrections,
    get_latest_states,
)
from rostrum.operators.lookup import LookupTable
from rostrum.operators.weights import document_frequency
from rostrum.schemas import QUARANTINE_SCHEMA, STATE_SCHEMA
from rostrum.sources.files import join_path, is_committed, list_names, write_once
from rostrum.sources.scratch import stage
from rostrum.sources.tables import read_table


class CorpusStore:
    """A versioned corpus table that applies corrections idempotently, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def load(self, speeches: DataFrame) -> None:
        """Write the uncorrected corpus as version 0, unless the store is already initialised."""
        initial_state = {
            "correction_id": lit(None).cast("bigint"),
            "issued_at": lit(None).cast("timestamp"),
            "withdrawn": lit(False),
        }
        if not self._editions("corpus"):
            write_once(
                self.spark,
                self._path("corpus", 0),
                speeches.withColumns(initial_state).write.parquet,
            )

    def merge(self, corrections: DataFrame) -> None:
        """Quarantine invalid corrections and upsert valid ones, writing a new version only if rows change."""
        new_invalid = filter_invalid_corrections(corrections).join(
            self.quarantine(), "correction_id", "left_anti"
        )
        new_invalid.write.parquet(join_path(self.folder, "quarantine"), "append")

        version = self.last_edition()
        states = self._states(version)
        changed = stage(
            filter_newer_states(
                get_latest_states(filter_valid_corrections(corrections)), states
            ),
            "changed-speeches",
        )
        if not changed.isEmpty():
            merged = _filter_by_changed_ids(states, changed, "left_anti").unionByName(
                changed
            )
            write_once(
                self.spark, self._path("corpus", version + 1), merged.write.parquet
            )

    def last_edition(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self._editions("corpus"), default=0)

    def speeches(self) -> DataFrame:
        """Return the current, non-withdrawn speeches, each with its last applied ``correction_id``, if any."""
        return (
            self._states(self.last_edition())
            .filter(~col("withdrawn"))
            .drop("issued_at", "withdrawn")
        )

    def quarantine(self) -> DataFrame:
        """Return one row per rejected correction, with the ``reason``."""
        return read_table(
            self.spark, join_path(self.folder, "quarantine"), QUARANTINE_SCHEMA
        )

    def frequencies(self, version: int) -> DataFrame:
        """Return each term's ``doc_freq`` for a version, computing and storing it on first access.

        Only version 0 is computed in full. Later versions are updated incrementally from the nearest earlier
        stored counts, tokenising only the speeches corrected since then.
        """

        def write_frequencies(path: str, mode: str) -> None:
            (
                self._updated_frequencies(version)
                if version
                else self._filed_frequencies()
            ).write.parquet(path, mode)

        write_once(self.spark, self._path("frequencies", version), write_frequencies)
        return read_table(
            self.spark,
            self._path("frequencies", version),
            "term string, doc_freq bigint",
        )

    def _filed_frequencies(self) -> DataFrame:
        return document_frequency(
            drop_incomplete(repartition_small_scan(self._states(0))),
            tokenize("clean_speech"),
        )

    def _updated_frequencies(self, version: int) -> DataFrame:
        base_version = max(
            (v for v in self._editions("frequencies") if v < version), default=0
        )
        corrected = self._states(version).filter(isnotnull("correction_id"))
        new_states = stage(
            filter_newer_states(corrected, self._states(base_version)),
            "changed-speeches",
        )
        old_states = _filter_by_changed_ids(
            self._states(base_version), new_states, "left_semi"
        )
        counts = self.frequencies(base_version).unionByName(
            compute_doc_freq_delta(old_states, new_states, tokenize("clean_speech"))
        )
        return counts.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"))

    def _states(self, version: int) -> DataFrame:
        return read_table(self.spark, self._path("corpus", version), STATE_SCHEMA)

    def _editions(self, table: str) -> list[int]:
        suffixes = (
            name.removeprefix(f"{table}-")
            for name in list_names(self.spark, self.folder)
        )
        all_versions = map(int, filter(str.isdigit, suffixes))
        return [
            version
            for version in all_versions
            if is_committed(self.spark, self._path(table, version))
        ]

    def _path(self, table: str, version: int) -> str:
        return join_path(self.folder, f"{table}-{version}")


def _filter_by_changed_ids(
    states: DataFrame, changed: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join on ``speech_id``. The corpus is not shuffled if the changed ids fit the broadcast budget."""
    changed_ids = LookupTable.of(
        changed.select("speech_id", lit(1).alias("load")), ["speech_id"], "load"
    )
    return states.join(
        changed_ids.table.hint("broadcast" if changed_ids.fits else "merge"),
        "speech_id",
        how,
    )
