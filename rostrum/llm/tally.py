"""Aggregate one hash per word across the corpus and join the totals back to the documents.

Shuffling one row per hash would take several times the space of the text. Instead, documents are
hash-partitioned into evenly sized blocks, and hashes are shuffled as arrays:

1. Each block pre-aggregates its hashes and sends one array to each bucket of the hash space.
2. Each bucket merges the partial aggregates and returns only the totals that differ from a block's own.
3. Each block is cogrouped with its updated totals.

A hash takes one entry per block regardless of its frequency. Blocks and buckets grow in number with the
corpus, not in size, and their results do not depend on row order, so any task can be retried safely.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostrum.llm.batches import Fields, to_list_array

BLOCK_BYTES = 2**23

# Once there are enough tasks per core to balance the load, each task processes several blocks sequentially.
_TASKS_PER_CORE, _BLOCKS_PER_TASK = 16, 32


@dataclass(frozen=True)
class HashEntries:
    """A block's hashes and the value each contributes to the aggregate.

    An entry is identified by its key together with its bucket, which is selected by an independent hash in
    ``routes``. The collision probability therefore depends on the bucket size, not the corpus size.
    ``conclude`` maps the entries' corpus-wide totals to the block's output rows.
    """

    keys: np.ndarray
    routes: np.ndarray
    values: np.ndarray
    conclude: Callable[[np.ndarray], Fields]


@dataclass(frozen=True)
class HashAggregator:
    """A corpus-wide aggregation defined by an entry extractor, a combine function, and key and value SQL types."""

    entries_of: Callable[[pa.Table], HashEntries]
    combine: np.ufunc
    key_type: str
    value_type: str

    def over(
        self,
        docs: DataFrame,
        partition_key: Column,
        estimated_blocks: float,
        schema: StructType,
    ) -> DataFrame:
        """Aggregate about ``estimated_blocks`` blocks of documents. Rows with equal ``partition_key`` share a block."""
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(estimated_blocks), 2 * num_cores)
        num_tasks = max(
            min(num_blocks, _TASKS_PER_CORE * num_cores),
            math.ceil(num_blocks / _BLOCKS_PER_TASK),
        )
        blocks = docs.withColumn(
            "block", pmod(xxhash64(partition_key), lit(num_blocks))
        ).repartition(num_tasks, "block")
        shuffle_schema = f"bucket bigint, sender bigint, keys array<{self.key_type}>, values array<{self.value_type}>"
        arrow_schema = to_arrow_schema(schema)

        def pre_aggregate(block: pa.Table) -> pa.Table:
            return self._report(block, num_blocks)

        def merge_partials(partials: pa.Table) -> pa.Table:
            return self._answer(partials)

        def finalize_block(block: pa.Table, updates: pa.Table) -> pa.Table:
            return pa.table(self._conclude(block, updates, num_blocks), arrow_schema)

        partials_df = blocks.groupBy("block").applyInArrow(
            pre_aggregate, shuffle_schema
        )
        updates_df = (
            partials_df.repartition(num_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(merge_partials, shuffle_schema)
        )
        return (
            blocks.groupBy("block")
            .cogroup(updates_df.groupBy("sender"))
            .applyInArrow(finalize_block, schema)
        )

    def _report(self, block: pa.Table, num_buckets: int) -> pa.Table:
        entries = self.entries_of(block)
        buckets = _assign_buckets(entries.routes, num_buckets)
        unique_idx, group_ids, totals = self._aggregate(
            _composite_keys(buckets, entries.keys), entries.values
        )
        unique_idx.sort()
        destinations, payload = _pack_by_destination(
            buckets[unique_idx], entries.keys[unique_idx], totals[group_ids[unique_idx]]
        )
        return pa.table(
            {
                "bucket": destinations,
                "sender": pa.repeat(block["block"][0], len(destinations)),
                **payload,
            }
        )

    def _answer(self, partials: pa.Table) -> pa.Table:
        senders, keys, values = _unpack_entries(partials, "sender")
        _, group_ids, totals = self._aggregate(keys, values)
        changed = np.flatnonzero(totals[group_ids] != values)
        destinations, payload = _pack_by_destination(
            senders[changed], keys[changed], totals[group_ids[changed]]
        )
        return pa.table(
            {
                "bucket": pa.repeat(partials["bucket"][0], len(destinations)),
                "sender": destinations,
                **payload,
            }
        )

    def _conclude(self, block: pa.Table, updates: pa.Table, num_buckets: int) -> Fields:
        entries = self.entries_of(block)
        composite_keys = _composite_keys(
            _assign_buckets(entries.routes, num_buckets), entries.keys
        )
        unique_idx, group_ids, totals = self._aggregate(composite_keys, entries.values)
        buckets, keys, values = _unpack_entries(updates, "bucket")
        totals[
            np.searchsorted(composite_keys[unique_idx], _composite_keys(buckets, keys))
        ] = values
        return entries.conclude(totals[group_ids])

    def _aggregate(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group by key in ascending order. Return one input index per group, each input's group id, and the totals."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        is_start = np.ones(len(keys), bool)
        is_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
        group_ids = np.empty(len(keys), np.int32)
        group_ids[order] = np.cumsum(is_start, dtype=np.int32) - 1
        return (
            order[is_start],
            group_ids,
            self.combine.reduceat(
                values[order], np.flatnonzero(is_start), dtype=values.dtype
            ),
        )


def _assign_buckets(routing_hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((routing_hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def _composite_keys(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (buckets.astype(np.int64) << 32) + keys


def _pack_by_destination(
    destinations: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct destinations, with a list of keys and a list of values for each."""
    order = np.argsort(destinations, kind="stable")
    sorted_dests = destinations[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_dests, prepend=-1))
    bounds = np.append(starts, len(order))
    return sorted_dests[starts], {
        "keys": to_list_array(keys[order], bounds),
        "values": to_list_array(values[order], bounds),
    }


def _unpack_entries(
    packed: pa.Table, source_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, values = (packed[name].combine_chunks() for name in ("keys", "values"))
    sources = np.repeat(packed[source_col].to_numpy(), keys.value_lengths().to_numpy())
    return sources, keys.flatten().to_numpy(), values.flatten().to_numpy()
