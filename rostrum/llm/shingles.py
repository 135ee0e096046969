"""Build word shingle sets for the distinct texts in a corpus, sorted by ascending document frequency."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType

from rostrum.llm.batches import (
    Fields,
    WordBatch,
    lengths_to_offsets,
    rabin_karp,
    sum_segments,
)
from rostrum.llm.documents import text_key
from rostrum.llm.tally import HashEntries, HashAggregator
from rostrum.operators.lookup import LookupTable
from rostrum.sources.scratch import stage, stage_with_metrics

# Base of the rolling hash (an arbitrary odd number).
_HASH_BASE = 0x9E3779B97F4A7C15
_SMALL_COPY_LIMIT = 8


def shingle_sets(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Stage one row per distinct text, with its ``key``, ``first_id``, a unique ``set_id`` and the set ``size``.

    A text is a similarity candidate if at least ``percent`` percent of its shingles also occur in other texts.
    For candidates, ``shared`` lists the hashes of those shingles by ascending document frequency, then by
    hash, and ``oddity`` is the mean reciprocal document frequency of the text's shingles. Both are null for
    other texts. Counting by truncated hash can only overestimate a frequency, and does so consistently
    across texts, so no similar pair is missed.
    """
    keyed = docs.select(text_key().alias("key"), col("doc_id").cast("bigint"), "text")
    text_stats = keyed.groupBy("key").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        F.max(octet_length("text")).alias("bytes"),
    )
    text_stats, metrics = stage_with_metrics(text_stats, "texts", bytes=F.sum("bytes"))

    # Duplicates hash to the same block, so keep only the first id of each hot key before the shuffle to limit skew.
    hot_keys = LookupTable.of(
        text_stats.filter(col("copies") > _SMALL_COPY_LIMIT), ["key"], "copies"
    ).hot
    keyed = keyed.join(broadcast(hot_keys), "key", "left")
    is_needed = col("copies").isNull() | col("doc_id").eqNullSafe(col("first_id"))
    keyed = keyed.filter(is_needed).select("key", "doc_id", "text")

    frequency_agg = HashAggregator(
        partial(_build_shingle_entries, width=width, percent=percent),
        np.add,
        "int",
        "bigint",
    )
    schema = StructType.fromDDL(
        "key binary, first_id bigint, size bigint, shared array<bigint>, oddity double"
    )
    sets = frequency_agg.over(keyed, col("key"), metrics["bytes"] / block_bytes, schema)
    return stage(
        sets.withColumn("set_id", monotonically_increasing_id()), "shingle-sets"
    )


def _build_shingle_entries(block: pa.Table, width: int, percent: int) -> HashEntries:
    indexed = block.select(["key", "doc_id"]).append_column(
        "row", pa.array(np.arange(len(block)))
    )
    distinct = indexed.group_by("key", use_threads=False).aggregate(
        [("doc_id", "min"), ("row", "min")]
    )
    hashes, bounds = _distinct_shingle_hashes(
        block["text"].take(distinct["row_min"]).combine_chunks(), width
    )
    sizes = np.diff(bounds)

    def build_sorted_sets(frequencies: np.ndarray) -> Fields:
        shared = [None] * len(sizes)
        rarity = [None] * len(sizes)
        is_candidate = (sizes > 0) & (
            100 * sum_segments(frequencies > 1, bounds) >= percent * sizes
        )
        for row in np.flatnonzero(is_candidate):
            segment = slice(bounds[row], bounds[row + 1])
            rarest_first = np.argsort(frequencies[segment], kind="stable")
            shared[row] = hashes[segment][
                rarest_first[np.count_nonzero(frequencies[segment] == 1) :]
            ].view(np.int64)
            rarity[row] = np.mean(1 / frequencies[segment])
        id_fields = {"key": distinct["key"], "first_id": distinct["doc_id_min"]}
        return {**id_fields, "size": sizes, "shared": shared, "oddity": rarity}

    return HashEntries(
        hashes.astype(np.int32),
        hashes,
        np.ones(len(hashes), np.int64),
        build_sorted_sets,
    )


def _distinct_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with the per-text offsets."""
    words = WordBatch.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    starts, text_indices = words.window_starts(widths)
    hashes = rabin_karp(words.hashes(), starts, widths[text_indices], _HASH_BASE)
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for segment in np.split(hashes, bounds[1:-1]):
        segment.sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_new], lengths_to_offsets(is_new)[bounds]
