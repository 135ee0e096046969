"""Substring deduplication: remove passages that already occur in an earlier document."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct
from pyspark.sql.types import StructType

from rostrum.llm.batches import Fields, WordBatch, covered, rabin_karp, sum_segments
from rostrum.llm.documents import SPANS_TYPE, unique_column_name, with_struct_fields
from rostrum.llm.tally import BLOCK_BYTES, HashEntries, HashAggregator

# Bases of two independent rolling hashes (unrelated odd numbers).
_KEY_BASE = 0x9E3779B97F4A7C15
_ROUTE_BASE = 0xD6E8FEB86659FD93
_MAX_DOC_ID = np.iinfo(np.int64).max
_WHITESPACE = list(b" \t\n\v\f\r")


def cut_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Each window is hashed with Rabin-Karp. The hashes are aggregated across the corpus to find the first
    document containing each one, and matching windows in later documents are merged into maximal intervals.
    Matching uses the original text, with a false positive rate of about one in ``10 ** 13`` windows.

    The intervals are removed from ``text`` and all other whitespace is preserved. Adds ``n_words`` (before
    removal), ``n_removed`` and ``removed`` (the intervals as word offsets). Null, empty and short texts are
    unchanged, and long texts are processed in full. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Other columns are preserved unless they share an
    output column's name. Empty input produces empty output. Each task holds about ``block_bytes`` of text
    at a time.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    passthrough = struct("*").withField("text", lit(None).cast("string"))
    rows = docs.select(col("doc_id").cast("bigint"), "text", passthrough.alias("rest"))
    schema = StructType.fromDDL(
        f"text string, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"
    )
    result_fields = schema.fieldNames()
    schema.add("rest", rows.schema["rest"].dataType)

    min_doc_id_agg = HashAggregator(
        partial(_build_window_entries, window=window), np.minimum, "bigint", "bigint"
    )
    deduped = min_doc_id_agg.over(
        rows, struct("doc_id", "text"), total_bytes / block_bytes, schema
    )
    result_col = unique_column_name(docs, "_cut")
    return with_struct_fields(
        deduped.select("rest.*", struct(*result_fields).alias(result_col)),
        col(result_col),
    ).drop(result_col)


def _build_window_entries(block: pa.Table, window: int) -> HashEntries:
    texts = block["text"].combine_chunks()
    words = WordBatch.of(texts)
    starts, text_indices = words.window_starts(window)
    doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[text_indices]
    hashes = words.hashes()

    def remove_duplicates(first_ids: np.ndarray) -> Fields:
        lengths = np.zeros(len(words.ids), np.int64)
        lengths[starts[first_ids < doc_ids]] = window
        is_removed = covered(lengths)
        intervals = words.spans(is_removed)
        n_removed = sum_segments(is_removed, words.bounds)
        deduped_texts = [
            _remove_word_intervals(texts[row], intervals[row])
            for row in np.flatnonzero(n_removed)
        ]
        return {
            "text": pc.replace_with_mask(
                texts,
                n_removed > 0,
                pa.array(deduped_texts, pa.binary()).view(texts.type),
            ),
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": intervals,
            "rest": block["rest"],
        }

    keys, routing_hashes = (
        rabin_karp(hashes, starts, window, base) for base in (_KEY_BASE, _ROUTE_BASE)
    )
    return HashEntries(keys.view(np.int64), routing_hashes, doc_ids, remove_duplicates)


def _remove_word_intervals(text: pa.StringScalar, intervals: pa.ListScalar) -> bytes:
    """Return the text as bytes, with the given word intervals and their trailing whitespace removed."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    is_space = np.isin(data, _WHITESPACE)
    offsets = np.append(
        np.flatnonzero(~is_space & np.append(True, is_space[:-1])), len(data)
    )
    keep_mask = np.ones(len(data), bool)
    for interval in intervals.as_py():
        keep_mask[offsets[interval["start"]] : offsets[interval["end"]]] = False
    return data[keep_mask].tobytes()
