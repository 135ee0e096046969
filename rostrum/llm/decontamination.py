"""Benchmark decontamination by winnowing (Schleimer et al., 2003), using only DataFrame operations.

The fingerprint of a word sequence is the minimum hash of its k-grams. Adjacent sequences usually share
that minimum, so each text has few fingerprints. Equal sequences have equal fingerprints, so joining
document and benchmark fingerprints never misses a shared window. Each hit is then expanded to the full
windows around it, which are checked for an exact match.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from rostrum.functions.columns import bind_once
from rostrum.llm.documents import SPANS_TYPE, row_key, text_or_empty, join_results
from rostrum.operators.lookup import LookupTable
from rostrum.sources.scratch import stage

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark ``(item_id, text)``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Matching is
    case-insensitive for ASCII letters. Adds ``n_words``, ``n_hit``, ``hits`` (maximal spans, as word offsets),
    ``item_ids`` (distinct, sorted as strings) and ``contaminated``, which is true if any words match and they
    make up at least ``min_percent`` of the document's words.

    Null or empty texts and items have no words, and long ones are not truncated. An item with a null id
    matches but is not listed. Rows are evaluated independently, so null ids and duplicate rows do not affect
    the result. Other columns are preserved unless a result column has the same name. Empty input gives empty
    output, and an empty benchmark matches nothing. Benchmark lookup tables are broadcast only if their
    measured size allows.
    """

    def result_columns(result: Column) -> dict[str, Column]:
        return {
            "n_hit": coalesce(result["n_hit"], lit(0)),
            "hits": coalesce(result["hits"], array()),
            "item_ids": coalesce(result["item_ids"], array()),
            "contaminated": coalesce(result["contaminated"], lit(False)),
        }

    with_counts = docs.withColumn("n_words", size(_normalized_words()).cast("bigint"))
    return join_results(
        with_counts,
        row_key(),
        _find_contaminated_spans(docs, benchmark, window, min_percent),
        result_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    contaminated = (
        _find_contaminated_spans(docs, benchmark, window, min_percent)
        .filter("contaminated")
        .select("key", "contaminated")
    )
    return join_results(
        docs,
        row_key(),
        contaminated,
        columns=lambda _: {},
        keep=lambda result: result.isNull(),
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    """Return a staged DataFrame with one row per document ``key`` that has a benchmark match."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = _tokenize_benchmark(benchmark, window)
    lengths = sorted(
        length for (length,) in items.select("length").distinct().collect()
    )
    strides = sorted({_compute_stride(length, window) for length in lengths}) or [
        window
    ]

    tokenized = docs.select(row_key().alias("key"), _normalized_words().alias("words"))
    doc_fingerprints = _winnow(
        tokenized.withColumn("n_words", size("words")), strides, window
    )
    item_fingerprints = _with_join_hint(
        _benchmark_fingerprints(items, strides, window), "fingerprint"
    )
    hits = doc_fingerprints.join(item_fingerprints, "fingerprint", "left_semi")
    matches = _expand_hits_to_ngrams(hits, lengths, window).join(
        _with_join_hint(_benchmark_ngrams(items), "phrase"), "phrase"
    )

    results = matches.groupBy("key", "n_words").agg(
        _merge_spans(collect_set(struct("start", "end"))).alias("hits"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    n_hit = aggregate(
        "hits",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    results = results.withColumn("n_hit", n_hit).withColumn(
        "contaminated", 100 * n_hit >= min_percent * col("n_words")
    )
    return stage(results.drop("n_words"), "contamination")


def _normalized_words() -> Column:
    spaces = " " * len(_SEPARATORS)
    normalized = translate(
        text_or_empty(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + spaces,
    )
    return array_remove(split(normalized, " "), "")


def _compute_stride(length: int, window: int) -> int:
    """Return the words covered per fingerprint. Short items round down to a power of two to limit distinct strides."""
    return window if length == window else 1 << (length.bit_length() - 1)


def _stride_column(length: Column, window: int) -> Column:
    return get(
        lit([_compute_stride(n, window) for n in range(1, window + 1)]), length - 1
    )


def _tokenize_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Tokenize items into ``words``, add their window ``length`` and drop items with no words."""
    items = benchmark.select(
        col("item_id").cast("string"), _normalized_words().alias("words")
    )
    return items.withColumn("length", least(size("words"), lit(window))).filter(
        col("length") > 0
    )


def _benchmark_fingerprints(
    items: DataFrame, strides: Sequence[int], window: int
) -> DataFrame:
    """Fingerprint the prefix of each benchmark window, using the stride for its length."""
    item_stride = _stride_column(col("length"), window)
    prefix_words = F.slice("words", 1, size("words") - col("length") + item_stride)
    fingerprints = _winnow(
        items.select("length", prefix_words.alias("words")), strides, window
    )
    return (
        fingerprints.filter(col("stride") == item_stride).groupBy("fingerprint").count()
    )


def _benchmark_ngrams(items: DataFrame) -> DataFrame:
    """Return each distinct window as a ``phrase``, with the ``item_ids`` that contain it."""
    ngrams = items.select(
        "item_id", explode(_word_ngrams(col("words"), col("length"))).alias("phrase")
    )
    return ngrams.groupBy("phrase").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.count("*").alias("count"),
    )


def _with_join_hint(df: DataFrame, join_key: str) -> DataFrame:
    """Hint a broadcast join if the table fits, else sort-merge so Spark can split skewed keys on the other side."""
    lookup = LookupTable.of(df, [join_key], "count")
    return lookup.table.drop("count").hint("broadcast" if lookup.fits else "merge")


def _winnow(tokenized: DataFrame, strides: Sequence[int], window: int) -> DataFrame:
    """Replace ``words`` with one row per ``stride`` and ``fingerprint``.

    ``position`` is the start of the first word sequence that selected the fingerprint, and ``context`` holds
    the words of every window that may have selected it. A k-gram slides out of the sequence after ``reach``
    steps, so a minimum that persists longer comes from another occurrence, which is also emitted.
    """

    def compute_minima(hashes: Column, stride: int) -> Column:
        kgram_size = stride // 2 + 1
        n_kgrams = stride - kgram_size + 1
        minima = _sliding_reduce(
            _sliding_reduce(hashes, kgram_size, xxhash64), n_kgrams, least
        )
        return struct(
            lit(stride).alias("stride"),
            lit(n_kgrams).alias("reach"),
            minima.alias("minima"),
        )

    word_hashes = transform("words", lambda word: xxhash64(word))
    by_stride = bind_once(
        word_hashes,
        lambda hashes: array(*(compute_minima(hashes, stride) for stride in strides)),
    )
    exploded = tokenized.select("*", inline(by_stride))
    exploded = exploded.select(
        "*", posexplode("minima").alias("position", "fingerprint")
    )

    def equals_previous(lag: Column | int) -> Column:
        return col("fingerprint").eqNullSafe(get("minima", col("position") - lag))

    context = F.slice("words", col("position") + 1, col("reach") + window - 1)
    fingerprints = exploded.filter(
        ~equals_previous(1) | equals_previous(col("reach"))
    ).withColumn("context", context)
    return fingerprints.drop("words", "minima", "reach")


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values by recursively combining two halves, which may overlap."""
    if width == 1:
        return values
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        count = greatest(size(halves) - shift, lit(0))
        return zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, shift + 1, count),
            lambda a, b: combine(a, b),
        )

    return bind_once(_sliding_reduce(values, width - shift, combine), combine_halves)


def _expand_hits_to_ngrams(
    hits: DataFrame, lengths: Sequence[int], window: int
) -> DataFrame:
    """Explode each hit's context into n-grams ``(phrase, start, end)`` for every length that maps to its stride."""
    length = col("length")
    start = col("position") + col("at")
    hits = hits.select(
        "*", explode(lit(list(lengths)).cast("array<int>")).alias("length")
    )
    hits = hits.filter(_stride_column(length, window) == col("stride"))
    hits = hits.select(
        "*", posexplode(_word_ngrams(col("context"), length)).alias("at", "phrase")
    )
    return hits.select(
        "key", "n_words", "phrase", start.alias("start"), (start + length).alias("end")
    )


def _word_ngrams(words: Column, length: Column) -> Column:
    """Return space-joined n-grams of ``length`` words. Using ``slice`` in a lambda would copy all words each time."""

    def build_ngram(start: Column) -> Column:
        return array_join(
            transform(sequence(start, start + length - 1), lambda i: get(words, i)), " "
        )

    return transform(
        when(size(words) >= length, sequence(lit(0), size(words) - length)), build_ngram
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, and a start greater than the previous end marks a gap.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind_once(
        starts, lambda starts: bind_once(ends, lambda ends: merge_sorted(starts, ends))
    )
