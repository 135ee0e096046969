"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

Spark partitions the shingle sets into cells of bounded size. Each cell indexes its sets in a
:class:`~rostrum.llm.count_tree.CountTree`, which prunes by overlap bounds and verifies the candidate pairs.

Candidates come from prefix filtering: two similar sets share one of the rarest shingles of each, so sets
are bucketed by those shingles. Buckets with the same hub (their grouping key) are processed together, so a
set is shuffled once per hub rather than once per shingle. An oversized hub is split into partitions, and
its cells are pairs of partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rostrum.llm.batches import lengths_to_offsets
from rostrum.llm.count_tree import CountTree
from rostrum.llm.documents import row_key, text_key, unique_column_name, join_results
from rostrum.llm.shingles import shingle_sets
from rostrum.llm.tally import BLOCK_BYTES
from rostrum.operators.graph import component_labels
from rostrum.sources.scratch import stage, stage_with_metrics

# Fixed weight added to each set's shingle count, so that a cell of tiny sets is also bounded in size.
_SET_OVERHEAD = 64

# Spreading a hub over more tasks replicates its inner members. This caps that cost as a fraction of the hub's weight.
_SPREADING_COST = 1 / 16


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity settings and per-task size limits for the join.

    Each text is represented by its distinct shingles of ``width`` words, with A to Z lower-cased. A shorter
    text is a single shingle, and a text without words has no shingles and never matches. Sets are compared
    by 64-bit shingle hashes and match if their similarity is at least ``percent``. ``block_bytes`` and
    ``part_shingles`` do not affect the result.
    """

    width: int = 5
    percent: int = 80
    block_bytes: int = BLOCK_BYTES
    part_shingles: int = 2**19

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")


def group_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the row's connected component.

    Pairs that are already connected are not compared, so a cluster of near-duplicates takes linear work.
    A null or empty text forms its own component, and long texts are not truncated. Duplicate rows are
    treated like any other duplicates. A component's id is null only if all its ids are null. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = when(result["size"] > 0, result["component_id"]).otherwise(
            col("doc_id")
        )
        return {"n_shingles": result["size"], "component_id": component_id}

    return join_results(
        docs, text_key(), _assign_text_components(docs, join), build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return the row with the minimum id, unchanged, from each group of :func:`group_near_duplicates`.

    Ties are broken by the smaller text digest, and identical rows are deduplicated. Rows without words
    each form their own group, so they are all kept.
    """
    key_col = unique_column_name(docs, "_key")
    row_num_col = unique_column_name(docs, "_turn")
    representatives = _assign_text_components(docs, join).filter(
        col("is_first") & (col("size") > 0)
    )
    keys = representatives.withColumn("doc_id", col("component_id")).select(
        row_key(col("key")).alias(key_col)
    )
    matched = docs.withColumn(key_col, row_key()).join(keys, key_col, "left_semi")
    matched = matched.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    blank_docs = docs.filter(col("text").isNull() | col("text").rlike(r"\A\s*+\z"))
    return (
        matched.filter(col(row_num_col) == 1)
        .drop(key_col, row_num_col)
        .union(blank_docs)
    )


def find_similar_texts(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each document to its representative.

    A text is represented by the minimum id among its exact duplicates. Pairs are ``(first_id, second_id,
    similarity)`` with the smaller id first, and the mapping has ``(doc_id, representative_id)`` for every
    row. A cluster of near-duplicates has quadratically many pairs; :func:`group_near_duplicates` avoids this.
    """
    sets = shingle_sets(docs, join.width, join.percent, join.block_bytes)
    members = (
        _build_prefix_buckets(sets, join)
        .select(col("leader.set_id").alias("hub"), "set_id", "size")
        .distinct()
    )
    cells = _partition_into_cells(
        members.withColumn("label", col("set_id")), sets, join, all_meet=True
    )

    def find_pairs(cell: pa.Table, tree: CountTree) -> list:
        left_rows, right_rows, overlaps = (
            np.array(list(tree.all_links()), np.int64).reshape(-1, 3).T
        )
        id_columns = [
            cell[name].take(rows)
            for name in ("set_id", "first_id")
            for rows in (left_rows, right_rows)
        ]
        sizes = cell["size"].to_numpy()
        return [
            *id_columns,
            overlaps / (sizes[left_rows] + sizes[right_rows] - overlaps),
        ]

    pairs = _search(
        cells,
        join,
        find_pairs,
        a="bigint",
        b="bigint",
        one="bigint",
        other="bigint",
        similarity="double",
    )
    pairs = pairs.select(
        least("a", "b"),
        greatest("a", "b"),
        array_sort(array("one", "other")),
        "similarity",
    )
    pairs = pairs.toDF("a", "b", "ids", "similarity").distinct()

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "representative_id": when(result["size"] > 0, result["first_id"]).otherwise(
                col("doc_id")
            )
        }

    membership = join_results(
        docs, text_key(), sets.select("key", "size", "first_id"), build_output_columns
    )
    return (
        pairs.select(
            pairs.ids[0].alias("first_id"),
            pairs.ids[1].alias("second_id"),
            "similarity",
        ),
        membership.select("doc_id", "representative_id"),
    )


def _assign_text_components(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Stage one row per distinct text: ``key``, ``size``, ``component_id`` and the representative flag ``is_first``."""
    sets = shingle_sets(docs, join.width, join.percent, join.block_bytes)
    labelled = _with_component_labels(
        sets.select("set_id", "key", "size", "first_id"),
        _find_set_components(sets, join),
    )
    first = F.min(
        struct(col("first_id").isNull().alias("has_no_id"), "first_id", "key")
    ).alias("first")
    representatives = stage(labelled.groupBy("label").agg(first), "first-texts")
    component_id = col("first.first_id").alias("component_id")
    is_first = col("first.key") == col("key")
    texts = labelled.join(representatives, "label").select(
        "key", "size", component_id, is_first.alias("is_first")
    )
    return stage(texts, "components")


def _find_set_components(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the connected ``component`` of each ``node``, a set with at least one match.

    The first pass compares each set only with the most typical set across its buckets, which connects almost
    all near-duplicates. The second pass exhaustively searches the buckets that still span multiple components.
    """

    def find_spanning_edges(cell: pa.Table, tree: CountTree) -> list:
        labels = cell["label"].to_numpy()
        roots: dict[int, int] = {}
        for parent, child, _ in tree.spanning_links(labels):
            roots[labels[child]] = roots.get(labels[parent], labels[parent])
        return [
            np.fromiter(endpoints, np.int64)
            for endpoints in (roots.keys(), roots.values())
        ]

    def find_edges(members: DataFrame, all_meet: bool) -> DataFrame:
        return _search(
            _partition_into_cells(members, sets, join, all_meet),
            join,
            find_spanning_edges,
            source="bigint",
            target="bigint",
        )

    buckets = _build_prefix_buckets(sets, join)
    assignments = buckets.groupBy("set_id", "size").agg(
        F.min("leader")["set_id"].alias("hub")
    )
    hubs = sets.join(
        assignments.select(col("hub").alias("set_id")).distinct(), "set_id"
    )
    members = assignments.filter(col("set_id") != col("hub")).union(
        hubs.select("set_id", "size", "set_id")
    )
    components = component_labels(
        find_edges(members.withColumn("label", col("set_id")), all_meet=False)
    )

    cross_edges = find_edges(
        _filter_multi_label_buckets(_with_component_labels(buckets, components)),
        all_meet=True,
    )
    cross_edges, metrics = stage_with_metrics(cross_edges, "bridges", rows=count("*"))
    return (
        component_labels(cross_edges.union(components))
        if metrics["rows"]
        else components
    )


def _build_prefix_buckets(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Stage rows ``(shingle, set_id, size, leader)`` such that any two similar sets share a bucket.

    They share the bucket of their rarest common shingle. Only shingles from that position on can overlap,
    which gives an upper bound, ``reach``, on the size of a matching set. A bucket's ``leader`` is its set
    with the lowest ``oddity``.
    """
    percent, size = join.percent, col("size")
    prefix = F.slice(
        "shared", 1, (F.size("shared") - ceil(percent * size / 100) + 1).cast("int")
    )
    sets = sets.withColumn("n_shared", F.size("shared"))
    entries = sets.select("set_id", "size", "oddity", "n_shared", posexplode(prefix))
    max_match_size = (
        floor((100 + percent) * (col("n_shared") - col("pos")).cast("bigint") / percent)
        - size
    )
    entries = entries.select(
        col("col").alias("shingle"),
        "set_id",
        "size",
        "oddity",
        max_match_size.alias("reach"),
    )

    summaries = entries.groupBy("shingle").agg(
        F.min(struct("oddity", "set_id")).alias("leader"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        count("*").alias("sets"),
    )
    entries = entries.join(
        stage(summaries.filter(col("sets") > 1), "bucket-summaries"), "shingle"
    )
    entries = entries.filter(
        (col("reach") >= col("smallest")) & (size <= col("farthest"))
    )
    return stage(entries.select("shingle", "set_id", "size", "leader"), "buckets")


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``label`` for each row's ``set_id``, defaulting to the ``set_id`` itself."""
    joined = rows.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("label", coalesce("component", "set_id")).drop("component")


def _filter_multi_label_buckets(buckets: DataFrame) -> DataFrame:
    """Return the sets in buckets with multiple labels, using each bucket's most frequent label as its ``hub``."""
    label_counts = buckets.groupBy("shingle", "label").count()
    top_label = F.max(struct("count", "label"))["label"]
    hubs = label_counts.groupBy("shingle").agg(
        top_label.alias("hub"), count("*").alias("labels")
    )
    hubs = stage(hubs.filter(col("labels") > 1), "divided-buckets")
    return (
        buckets.join(hubs, "shingle")
        .select("hub", "set_id", "size", "label")
        .distinct()
    )


def _partition_into_cells(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, all_meet: bool
) -> DataFrame:
    """Assign members ``(hub, set_id, size, label)`` to cells ``(hub, low, high)`` and join in their shingles.

    A cell is a pair of hash partitions. Inner members, whose label equals the hub, need not be compared with
    each other. Every outer member shares a cell with every inner member and, with ``all_meet``, with every
    other outer member too. Outer partitions are numbered first. Without ``all_meet``, outer members are
    spread over many tasks even if they would fit in fewer partitions.
    """
    members = stage(members, "members")
    is_inner = col("label") == col("hub")
    weight = col("size") + _SET_OVERHEAD

    def sum_weight(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    def count_partitions(condition: Column, min_partitions: Column) -> Column:
        by_weight = ceil(sum_weight(condition) / join.part_shingles)
        return least(greatest(by_weight, min_partitions), count_if(condition))

    parallelism = (
        1
        if all_meet
        else int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    max_replicas = floor(
        try_divide(_SPREADING_COST * sum_weight(~is_inner), sum_weight(is_inner))
    )
    layout = members.groupBy("hub").agg(
        count_partitions(~is_inner, least(max_replicas, lit(parallelism))).alias(
            "outer"
        ),
        # Keep one inner partition even if it is empty, or a single outer partition would belong to no cell.
        greatest(count_partitions(is_inner, lit(1)), lit(1)).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    set_hash = xxhash64("set_id")
    partition_id = when(is_inner, n_outer + pmod(set_hash, n_inner)).otherwise(
        pmod(set_hash, n_outer)
    )
    paired_ids = when(is_inner, sequence(lit(0), n_outer - 1)).otherwise(
        sequence(lit(0) if all_meet else n_outer, n_outer + n_inner - 1)
    )
    cells = members.join(stage(layout.filter(n_outer > 0), "cell-layout"), "hub")
    cells = cells.select(
        "hub",
        "set_id",
        "label",
        partition_id.alias("part"),
        explode(paired_ids).alias("partner"),
    )
    cells = cells.filter(col("part") != col("partner")).select(
        "hub",
        "set_id",
        "label",
        least("part", "partner").alias("low"),
        greatest("part", "partner").alias("high"),
    )
    return cells.join(
        sets.filter(col("shared").isNotNull()).select(
            "set_id", "first_id", "size", "shared"
        ),
        "set_id",
    )


def _search(
    cells: DataFrame,
    join: JaccardJoin,
    find: Callable[[pa.Table, CountTree], list],
    **types: str,
) -> DataFrame:
    """Build a tree index for each cell, inner members first, and return the columns that ``find`` produces."""

    def search_cell(cell: pa.Table) -> pa.Table:
        is_outer = cell["label"].to_numpy() != cell["hub"].to_numpy()
        cell = cell.take(np.lexsort([cell["set_id"].to_numpy(), is_outer]))
        shared = cell["shared"].combine_chunks()
        offsets = lengths_to_offsets(shared.value_lengths().to_numpy())
        tree = CountTree(
            shared.flatten().to_numpy(), offsets, cell["size"].to_numpy(), join.percent
        )
        return pa.table(find(cell, tree), names=list(types))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    return cells.groupBy("hub", "low", "high").applyInArrow(search_cell, schema)
