"""Size-balanced sharding that co-locates duplicate texts, using longest-processing-time (LPT) scheduling."""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from rostrum.llm.documents import (
    text_key,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from rostrum.sources.scratch import stage
from rostrum.sources.small import create_small_table

# Per-record overhead in bytes, added to the text size.
RECORD_BYTES = 8


def assign_shards(
    docs: DataFrame, num_shards: int, keep_text: bool = True
) -> DataFrame:
    """Add each row's ``size`` in bytes, its ``shard``, and its ``slot`` in that shard (consecutive from 0).

    Rows with identical text form a group, weighted by total size. Groups are assigned to the least-loaded
    shard in descending weight order, so shard loads differ by at most the largest weight. Groups of equal
    weight are interchangeable, so the scheduler only needs a count per weight. For ``B`` bytes that is fewer
    than ``sqrt(2 * B)`` counts; the groups and rows themselves are never collected to the driver.

    Null texts count as zero bytes and are grouped separately from empty texts. A very long text or a large
    group may fill a shard on its own. Ties go to the lower-numbered shard and are ordered by hashes of text
    and id. Duplicate rows and rows with null ids each get their own slot. Other columns are preserved unless
    they share an output column's name. Empty input produces empty output. With ``keep_text=False`` the
    result is a manifest and no text is shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = octet_length(text_or_empty()).cast("bigint") + RECORD_BYTES
    row = struct("*") if keep_text else struct("*").dropFields("text")
    rows = stage(
        docs.select(
            text_key().alias("key"), "doc_id", size.alias("size"), row.alias("row")
        ),
        "shard-rows",
    )
    groups = stage(
        rows.groupBy("key").agg(F.sum("size").alias("weight")), "shard-groups"
    )

    weight_counts = (
        groups.groupBy("weight").count().orderBy(desc("weight")).toLocalIterator()
    )
    quotas = (
        (weight, list(assigned), list(accumulate(assigned.values())))
        for weight, assigned in schedule_shards(weight_counts, num_shards)
    )
    plan = create_small_table(
        docs.sparkSession,
        quotas,
        "weight bigint, shards array<int>, ends array<bigint>",
    )
    shard = get("shards", F.size(F.filter("ends", lambda end: end <= col("number"))))
    assignments = (
        _with_group_row_numbers(groups, "weight", ["key"])
        .join(plan, "weight")
        .select("key", shard.alias("shard"))
    )

    rows = _with_group_row_numbers(
        rows.join(stage(assignments, "shard-places"), "key"), "shard", ["key", "doc_id"]
    )
    result_col = unique_column_name(docs, "_place")
    rows = rows.select(
        "row.*", struct("size", "shard", col("number").alias("slot")).alias(result_col)
    )
    return with_struct_fields(rows, col(result_col)).drop(result_col)


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with a contiguous range of slots in each file."""
    rows = (
        assign_shards(docs, num_shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    rows.write.parquet(path, partitionBy="shard")


def schedule_shards(
    weight_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield each weight with the number of its groups assigned to each shard.

    ``weight_counts`` must contain ``(weight, count)`` pairs in descending weight order.
    """
    heap = [(0, shard) for shard in range(num_shards)]
    for weight, count in weight_counts:
        assigned = Counter()
        if count > num_shards:
            # Bulk-assign groups up to the water-filling level. The heap would make the same assignments one by one.
            cumulative_loads = accumulate(sorted(load for load, _ in heap))
            level = min(
                (total + count * weight) // num_filled
                for num_filled, total in enumerate(cumulative_loads, 1)
            )
            assigned = +Counter(
                {shard: (level - load) // weight for load, shard in heap}
            )
            heap = sorted(
                (load + assigned[shard] * weight, shard) for load, shard in heap
            )
        for _ in range(count - assigned.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + weight, shard))
            assigned[shard] += 1
        yield weight, assigned


def _with_group_row_numbers(
    df: DataFrame, group_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add a consecutive, zero-based row ``number`` within each group.

    Groups are salted into slices to avoid skew. Each slice is numbered independently, and only a group's
    slice counts go through a single task to compute the offsets.
    """
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("slice", pmod(xxhash64(*key_cols), lit(num_slices)))
    slice_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - col("count")
    offsets = (
        df.groupBy(group_col, "slice")
        .count()
        .select(group_col, "slice", slice_offset.alias("offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "slice").orderBy(*key_cols)
    )
    return df.join(offsets, [group_col, "slice"]).withColumn(
        "number", col("offset") + row_number - 1
    )
