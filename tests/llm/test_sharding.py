"""Batch scheduling of equal-weight groups matches per-group scheduling, and shards are written in order."""

from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm.sharding import schedule_shards, write_shards
from rostrum.sources.small import create_small_table


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 500), st.integers(1, 60), max_size=8),
    st.integers(1, 7),
)
def test_batch_scheduling_matches_greedy_per_group_assignment(
    counts_by_weight, num_shards
):
    loads = [0] * num_shards
    for weight, assigned_counts in schedule_shards(
        sorted(counts_by_weight.items(), reverse=True), num_shards
    ):
        expected = Counter()
        for _ in range(counts_by_weight[weight]):
            expected[shard := loads.index(min(loads))] += 1
            loads[shard] += weight
        assert assigned_counts == expected


def test_writes_duplicates_to_same_shard(spark, tmp_path):
    rows = [
        (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04}") for doc_id in range(300)
    ]
    write_shards(
        create_small_table(spark, rows, "doc_id int, text string"),
        5,
        str(tmp_path / "shards"),
    )
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pydict()
        for shard in range(5)
    ]
    assert [shard["slot"] for shard in shards] == [
        list(range(count)) for count in (100, 50, 50, 50, 50)
    ]
    assert set(shards[0]["text"]) == {"copy"}
    assert (
        sorted(
            row
            for shard in shards
            for row in zip(shard["doc_id"], shard["text"], strict=True)
        )
        == rows
    )
