"""Tests that only long-tail terms are shuffled when a vocabulary exceeds the broadcast budget."""

from pyspark.sql import functions as F
from rostrum.operators.lookup import LookupTable
from rostrum.sources.small import create_small_table

# Counts are skewed towards one term, so no other term qualifies for broadcast by its token share.
TERM_COUNTS = (
    {"the": 20_000}
    | {f"mid{i}": 20 for i in range(20)}
    | {f"rare{i}": 1 for i in range(100)}
)


def test_widened_lookup_shuffles_only_long_tail_rows(spark, tight_budget):
    counts = create_small_table(
        spark, [*TERM_COUNTS.items(), (None, 1)], "term string, load bigint"
    )
    lookup = LookupTable.of(counts, ["term"], "load").widened()
    assert lookup.cold.agg(F.sum("load")).first()[0] == 101
    assert sorted(lookup.attach(counts.select("term")).collect(), key=str) == sorted(
        counts.collect(), key=str
    )
