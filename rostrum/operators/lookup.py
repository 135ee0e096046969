"""Skew-aware joins between a large fact table and a lookup table with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    floor,
    greatest,
    lit,
    log2,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)

from rostrum.functions.columns import all_of
from rostrum.sources.scratch import stage_with_metrics

BROADCAST_BUDGET_KEY = "spark.rostrum.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Minimum fact rows per key at which broadcasting the lookup row is cheaper than shuffling the facts.
_MIN_BROADCAST_LOAD = 16


@dataclass(frozen=True)
class LookupTable:
    """A staged table with one row per join key, a known size and a known load (fact row count) per key.

    Word counts are heavily skewed and the vocabulary grows with the corpus, so neither a shuffle join
    nor a broadcast join is safe on its own. A table within the session's broadcast budget is broadcast
    in full. Otherwise only the hot rows are broadcast: those whose share of the load exceeds their share
    of the budget. These fit the budget by construction, and each remaining key accounts for so few fact
    rows that it is safe to shuffle.
    """

    table: DataFrame
    keys: Sequence[str]
    load: str
    size: int
    total_load: int
    budget: int
    also_hot: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], load_col: str) -> Self:
        """Stage a DataFrame and measure its size and total load. ``load_col`` holds the fact row count per key."""
        table, metrics = stage_with_metrics(
            df,
            "lookup",
            size=F.sum(_estimate_row_bytes(df)),
            total_load=F.sum(load_col),
        )
        return cls(
            table,
            keys,
            load_col,
            **metrics,
            budget=get_broadcast_budget(df.sparkSession),
        )

    @classmethod
    def for_facts(cls, df: DataFrame, keys: Sequence[str], facts: DataFrame) -> Self:
        """Like :meth:`of`, but keep only the keys present in ``facts`` and use their row counts as the load."""
        key_counts = facts.groupBy(*keys).agg(count("*").alias("demand"))
        return cls.of(join_null_safe(df, key_counts, keys), keys, "demand")

    @property
    def fits(self) -> bool:
        """Whether the whole table fits within the broadcast budget."""
        return self.size <= self.budget

    @property
    def hot(self) -> DataFrame:
        """The rows to broadcast. Their total size never exceeds the budget."""
        return self.table if self.fits else self.table.filter(self._is_hot())

    @property
    def cold(self) -> DataFrame:
        """The rows to shuffle when the table exceeds the broadcast budget."""
        return self.table.filter(~self._is_hot())

    def widened(self) -> Self:
        """Return a lookup with more hot rows, up to half the budget because :meth:`attach` broadcasts them twice.

        Use for long-tailed keys, where the default hot rows use little of the budget and most facts get shuffled.
        """
        if self.fits:
            return self
        is_hot = build_hot_key_filter(
            self.table, self.load, _estimate_row_bytes(self.table), self.budget // 2
        )
        return replace(self, also_hot=is_hot & (col(self.load) >= _MIN_BROADCAST_LOAD))

    def split(self, budget_fraction: float = 1.0) -> tuple[DataFrame, DataFrame | None]:
        """Return the hottest rows that fit a fraction of the budget, and the remaining rows (``None`` if all fit).

        Use for wide rows, which cost far more to shuffle once per fact row than to broadcast.
        """
        max_bytes = int(self.budget * budget_fraction)
        if self.size <= max_bytes:
            return self.table, None
        is_hot = build_hot_key_filter(
            self.table, self.load, _estimate_row_bytes(self.table), max_bytes
        )
        return self.table.filter(is_hot), self.table.filter(~is_hot)

    def attach(self, facts: DataFrame) -> DataFrame:
        """Add the lookup's non-key columns to ``facts`` with a null-safe inner join."""
        hot_joined = join_null_safe(facts, broadcast(self.hot), self.keys)
        if self.fits:
            return hot_joined
        cold_facts = join_null_safe(
            facts, broadcast(self.hot.select(*self.keys)), self.keys, "left_anti"
        )
        return hot_joined.unionByName(
            join_null_safe(cold_facts, self.cold.hint("merge"), self.keys, hashed=True)
        )

    def _is_hot(self) -> Column:
        has_high_load = col(
            self.load
        ) / self.total_load * self.budget > _estimate_row_bytes(self.table)
        return has_high_load if self.also_hot is None else has_high_load | self.also_hot


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BUDGET_KEY, str(DEFAULT_BROADCAST_BYTES)))


def build_hot_key_filter(
    table: DataFrame, load_col: str, row_bytes: Column, budget: int
) -> Column:
    """Build a predicate selecting the rows with the highest load per byte that together fit within ``budget``.

    Rows are selected in whole log-scale buckets, four per doubling of that ratio, so only a few hundred sums are collected.
    """
    bucket = floor(4 * log2(greatest(load_col, lit(1)) / row_bytes))
    min_bucket = None
    for bucket_id, bucket_bytes in sorted(
        table.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        budget -= bucket_bytes
        if budget < 0:
            break
        min_bucket = bucket_id
    return lit(False) if min_bucket is None else bucket >= min_bucket


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Join on identically named keys using null-safe equality, keeping the left side's key columns.

    Spark sorts on an eight-byte prefix of the first key and compares whole rows on ties. ``hashed`` prepends a
    hash of the string keys to the join keys, which makes the sorts in a sort-merge join much cheaper.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    string_keys = [
        key
        for key in keys
        if hashed
        and left.schema[key].dataType == right.schema[key].dataType == StringType()
    ]
    if string_keys:
        conditions.insert(
            0, xxhash64(*string_keys) == xxhash64(*map(aliases.get, string_keys))
        )
    return left.join(right.withColumnsRenamed(aliases), all_of(conditions), how).drop(
        *aliases.values()
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes in Spark's in-memory format."""
    return F.expr(
        " + ".join(
            _build_byte_size_sql(f"`{field.name}`", field.dataType)
            for field in df.schema
        )
    )


def _build_byte_size_sql(expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({expr}), 0)"
        case ArrayType(elementType=NumericType() as element_type):
            return f"24L + {4 if element_type == IntegerType() else 8}L * coalesce(array_size({expr}), 0)"
        case ArrayType(elementType=element_type):
            return f"coalesce(aggregate({expr}, 24L, (n, item) -> n + {_build_byte_size_sql('item', element_type)}), 8)"
        case StructType(fields=fields):
            return " + ".join(
                [
                    "16L",
                    *(
                        _build_byte_size_sql(f"{expr}.`{f.name}`", f.dataType)
                        for f in fields
                    ),
                ]
            )
        case _:
            return "8L"
