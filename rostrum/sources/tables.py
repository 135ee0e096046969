"""Idempotent updates to plain Parquet tables, safe to retry after an interrupted run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rostrum.sources.files import exists
from rostrum.sources.small import collect_bounded, create_small_table

MAX_PARTITIONS = 100_000
SHARDS = 16


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_small_table(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(empty_df.columns)
        if exists(spark, path)
        else empty_df
    )


def shard_column(key: str) -> Column:
    """Return a hash-based ``shard`` partition column, for tables whose keys have no useful ordering."""
    return pmod(xxhash64(key), lit(SHARDS)).cast("int").alias("shard")


def upsert_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Upsert a staged DataFrame into a table, overwriting only the partitions that changed.

    ``partition_col`` must be a non-null integer column derived from the table's key, and ``df`` must contain complete
    partitions. Partitions are compared by checksum (a sum of row hashes), so unchanged ones are not shuffled. A
    partition left missing or partially written by an interrupted run also differs, and is repaired by the next call.
    """

    def compute_checksums(table: DataFrame) -> DataFrame:
        # Spark's hash skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
        return table.groupBy(partition_col).agg(F.sum(row_hash.cast("decimal(38, 0)")))

    mismatches = compute_checksums(df).subtract(
        compute_checksums(read_table(df.sparkSession, path, df.schema))
    )
    if changed := [
        row[partition_col]
        for row in collect_bounded(mismatches, MAX_PARTITIONS, "changed partitions")
    ]:
        writer = (
            df.filter(col(partition_col).isin(changed))
            .hint("rebalance", partition_col)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", partition_col
        )
