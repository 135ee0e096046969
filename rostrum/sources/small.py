"""Collect small DataFrames to the driver and create them from local rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame to the driver, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {description}")
    return rows


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
