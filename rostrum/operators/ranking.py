"""Top-N selection and ranking. All orderings are descending, and ties go to the greater key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    rank,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StringType

from rostrum.functions.columns import ColumnOrName, as_column, same
from rostrum.functions.vectors import round_score
from rostrum.sources.scratch import get_shuffle_partitions

# The largest window group limit that Spark pushes down before a shuffle.
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

# Maximum fan-in when merging a group's partial top-N results.
MERGE_WIDTH = 256


def top_n(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    A skewed group is never shuffled whole to one task. For ``n`` up to 1000, or any ``n`` without ``group_cols``,
    Spark applies the limit in each task before the shuffle. Larger limits are first applied per salt bucket.
    """
    sort_cols = [as_column(key).desc() for key in order_by]
    if not group_cols:
        df = df.orderBy(*sort_cols).limit(n)
    elif n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        df = _salted_top_n(df, order_by, n, group_cols)
    has_string_key = any(
        isinstance(df.schema[key].dataType, StringType) for key in group_cols
    )
    window = same(*group_cols) if has_string_key else Window.partitionBy(*group_cols)
    row_number = F.row_number().over(window.orderBy(*sort_cols))
    return df.withColumn("rank", row_number).filter(col("rank") <= n)


def top_terms(
    weights: DataFrame, doc_cols: Sequence[str], k: int, score_col: str = "weight"
) -> DataFrame:
    """Return each document's top ``k`` terms, ranked by score rounded to nine decimals and then by term."""
    return top_n(weights, [round_score(score_col), "term"], k, doc_cols)


def rank_report(
    report: DataFrame, order_by: Sequence[ColumnOrName], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank all rows of an aggregated report within each group. Tied rows share a ``rank``."""
    sort_cols = [as_column(key).desc() for key in order_by]
    return report.withColumn(
        "rank", rank().over(Window.partitionBy(*group_cols).orderBy(*sort_cols))
    )


def _salted_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, group_cols: Sequence[str]
) -> DataFrame:
    """Reduce each group to at most ``MERGE_WIDTH * n`` rows that include its top ``n``.

    Each group is split into as many salt buckets as there are shuffle partitions. The salt includes the row's current
    partition ID, so that large numbers of tied rows are also distributed.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    salt = pmod(xxhash64(*order_by, spark_partition_id()), lit(num_buckets))
    window = Window.partitionBy("_share", *group_cols).orderBy(
        *(as_column(key).desc() for key in order_by)
    )
    while num_buckets > 1:
        ranked = df.withColumn("_share", salt).withColumn(
            "_place", F.row_number().over(window)
        )
        df = ranked.filter(col("_place") <= n)
        salt = floor(col("_share") / MERGE_WIDTH)
        num_buckets = math.ceil(num_buckets / MERGE_WIDTH)
    return df.drop("_share", "_place")
