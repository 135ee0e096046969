"""Writers for job results, and readers for the report formats that have no embedded schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    sort_array,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, LongType, StructField, StructType

from rostrum.functions.columns import ColumnOrName
from rostrum.sources.files import join_path, claim_output_folder
from rostrum.sources.scratch import new_scratch_path

TERM_SEPARATOR = ", "

_CSV_OPTIONS = {
    "dateFormat": "dd/MM/yyyy",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Greek-to-Latin transliteration table, for folder names that are safe on any file system.
_GREEK = "αβγδεζηθικλμνξοπρσςτυφχψωάέήίόύώϊϋ"
_LATIN = "avgdezitiklmnxoprsstyfhpoaeiioyoiy"


class Reports:
    """Writer for a job's output folder. Each report has its own subfolder, which is overwritten on rerun.

    The folder must be new, empty or the output of an earlier run. If no folder is given, reports are written
    to shared scratch storage and kept until the application exits.
    """

    mode = "overwrite"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "reports")
        claim_output_folder(spark, self.folder)

    def path(self, name: str) -> str:
        """Return the subfolder of the named report."""
        return join_path(self.folder, name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of any size as Parquet and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name), self.mode)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(
        self, name: str, summary: DataFrame, order_by: Sequence[ColumnOrName] = ()
    ) -> None:
        """Write a small summary as a single CSV file with a header."""
        df = summary.repartition(1)
        df = df.sortWithinPartitions(*order_by) if order_by else df
        df.write.options(**_CSV_OPTIONS).csv(self.path(name), self.mode, header=True)

    def csv_per(
        self,
        name: str,
        summary: DataFrame,
        partition_key: str,
        order_by: Sequence[ColumnOrName],
    ) -> None:
        """Write one CSV file with a header for each value of ``partition_key``."""
        df = summary.withColumn("report", slugify_label(partition_key)).repartition(
            "report"
        )
        writer = df.sortWithinPartitions("report", *order_by).write.partitionBy(
            "report"
        )
        writer.options(**_CSV_OPTIONS).csv(self.path(name), self.mode, header=True)


def slugify_label(label_col: str) -> Column:
    """Return an ASCII slug for a label. A hash suffix distinguishes labels that differ only in case or spacing."""
    slug = regexp_replace(
        translate(lower(label_col), _GREEK, _LATIN), "[^a-z0-9]+", "_"
    )
    return concat_ws("-", substring(slug, 1, 80), lower(F.hex(xxhash64(label_col))))


def write_matrices(
    cells: DataFrame, entity_col: str, path: str, mode: str = "errorifexists"
) -> None:
    """Write each entity's ``intensity`` matrix as a comma-separated file, with years in ascending order.

    The header contains the entity's quoted name and the years. Each subsequent line contains a year and its values.
    """
    matrix_rows = (
        cells.withColumn("report", slugify_label(entity_col))
        .repartition(cells.sparkSession.sparkContext.defaultParallelism, "report")
        .groupBy("report", entity_col, "year_a")
        .agg(sort_array(collect_list(struct("year_b", "intensity"))).alias("row"))
    )
    quoted_name = format_string(
        '"%s"', replace(coalesce(entity_col, lit("")), lit('"'), lit('""'))
    )
    header = concat_ws(",", quoted_name, col("row.year_b").cast("array<string>"))
    values = concat_ws(
        ",", col("year_a").cast("string"), col("row.intensity").cast("array<string>")
    )
    text = concat_ws(
        "\n", when(col("year_a") == array_min("row.year_b"), header), values
    )
    lines = matrix_rows.sortWithinPartitions("report", "year_a").select("report", text)
    lines.write.mode(mode).partitionBy("report").text(path)


def write_topic_terms(terms: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single text file with one line per topic, listing its terms in rank order."""
    term_list = array_join(
        sort_array(collect_list(struct("rank", "term")))["term"], TERM_SEPARATOR
    )
    lines = terms.groupBy("topic_id").agg(term_list.alias("line"))
    lines.repartition(1).sortWithinPartitions("topic_id").select("line").write.mode(
        mode
    ).text(path)


def read_topic_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each ``line`` of a topics file without its trailing whitespace, numbered from 0 as ``topic_id``.

    The parts of a folder count as one file, in the order of their names.
    """
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path, lineSep="\n").select(
        "value", position.alias("position")
    )
    # An unpartitioned window is safe here because there is only one row per topic.
    topic_id = row_number().over(Window.orderBy("position")) - 1
    return lines.select(
        topic_id.alias("topic_id"), rtrim("value", lit(" \t\v\f\r")).alias("line")
    )


def read_topic_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_topic_terms` output as ``topic_id``, ``rank`` and ``term``, deduplicating terms per topic."""
    exploded = posexplode(split("line", TERM_SEPARATOR)).alias("place", "term")
    terms = (
        read_topic_lines(spark, path)
        .select("topic_id", exploded)
        .filter(col("term") != "")
    )
    return (
        terms.groupBy("topic_id", "term")
        .agg((F.min("place") + 1).alias("rank"))
        .select("topic_id", "rank", "term")
    )


def write_trends(trends: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a time series of ``sitting_day`` and counts as a single headerless CSV file, in date order."""
    trends.repartition(1).sortWithinPartitions("sitting_day").write.options(
        **_CSV_OPTIONS
    ).csv(path, mode)


def read_trends(spark: SparkSession, path: str, count_cols: Sequence[str]) -> DataFrame:
    """Read :func:`write_trends` output with the given count column names, adding a one-based ``day_no``."""
    fields = [
        StructField("sitting_day", DateType()),
        *(StructField(name, LongType()) for name in count_cols),
    ]
    series = (
        spark.read.schema(StructType(fields))
        .options(**_CSV_OPTIONS, mode="FAILFAST")
        .csv(path)
    )
    # An unpartitioned window is safe here because there is only one row per day.
    day_no = row_number().over(Window.orderBy("sitting_day"))
    return series.select("sitting_day", day_no.alias("day_no"), *count_cols)
