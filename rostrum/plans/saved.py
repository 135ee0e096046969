"""Jobs that read artifacts saved by earlier jobs, without retraining or modifying them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from rostrum.operators.keywords import exclusive_terms
from rostrum.operators.placement import SubjectModel
from rostrum.sources.inputs import Inputs, Location
from rostrum.sources.reports import (
    TERM_SEPARATOR,
    Reports,
    read_topic_lines,
    read_topic_terms,
)


def place_speeches(
    spark: SparkSession, source: Location, output: str | None = None, *, model: str
) -> DataFrame:
    """Assign the input speeches to the clusters saved by ``speech_clusters`` in the ``model`` folder.

    Writes the assignments to the ``placed`` table.
    """
    assignments = SubjectModel.load(spark, model).place(
        Inputs(spark, source).speeches(), ["speech_id"]
    )
    return Reports(spark, output).table("placed", assignments)


def exclusive_topic_terms(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Return the terms unique to one line of a topics file, such as the one written by ``topic_trends``.

    ``topic_no`` (line number) and ``rank`` (position in the line) are 1-based. Writes ``exclusive_terms``
    with one row per topic, including topics with no exclusive terms.
    """
    path = Inputs(spark, source).source.folder
    topic_no = (col("topic_id") + 1).alias("topic_no")
    terms = (
        exclusive_terms(read_topic_terms(spark, path))
        .filter("is_exclusive")
        .select(topic_no, "rank", "term")
    )
    delimited_terms = array_join(
        sort_array(collect_list(struct("rank", "term")))["term"], TERM_SEPARATOR
    )
    by_topic = (
        read_topic_lines(spark, path)
        .select(topic_no)
        .join(terms, "topic_no", "left")
        .groupBy("topic_no")
    )
    Reports(spark, output).csv(
        "exclusive_terms", by_topic.agg(delimited_terms.alias("terms")), ["topic_no"]
    )
    return terms
