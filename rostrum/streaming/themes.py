"""Theme reports over a stream of speeches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from rostrum.functions.matching import Lexicon
from rostrum.functions.text import tokenize
from rostrum.operators.corpus import drop_incomplete, with_day
from rostrum.operators.themes import compute_share_lift, tag_themes, theme_counts
from rostrum.sources.scratch import stage
from rostrum.sources.tables import upsert_partitions
from rostrum.streaming.base import StreamingAggregationJob


class ThemeLift(StreamingAggregationJob):
    """Maintains theme counts per party and refreshes the share and lift ``report`` after every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self.lexicon = lexicon

    def totals(self, stream: DataFrame) -> DataFrame:
        return theme_counts(
            drop_incomplete(stream),
            self.lexicon,
            tokenize("speech"),
            ["political_party"],
        )

    def publish(self, totals_df: DataFrame) -> None:
        compute_share_lift(totals_df, "political_party").write.parquet(
            self.path("report"), "overwrite"
        )

    def result(self) -> DataFrame:
        metrics_schema = (
            "participation double, baseline double, scaled_participation double"
        )
        return self.table(
            "report", f"theme string, political_party string, {metrics_schema}"
        )


class SittingThemes(StreamingAggregationJob):
    """Counts speeches and distinct speakers per sitting and theme, rewriting only the changed years of ``trend``."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self.lexicon = lexicon

    def totals(self, stream: DataFrame) -> DataFrame:
        tagged_df = tag_themes(
            with_day(drop_incomplete(stream)), self.lexicon, tokenize("speech")
        )
        return tagged_df.groupBy("sitting_day", "theme", "member_name").agg(
            count("*").alias("speeches")
        )

    def publish(self, totals_df: DataFrame) -> None:
        by_day_and_theme = totals_df.groupBy(
            "sitting_day", "theme", year("sitting_day").alias("sitting_year")
        )
        trend_df = by_day_and_theme.agg(
            F.sum("speeches").alias("speeches"), count("*").alias("members")
        )
        upsert_partitions(stage(trend_df, "trend"), self.path("trend"), "sitting_year")

    def result(self) -> DataFrame:
        return self.table(
            "trend", "sitting_day date, theme string, speeches bigint, members bigint"
        )
