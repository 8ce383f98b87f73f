"""Article monitoring job that writes one message stream to four sinks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import seconds_between
from broadsheet.functions.numbers import sum_or_zero
from broadsheet.operators import messages
from broadsheet.operators.corpus import BUSY_COMMENT_THRESHOLD, PUBLISHED_COLUMN
from broadsheet.operators.stacking import union_all
from broadsheet.sources.formats import CSV
from broadsheet.sources.versions import AppendTable
from broadsheet.streaming.feed import (
    HIGH_COMMENT_SCHEMA,
    ArticleTitles,
    OutOfOrderArticles,
    window_table,
)
from broadsheet.streaming.job import PerBatchJob


@dataclass
class ArticleMonitor(PerBatchJob):
    """Print and log all ``titles``; write ``busy`` and ``out_of_order`` articles and keyword ``windows`` as CSV.

    One query writes all four sinks, so each message is read and decoded once and the outputs cover the same offsets.
    """

    keyword: str = messages.KEYWORD
    busy_threshold: int = BUSY_COMMENT_THRESHOLD

    def __post_init__(self) -> None:
        self.titles = ArticleTitles(self.spark, self.folder)
        self.busy = AppendTable(
            self.spark, f"{self.folder}/busy", HIGH_COMMENT_SCHEMA, CSV
        )
        self.out_of_order = OutOfOrderArticles(self.spark, self.folder)
        self.windows = window_table(self)

    def transform(self, stream: DataFrame) -> DataFrame:
        articles = messages.with_mention_flag(
            messages.decode_valid_articles(stream), self.keyword
        )
        return articles.select(
            *messages.MESSAGE_KEY,
            "title",
            PUBLISHED_COLUMN,
            "discussion_count",
            "mentioned",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.titles.write_batch(batch, batch_id)
        self.busy.append(messages.busy_articles(batch, self.busy_threshold), batch_id)
        self.out_of_order.write_batch(batch, batch_id)
        self.windows.merge(
            messages.count_mentions_by_window(batch), batch_id, _sum_window_counts
        )

    def result(self) -> DataFrame:
        """Return one row per ``sink`` with its ``row_count`` and the ``total`` of its main metric.

        The metrics are non-null titles, comments, seconds out of order, and keyword mentions.
        """
        outputs = {
            "titles": (self.titles.result(), F.col("title").isNotNull().cast("int")),
            "busy": (self.busy.read(), F.col("discussion_count")),
            "out_of_order": (
                self.out_of_order.result(),
                seconds_between(F.col(PUBLISHED_COLUMN), F.col("prev_date")),
            ),
            "windows": (self.windows.read(), F.col("mentions")),
        }
        return union_all(
            *(
                df.agg(
                    F.lit(sink).alias("sink"),
                    F.count("*").alias("row_count"),
                    sum_or_zero(metric).alias("total"),
                )
                for sink, (df, metric) in outputs.items()
            )
        )


def _sum_window_counts(windows: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("article_count", "mentions"))
    return windows.groupBy("window_start", "window_end").agg(*totals)
