"""Streaming jobs over article messages: ``partition_id, msg_offset, arrived_at, payload``.

Within a partition, offsets strictly increase from batch to batch, as with any message broker. Invalid messages
never fail a job.
"""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from broadsheet.functions.dates import format_month_partition, seconds_between
from broadsheet.operators import messages
from broadsheet.operators.corpus import BUSY_COMMENT_THRESHOLD, PUBLISHED_COLUMN
from broadsheet.operators.messages import ARTICLE_KEY, MESSAGE_KEY
from broadsheet.operators.sequence import filter_late_rows, out_of_order
from broadsheet.schemas import ARTICLE_FIELDS, ARTICLE_RECORD_SCHEMA
from broadsheet.sources.formats import CSV, PARQUET, FileFormat, delimited_format
from broadsheet.sources.versions import AppendTable, KeyedTable
from broadsheet.streaming.job import FileSinkJob, PerBatchJob
from broadsheet.streaming.sinks import print_on_executors
from broadsheet.streaming.watermarks import with_utc_watermark, with_ntz_window_bounds
from broadsheet.workspace import cached

POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"
HIGH_COMMENT_SCHEMA = f"{POSITION_SCHEMA}, title string, discussion_count int"
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, article_count bigint, mentions bigint"


class DecodeFeed(FileSinkJob):
    """Write decoded articles to ``output/status=decoded`` and invalid payloads to ``output/status=quarantined``."""

    schema = f"{POSITION_SCHEMA}, is_valid boolean, {ARTICLE_RECORD_SCHEMA}, payload string, status string"

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = F.col("is_valid")
        return messages.decode_articles(stream).select(
            *MESSAGE_KEY,
            is_valid,
            *ARTICLE_FIELDS,
            F.when(~is_valid, F.col("payload")).alias("payload"),
            F.when(is_valid, "decoded").otherwise("quarantined").alias("status"),
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return super().writer(df).partitionBy("status")

    def result(self) -> DataFrame:
        """Return all messages with ``is_valid`` and the article fields, which are null for invalid messages."""
        return super().result().drop("payload", "status")

    def articles(self) -> DataFrame:
        return (
            super()
            .result()
            .filter("status = 'decoded'")
            .select(*MESSAGE_KEY, *ARTICLE_FIELDS)
        )

    def quarantine(self) -> DataFrame:
        return (
            super()
            .result()
            .filter("status = 'quarantined'")
            .select(*MESSAGE_KEY, "payload")
        )


class ArticleTitles(PerBatchJob):
    """Print each incoming article's title on the executors and append it to a log table."""

    @property
    def _log(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/titles", f"{POSITION_SCHEMA}, title string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.decode_valid_articles(stream).select(*MESSAGE_KEY, "title")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self._log.has(batch_id):
            print_on_executors(batch, "title")
            self._log.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self._log.read()


@dataclass
class BusyArticles(FileSinkJob):
    """Write articles with more than ``threshold`` comments as CSV delimited by ``sep``."""

    threshold: int = BUSY_COMMENT_THRESHOLD
    sep: str = ","

    schema = HIGH_COMMENT_SCHEMA

    @property
    def file_format(self) -> FileFormat:
        return delimited_format(self.sep, multiline=True)

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.busy_articles(
            messages.decode_valid_articles(stream), self.threshold
        )


def _validated_max_offset() -> Column:
    """Return a partition's maximum offset. Out-of-order offsets fail the batch, as they invalidate earlier results."""
    offset_regressed = F.expr(
        "min(msg_offset) FILTER (WHERE NOT is_past) <= max(msg_offset) FILTER (WHERE is_past)"
    )
    return F.when(
        offset_regressed, F.raise_error("messages arrived out of offset order")
    ).otherwise(F.max("msg_offset"))


class _ArrivalOrderJob(PerBatchJob):
    """Base class for jobs that compare each article's date with those of earlier articles in its partition.

    The state is one row per partition, summarizing its previous messages. Prepending it to the batch allows using
    a batch operator, which can distribute a hot partition across many tasks, unlike keyed state.
    """

    name: ClassVar[str]
    schema: ClassVar[str]
    file_format: ClassVar[FileFormat] = PARQUET

    @abstractmethod
    def _find(self, articles: DataFrame) -> DataFrame:
        """Return the articles to report."""

    @abstractmethod
    def _date_to_keep(self) -> Column:
        """Return the aggregate expression for the date that a partition's next article is compared against."""

    @property
    def _found(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/{self.name}", self.schema, self.file_format
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.decode_valid_articles(stream).select(
            *MESSAGE_KEY, "title", PUBLISHED_COLUMN
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        state_schema = f"{POSITION_SCHEMA}, {PUBLISHED_COLUMN} timestamp_ntz"
        state_table = AppendTable(
            self.spark, f"{self.folder}/{self.name}_state", state_schema
        )
        previous_state = state_table.read_version(batch_id - 1).withColumn(
            "is_past", F.lit(True)
        )
        articles = previous_state.unionByName(
            batch.withColumn("is_past", F.lit(False)), allowMissingColumns=True
        )
        state_aggregates = _validated_max_offset().alias(
            "msg_offset"
        ), self._date_to_keep().alias(PUBLISHED_COLUMN)
        state_table.append(
            articles.groupBy("partition_id").agg(*state_aggregates), batch_id
        )
        self._found.append(self._find(articles), batch_id)

    def result(self) -> DataFrame:
        return self._found.read()


class OutOfOrderArticles(_ArrivalOrderJob):
    """Write articles dated before the previous article in their partition to CSV."""

    name = "out_of_order"
    schema = f"{POSITION_SCHEMA}, title string, {PUBLISHED_COLUMN} timestamp_ntz, prev_date timestamp_ntz"
    file_format = CSV

    def _find(self, articles: DataFrame) -> DataFrame:
        return out_of_order(articles, PUBLISHED_COLUMN, "msg_offset", ["partition_id"])

    def _date_to_keep(self) -> Column:
        return F.max_by(PUBLISHED_COLUMN, "msg_offset")


class LateArticles(_ArrivalOrderJob):
    """Report articles dated before the latest date seen in their partition, with their lateness in seconds."""

    name = "late"
    schema = f"{POSITION_SCHEMA}, {PUBLISHED_COLUMN} timestamp_ntz, watermark_time timestamp_ntz, seconds_late bigint"

    def _find(self, articles: DataFrame) -> DataFrame:
        late_articles = filter_late_rows(
            articles, PUBLISHED_COLUMN, "msg_offset", ["partition_id"]
        )
        return late_articles.withColumn(
            "seconds_late",
            seconds_between(F.col(PUBLISHED_COLUMN), F.col("watermark_time")),
        )

    def _date_to_keep(self) -> Column:
        return F.max(PUBLISHED_COLUMN)


def window_table(job: PerBatchJob) -> KeyedTable:
    """Return a job's CSV table of keyword windows, partitioned by month. A window's highest version has its latest counts."""
    month = format_month_partition(F.col("window_start"))
    return KeyedTable(
        job.spark, f"{job.folder}/windows", WINDOW_SCHEMA, ["window_start"], CSV, month
    )


@dataclass
class KeywordWindows(PerBatchJob):
    """Count articles and ``keyword`` mentions per sliding window of publication time, without dropping late data."""

    keyword: str = messages.KEYWORD

    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.count_mentions_by_window(
            messages.with_mention_flag(
                messages.decode_valid_articles(stream), self.keyword
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        window_table(self).upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return window_table(self).read()


@dataclass
class EvictingKeywordWindows(FileSinkJob):
    """Count keyword mentions per window with a watermark to bound state, appending each window once as CSV.

    A window is finalized once an article published ``lateness`` after the window's end has been seen. Articles
    that arrive for that window in later batches are dropped.
    """

    keyword: str = messages.KEYWORD
    lateness: str = "10 minutes"

    schema = WINDOW_SCHEMA
    file_format = CSV

    def transform(self, stream: DataFrame) -> DataFrame:
        mentions = messages.with_mention_flag(
            messages.decode_valid_articles(stream).dropna(subset=PUBLISHED_COLUMN),
            self.keyword,
        )
        return with_ntz_window_bounds(
            messages.count_mentions_by_window(
                with_utc_watermark(mentions, PUBLISHED_COLUMN, self.lateness)
            )
        )


class LatestArticles(PerBatchJob):
    """Maintain a table of the latest delivery of each article, keyed by title and date."""

    reads_batch_once = True

    @property
    def _table(self) -> KeyedTable:
        schema = (
            f"title string, {PUBLISHED_COLUMN} timestamp_ntz, content string, img_count int, discussion_count int, "
            f"last_arrived_at timestamp_ntz, {POSITION_SCHEMA}, deliveries bigint"
        )
        month = format_month_partition(F.col(PUBLISHED_COLUMN))
        return KeyedTable(
            self.spark, f"{self.folder}/articles", schema, ARTICLE_KEY, part=month
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.article_deliveries(messages.decode_valid_articles(stream))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(messages.latest_versions(batch)) as updates:
            self._table.merge(updates, batch_id, messages.latest_versions)

    def result(self) -> DataFrame:
        return self._table.read().drop(*MESSAGE_KEY)
