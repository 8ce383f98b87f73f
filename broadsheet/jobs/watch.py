"""Entry points for the streaming jobs.

Each job writes its results and checkpoint to ``output`` and resumes from that checkpoint. It polls for new input
every ``poll`` interval until interrupted; with ``once``, it processes all available input and returns its result.
``files_per_batch`` limits the files per micro-batch; 0 reads all pending files. ``shown_rows`` limits the rows
printed after each micro-batch; 0 prints every row.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from broadsheet.sources.graph_store import load_graph
from broadsheet.sources.tables import stream_table
from broadsheet.streaming import feed, words
from broadsheet.streaming.graph import GraphUpdates
from broadsheet.streaming.job import StreamJob
from broadsheet.streaming.monitor import ArticleMonitor
from broadsheet.streaming.scoring import FlightScoring
from broadsheet.streaming.sources import (
    to_feed_messages,
    stream_kafka,
    stream_lines,
    stream_socket,
    with_processing_time,
)

POLL_INTERVAL = "1 second"

FEED_JOBS = {
    "monitor": ArticleMonitor,
    "decode": feed.DecodeFeed,
    "titles": feed.ArticleTitles,
    "busy": feed.BusyArticles,
    "out-of-order": feed.OutOfOrderArticles,
    "late": feed.LateArticles,
    "windows": feed.KeywordWindows,
    "closed-windows": feed.EvictingKeywordWindows,
    "latest": feed.LatestArticles,
}
FeedJobName = Literal[*FEED_JOBS]


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, poll: str, once: bool
) -> DataFrame:
    return job.run(stream_df, None if once else poll)


def watch_words(
    spark: SparkSession,
    text: str,
    output: str,
    shown_rows: int = 0,
    files_per_batch: int = 1,
    poll: str = POLL_INTERVAL,
    once: bool = False,
) -> DataFrame:
    """Maintain and print running word counts for text files arriving in a directory."""
    job = words.RunningWordCounts(spark, output, shown_rows=shown_rows)
    return _run_streaming_job(
        job, stream_lines(spark, text, files_per_batch), poll, once
    )


def watch_initials(
    spark: SparkSession,
    text: str,
    output: str,
    shown_rows: int = 0,
    files_per_batch: int = 0,
    poll: str = POLL_INTERVAL,
    once: bool = False,
) -> DataFrame:
    """Stream text files from a directory and, for each word, store and print the running count of its initial."""
    job = words.RunningInitials(spark, output, follow=True, shown_rows=shown_rows)
    return _run_streaming_job(
        job, stream_lines(spark, text, files_per_batch), poll, once
    )


def watch_word_windows(
    spark: SparkSession,
    tables: str,
    output: str,
    closed_only: bool = False,
    shown_rows: int = 0,
    files_per_batch: int = 0,
    poll: str = POLL_INTERVAL,
    once: bool = False,
) -> DataFrame:
    """Count words in the ``text_lines`` stream over sliding windows, or list the top words per closed window."""
    if closed_only:
        job = words.ClosedWindowTopWords(spark, output)
    else:
        job = words.SlidingWordCounts(spark, output, shown_rows=shown_rows)
    return _run_streaming_job(
        job, stream_table(spark, tables, "text_lines", files_per_batch), poll, once
    )


def watch_socket(
    spark: SparkSession,
    output: str,
    host: str = "localhost",
    port: int = 9999,
    shown_rows: int = 0,
    poll: str = POLL_INTERVAL,
) -> DataFrame:
    """Count words from a TCP socket over sliding processing-time windows and print the counts."""
    job = words.SlidingWordCounts(spark, output, shown_rows=shown_rows)
    return job.run(with_processing_time(stream_socket(spark, host, port)), poll)


def watch_feed(
    spark: SparkSession,
    tables: str,
    output: str,
    job: FeedJobName = "monitor",
    files_per_batch: int = 0,
    poll: str = POLL_INTERVAL,
    once: bool = False,
) -> DataFrame:
    """Run the article monitor, or another feed job, on a stream of the ``article_feed`` table."""
    return _run_streaming_job(
        FEED_JOBS[job](spark, output),
        stream_table(spark, tables, "article_feed", files_per_batch),
        poll,
        once,
    )


def watch_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    output: str,
    job: FeedJobName = "monitor",
    offsets: str = "latest",
    poll: str = POLL_INTERVAL,
    once: bool = False,
) -> DataFrame:
    """Run the article monitor, or another feed job, on a Kafka topic, by default from its latest offsets."""
    return _run_streaming_job(
        FEED_JOBS[job](spark, output),
        to_feed_messages(stream_kafka(spark, servers, topic, offsets)),
        poll,
        once,
    )


def watch_graph_requests(
    spark: SparkSession,
    tables: str,
    output: str,
    files_per_batch: int = 0,
    poll: str = POLL_INTERVAL,
    once: bool = False,
) -> DataFrame:
    """Apply new movies and views from the ``graph_requests`` stream to the graph stored in ``tables``."""
    job = GraphUpdates(spark, output, load_graph(spark, tables))
    return _run_streaming_job(
        job, stream_table(spark, tables, "graph_requests", files_per_batch), poll, once
    )


def watch_flights(
    spark: SparkSession,
    tables: str,
    model: str,
    output: str,
    files_per_batch: int = 0,
    poll: str = POLL_INTERVAL,
    once: bool = False,
) -> DataFrame:
    """Score rows streamed from the ``flights`` table with a saved delay model."""
    job = FlightScoring(spark, output, model)
    return _run_streaming_job(
        job, stream_table(spark, tables, "flights", files_per_batch), poll, once
    )
