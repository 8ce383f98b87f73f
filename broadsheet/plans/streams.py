"""Queries that run a streaming job over all available data in ``text_lines`` or ``article_feed``."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.messages import normalize_tagged_articles
from broadsheet.plans.words import ASCII_TOKENS_SQL
from broadsheet.sources.tables import load_table, stream_table
from broadsheet.streaming import feed, words
from broadsheet.streaming.job import StreamJob
from broadsheet.streaming.monitor import ArticleMonitor
from broadsheet.workspace import scratch_path


def _run_stream_job(
    job_cls: type[StreamJob],
    spark: SparkSession,
    tables_dir: str,
    table: str,
    **options: int,
) -> DataFrame:
    stream = stream_table(spark, tables_dir, table, spread=True)
    return job_cls(spark, scratch_path(spark, job_cls.__name__), **options).run(stream)


def stream_sliding_word_counts(
    spark: SparkSession, tables_dir: str, preview_rows: int = 20
) -> DataFrame:
    """Count words in 30-second windows over ``received_at``, sliding every 15 seconds.

    All counts are returned. While the stream runs, ``preview_rows`` rows per micro-batch are printed; 0 prints all.
    """
    return _run_stream_job(
        words.SlidingWordCounts,
        spark,
        tables_dir,
        "text_lines",
        shown_rows=preview_rows,
    )


SLIDING_WORD_COUNTS_SQL = f"""
SELECT window_start, word, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS occurrences
FROM (SELECT window_start, unnest({ASCII_TOKENS_SQL % "line"}) AS word
      FROM (SELECT line, time_bucket(INTERVAL 15 SECOND, received_at) - to_seconds(unnest([0, 15])) AS window_start
            FROM text_lines))
GROUP BY ALL
"""


def stream_closed_window_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each closed sliding window."""
    return _run_stream_job(words.ClosedWindowTopWords, spark, tables_dir, "text_lines")


CLOSED_WINDOW_TOP_WORDS_SQL = f"""
SELECT window_start, word, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word)::INT AS place, occurrences
FROM ({SLIDING_WORD_COUNTS_SQL}) WHERE window_end <= (SELECT max(received_at) FROM text_lines) QUALIFY place <= 20
"""


def decode_article_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each message into a typed article, flagging and quarantining malformed messages."""
    return _run_stream_job(feed.DecodeFeed, spark, tables_dir, "article_feed")


DECODED_FEED_SQL = r"""
WITH parsed AS (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS j FROM article_feed),
typed AS (
    SELECT *, j ->> 'title' AS title, j ->> 'content' AS content,
           try_cast(j -> 'category' AS VARCHAR[]) AS category, try_cast(j ->> 'img_count' AS INT) AS img_count,
           j ->> 'original_created_date' AS original_created_date,
           try_cast(j ->> 'formatted_created_date' AS TIMESTAMP) AS formatted_created_date,
           try_cast(j ->> 'discussion_count' AS INT) AS discussion_count
    FROM parsed),
valid AS (
    SELECT * EXCLUDE (arrived_at, payload, j) FROM typed
    WHERE json_type(j) = 'OBJECT'
      AND list_has_all(['VARCHAR', 'NULL'], json_type(j, ['title', 'content', 'original_created_date']))
      AND list_has_all(['ARRAY', 'NULL'], json_type(j, ['category']))
      AND list_has_all(['VARCHAR', 'NULL'], json_type(j, '$.category[*]'))
      AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(j, ['img_count', 'discussion_count']))
      AND ((j ->> 'img_count') IS NULL) = (img_count IS NULL)
      AND ((j ->> 'discussion_count') IS NULL) = (discussion_count IS NULL)
      AND regexp_replace(j ->> 'formatted_created_date', '\.[0-9]+$', '')
          IS NOT DISTINCT FROM strftime(formatted_created_date, '%Y-%m-%dT%H:%M:%S'))
SELECT partition_id, msg_offset, valid.msg_offset IS NOT NULL AS is_valid, valid.* EXCLUDE (partition_id, msg_offset)
FROM article_feed LEFT JOIN valid USING (partition_id, msg_offset)
"""
VALID_ARTICLES_SQL = f"SELECT * FROM ({DECODED_FEED_SQL}) WHERE is_valid"


def convert_tagged_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize messages with paragraph lists, tags and a timezone-aware timestamp to the article schema.

    The monitor rejects these messages in their original format.
    """
    return normalize_tagged_articles(
        load_table(spark, tables_dir, "article_feed", spread=True)
    )


def stream_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the title of each incoming article, and return the log of printed titles."""
    return _run_stream_job(feed.ArticleTitles, spark, tables_dir, "article_feed")


ARTICLE_TITLES_SQL = (
    f"SELECT partition_id, msg_offset, title FROM ({VALID_ARTICLES_SQL})"
)


def stream_busy_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write incoming articles with more than 100 comments to a CSV sink, and read them back."""
    return _run_stream_job(feed.BusyArticles, spark, tables_dir, "article_feed")


HIGH_COMMENT_ARTICLES_SQL = f"""
SELECT partition_id, msg_offset, title, discussion_count FROM ({VALID_ARTICLES_SQL}) WHERE discussion_count > 100
"""


def stream_out_of_order_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return articles with an earlier event time than the previous article in the same partition."""
    return _run_stream_job(feed.OutOfOrderArticles, spark, tables_dir, "article_feed")


OUT_OF_ORDER_MESSAGES_SQL = f"""
SELECT partition_id, msg_offset, title, formatted_created_date,
       lag(formatted_created_date) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS prev_date
FROM ({VALID_ARTICLES_SQL}) QUALIFY formatted_created_date < prev_date
"""


def stream_late_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return articles that arrive behind their partition's watermark, with their lateness in seconds."""
    return _run_stream_job(feed.LateArticles, spark, tables_dir, "article_feed")


LATE_MESSAGES_SQL = f"""
SELECT *, (epoch_us(watermark_time) - epoch_us(formatted_created_date)) // 1000000 AS seconds_late
FROM (SELECT partition_id, msg_offset, formatted_created_date,
             max(formatted_created_date) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS watermark_time
      FROM ({VALID_ARTICLES_SQL}))
WHERE formatted_created_date < watermark_time
"""


def stream_keyword_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all articles and those that mention war in one-minute windows, sliding every ten seconds."""
    window_counts = _run_stream_job(
        feed.KeywordWindows, spark, tables_dir, "article_feed"
    )
    return window_counts.withColumnRenamed("mentions", "war_mentions")


KEYWORD_WINDOWS_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(title) AS article_count,
       count(*) FILTER (contains(content, 'válka')) AS war_mentions
FROM (SELECT title, content, time_bucket(INTERVAL 10 SECOND, formatted_created_date)
                             - to_seconds(unnest(range(0, 60, 10))) AS window_start
      FROM ({VALID_ARTICLES_SQL}) WHERE formatted_created_date IS NOT NULL)
GROUP BY ALL
"""


def stream_upsert_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert articles from a feed with redeliveries, and return the latest version of each."""
    return _run_stream_job(feed.LatestArticles, spark, tables_dir, "article_feed")


LATEST_ARTICLES_SQL = f"""
SELECT title, formatted_created_date, content, img_count, discussion_count, arrived_at AS last_arrived_at,
       count(*) OVER article AS deliveries
FROM ({VALID_ARTICLES_SQL}) JOIN article_feed USING (partition_id, msg_offset)
WHERE title IS NOT NULL AND formatted_created_date IS NOT NULL
WINDOW article AS (PARTITION BY title, formatted_created_date)
QUALIFY row_number() OVER (article ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC) = 1
"""


def monitor_article_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the article monitor, and summarize each of its four sinks."""
    return _run_stream_job(ArticleMonitor, spark, tables_dir, "article_feed")


MONITOR_SUMMARY_SQL = f"""
SELECT 'titles' AS sink, count(*) AS row_count, count(title) AS total FROM ({VALID_ARTICLES_SQL})
UNION ALL SELECT 'busy', count(*), coalesce(sum(discussion_count), 0)::BIGINT FROM ({HIGH_COMMENT_ARTICLES_SQL})
UNION ALL SELECT 'out_of_order', count(*),
                 coalesce(sum((epoch_us(prev_date) - epoch_us(formatted_created_date)) // 1000000), 0)::BIGINT
          FROM ({OUT_OF_ORDER_MESSAGES_SQL})
UNION ALL SELECT 'windows', count(*), coalesce(sum(war_mentions), 0)::BIGINT FROM ({KEYWORD_WINDOWS_SQL})
"""
