"""Queries on ``articles``, the corpus of article records."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.jobs.corpus import publish_messages
from broadsheet.operators import corpus, words
from broadsheet.operators.corpus import PUBLISHED_COLUMN
from broadsheet.operators.ranking import sample_rows
from broadsheet.operators.sequence import out_of_order
from broadsheet.plans.words import WHITESPACE_TOKENS_SQL
from broadsheet.sources.tables import load_table, table_path
from broadsheet.workspace import scratch_path

# Maps each output column to the term it counts in titles.
TITLE_TERMS = {"coronavirus_count": "koronavirus", "vaccine_count": "vakcína"}
SAMPLE_SIZE = 25

CONTENT_WORDS_SQL = WHITESPACE_TOKENS_SQL % "content"


def publish_article_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize each article to a compact JSON message, write one message per line, and return the messages."""
    return publish_messages(
        spark, table_path(tables_dir, "articles"), scratch_path(spark, "messages")
    )


ARTICLE_MESSAGES_SQL = """
SELECT article_id,
       json_object('title', title, 'content', content, 'category', category, 'img_count', img_count,
                   'original_created_date', original_created_date,
                   'formatted_created_date', strftime(formatted_created_date, '%Y-%m-%dT%H:%M:%S'),
                   'discussion_count', discussion_count)::VARCHAR AS payload
FROM articles
"""


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each category element's percentage of all category occurrences."""
    return corpus.category_shares(load_table(spark, tables_dir, "articles"))


CATEGORY_SHARES_SQL = """
SELECT category_name, count(*) AS occurrences, 100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM (SELECT unnest(category) AS category_name FROM articles)
WHERE category_name IS NOT NULL GROUP BY category_name
"""


def word_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a histogram of article word counts with ten equal-width bins."""
    return corpus.word_count_histogram(
        load_table(spark, tables_dir, "articles", spread=True)
    )


WORD_COUNT_HISTOGRAM_SQL = f"""
WITH sizes AS (SELECT len({CONTENT_WORDS_SQL}) AS n FROM articles WHERE content IS NOT NULL),
bins AS (SELECT unnest(range(1, 11))::INT AS bin, min(n) - if(min(n) = max(n), 0.5, 0) AS lo,
                max(n) + if(min(n) = max(n), 0.5, 0) AS hi FROM sizes HAVING count(*) > 0)
SELECT bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_start, lo + bin * (hi - lo) / 10 AS bin_end,
       (SELECT count(*) FROM sizes WHERE 10 * (n - lo) >= (bin - 1) * (hi - lo)
                                     AND (10 * (n - lo) < bin * (hi - lo) OR bin = 10)) AS articles
FROM bins
"""


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in the corpus by length."""
    return words.word_length_histogram(
        load_table(spark, tables_dir, "articles", spread=True), "content"
    )


WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT length(word)::INT AS word_length, count(*) AS words
FROM (SELECT unnest({CONTENT_WORDS_SQL}) AS word FROM articles) GROUP BY ALL
"""


def title_term_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count coronavirus and vaccine mentions in article titles by month."""
    return corpus.term_trend(load_table(spark, tables_dir, "articles"), TITLE_TERMS)


TITLE_TERM_TREND_SQL = """
SELECT date_trunc('month', formatted_created_date)::DATE AS month_start,
       sum(len(string_split(lower(title), 'koronavirus')) - 1)::BIGINT AS coronavirus_count,
       sum(len(string_split(lower(title), 'vakcína')) - 1)::BIGINT AS vaccine_count
FROM articles WHERE title IS NOT NULL AND formatted_created_date IS NOT NULL GROUP BY ALL
"""


def articles_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count articles by day of the week (Monday = 0)."""
    return corpus.count_by_weekday(load_table(spark, tables_dir, "articles"))


ARTICLES_BY_WEEKDAY_SQL = """
SELECT (isodow(formatted_created_date) - 1)::INT AS weekday_no, count(*) AS articles
FROM articles WHERE formatted_created_date IS NOT NULL GROUP BY ALL
"""


def out_of_order_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find articles published earlier than the preceding article in ``article_id`` order."""
    articles = load_table(spark, tables_dir, "articles").select(
        "article_id", "title", PUBLISHED_COLUMN
    )
    return out_of_order(articles, PUBLISHED_COLUMN, "article_id")


OUT_OF_ORDER_ARTICLES_SQL = """
SELECT article_id, title, formatted_created_date,
       lag(formatted_created_date) OVER (ORDER BY article_id) AS prev_date
FROM articles QUALIFY formatted_created_date < prev_date
"""


def sample_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 25 articles."""
    sample = sample_rows(
        load_table(spark, tables_dir, "articles"), "article_id", SAMPLE_SIZE
    )
    return sample.select("place", "article_id", "title", PUBLISHED_COLUMN)


def duplicate_title_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate titles and count the distinct ``content`` values for each."""
    return corpus.duplicate_title_groups(load_table(spark, tables_dir, "articles"))


DUPLICATE_TITLE_GROUPS_SQL = """
SELECT title, count(*) AS articles, min(article_id) AS first_article_id,
       count(DISTINCT content) AS distinct_contents,
       min(formatted_created_date) AS first_date, max(formatted_created_date) AS last_date
FROM articles WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
"""


def section_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute engagement metrics per section, including the correlation between word and comment counts."""
    return corpus.section_engagement(
        load_table(spark, tables_dir, "articles", spread=True)
    )


SECTION_ENGAGEMENT_SQL = f"""
SELECT section, count(*) AS articles, count(*) FILTER (comments > 100) AS busy_articles,
       avg(words) AS mean_words, avg(comments) AS mean_comments,
       if(min(words) < max(words) AND min(comments) < max(comments), corr(words, comments), NULL) AS correlation
FROM (SELECT category[1] AS section, len({CONTENT_WORDS_SQL}) AS words, discussion_count AS comments
      FROM articles WHERE content IS NOT NULL AND discussion_count IS NOT NULL)
GROUP BY section
"""
