"""Jobs on the article corpus.

The ``articles`` path may point to JSON files, a Parquet table, a year-partitioned store or a crawled corpus.
"""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.text import tokens_word
from broadsheet.operators import reports
from broadsheet.operators.corpus import (
    BUSY_COMMENT_THRESHOLD,
    LONG_WORD_LENGTH,
    PUBLISHED_COLUMN,
    publication_year,
)
from broadsheet.operators.ranking import DEFAULT_SEED
from broadsheet.operators.words import top_words
from broadsheet.schemas import ARTICLE_FIELDS
from broadsheet.sources.article_store import ArticleStore
from broadsheet.sources.articles import article_schema, read_articles
from broadsheet.sources.json_audit import audit_json_files
from broadsheet.sources.json_files import read_collection, to_json_messages
from broadsheet.sources.text_files import write_text_parts
from broadsheet.workspace import materialize


def report_corpus(
    spark: SparkSession, articles: str, word_year: int = 2021
) -> DataFrame:
    """Report size, date, category, comment and word statistics for a corpus."""
    return reports.corpus_report(read_articles(spark, articles), word_year)


def report_words(spark: SparkSession, articles: str) -> DataFrame:
    """Report a corpus's long words, length extremes and months with the most and fewest articles."""
    return reports.word_report(
        read_articles(
            spark, articles, ["article_id", "title", "content", PUBLISHED_COLUMN]
        )
    )


def chart_corpus(spark: SparkSession, articles: str) -> DataFrame:
    """Compute the data series for the growth, per-year and length charts of a corpus."""
    columns = ["article_id", "content", PUBLISHED_COLUMN, "discussion_count"]
    return reports.chart_series(read_articles(spark, articles, columns))


def report_collection(
    spark: SparkSession,
    export: str,
    path_year: int = 2022,
    busy_threshold: int = BUSY_COMMENT_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report on the JSON Lines export of a document collection."""
    schema = article_schema(
        [
            "article_id",
            "title",
            "category",
            "img_count",
            PUBLISHED_COLUMN,
            "discussion_count",
        ]
    )
    articles = read_collection(spark, export, schema, "article_id")
    return reports.collection_report(articles, path_year, busy_threshold, seed)


def top_article_words(
    spark: SparkSession, articles: str, k: int = 20, min_length: int = LONG_WORD_LENGTH
) -> DataFrame:
    """List the most frequent long words of a corpus."""
    return top_words(
        read_articles(spark, articles, ["content"]),
        "content",
        k,
        tokens_word,
        min_length,
    )


def store_articles(spark: SparkSession, articles: str, store: str) -> None:
    """Add articles to a year-partitioned store, skipping those that already exist."""
    ArticleStore(spark, store).add(read_articles(spark, articles))


def audit_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Report the item count or validation error for each JSON array file in a directory."""
    return audit_json_files(spark, exports)


def load_dump(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Convert a crawler dump of concatenated JSON objects into a new Parquet table with article IDs."""
    return materialize(read_articles(spark, dump), output).drop("article_id")


def publish_messages(spark: SparkSession, articles: str, output: str) -> DataFrame:
    """Write each article as one line of compact JSON, ready for a message topic."""
    messages = to_json_messages(read_articles(spark, articles), list(ARTICLE_FIELDS))
    write_text_parts(messages, output, "payload")
    return messages


def store_and_publish(
    spark: SparkSession, export: str, store: str, output: str
) -> DataFrame:
    """Number crawler records by position, store them partitioned by year, and export the store as ordered messages."""
    store_articles(spark, export, store)
    stored_articles = (
        ArticleStore(spark, store).read().withColumnRenamed("article_id", "record_no")
    )
    messages = to_json_messages(
        stored_articles.select("*", publication_year()), list(ARTICLE_FIELDS)
    )
    write_text_parts(messages.orderBy("record_no"), output, "payload")
    return messages
