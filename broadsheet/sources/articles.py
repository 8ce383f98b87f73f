"""A unified reader for all article export and storage formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from broadsheet.filesystem import Location
from broadsheet.schemas import ARTICLE_FIELDS
from broadsheet.sources.article_store import ArticleStore
from broadsheet.sources.crawled_corpus import CrawledCorpus
from broadsheet.sources.formats import PARQUET
from broadsheet.sources.json_files import read_json_records
from broadsheet.sources.text_files import with_file_order_ids

_COLUMN_TYPES = {"article_id": "bigint"} | ARTICLE_FIELDS


def article_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema for the given article columns."""
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)


def read_articles(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(_COLUMN_TYPES)
) -> DataFrame:
    """Read article ``columns`` from a ``CrawledCorpus``, an ``ArticleStore``, a Parquet table or JSON files.

    Crawled articles use ``fetch_id`` as their ``article_id``; records without an ID are numbered by position.
    Any other format raises an error.
    """
    corpus = CrawledCorpus(spark, path)
    needs_ids = "article_id" in columns
    versions = corpus.versions()
    if versions and "articles" in Location(spark, corpus.path(versions[0])).names():
        articles = corpus.articles().withColumnRenamed("fetch_id", "article_id")
    elif versions:
        articles = ArticleStore(spark, path).read_checked()
    elif any(name.endswith(".parquet") for name in Location(spark, path).names()):
        articles = PARQUET.read(spark, path, recursiveFileLookup=True)
        if needs_ids and (
            "article_id" not in articles.columns
            or not articles.filter("article_id IS NULL").isEmpty()
        ):
            articles = with_file_order_ids(articles, "article_id")
    else:
        articles = read_json_records(
            spark, path, article_schema(columns), "article_id" if needs_ids else None
        )
    return articles.select(*columns)
