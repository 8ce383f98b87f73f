"""Queries on ``crawl_pages``, the fetched pages of a news site, and on ``recrawl_pages``, its later fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.jobs.crawl import build_corpus, crawl_and_report, track_links
from broadsheet.operators import crawl, recrawl
from broadsheet.operators.corpus import PUBLISHED_COLUMN, section_statistics
from broadsheet.sources.tables import load_table, table_path
from broadsheet.workspace import scratch_path


def _load_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "crawl_pages", spread=True)


def crawl_to_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one article per discovered and fetched link as JSON Lines, then read the corpus back."""
    return build_corpus(
        spark, table_path(tables_dir, "crawl_pages"), scratch_path(spark, "corpus")
    )


def archive_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article links from each fetched archive page, in page order."""
    return crawl.extract_links(_load_pages(spark, tables_dir))


def extract_article_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the title, text, breadcrumb, image count, raw date and comment count from each fetched article page."""
    return crawl.extract_articles(_load_pages(spark, tables_dir)).drop(PUBLISHED_COLUMN)


def extract_publication_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the raw Czech date string and its parsed timestamp from each fetched article page."""
    return crawl.extract_dates(_load_pages(spark, tables_dir))


def crawl_round_new_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total and previously unseen links per batch of ten archive pages."""
    return track_links(
        spark, table_path(tables_dir, "crawl_pages"), scratch_path(spark, "seen-links")
    )


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return discovered links that have not been fetched successfully yet."""
    return crawl.get_crawl_frontier(_load_pages(spark, tables_dir))


def crawl_section_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute article, word, image and comment statistics by section and year directly from the crawled pages."""
    return section_statistics(
        crawl.extract_listed_articles(_load_pages(spark, tables_dir))
    )


def crawl_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the crawled corpus, then return the union of its two reports, chart series and top words."""
    return crawl_and_report(
        spark, table_path(tables_dir, "crawl_pages"), scratch_path(spark, "corpus")
    )


def _load_fetched_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    recrawl_pages = load_table(
        spark, tables_dir, "recrawl_pages", spread=True
    ).withColumn("is_recrawl", F.lit(True))
    pages = (
        _load_pages(spark, tables_dir)
        .withColumn("is_recrawl", F.lit(False))
        .unionByName(recrawl_pages, True)
    )
    return crawl.extract_articles(pages, keep=["fetched_at", "is_recrawl"])


def crawl_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each article field's extraction rate per fetch hour, to detect markup changes."""
    return recrawl.field_coverage(_load_fetched_articles(spark, tables_dir))


def crawl_changed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find URLs whose title, text or comment count changed between fetches."""
    return recrawl.detect_changed_articles(
        _load_fetched_articles(spark, tables_dir), ["is_recrawl", "fetch_id"]
    )
