"""Jobs on a Parquet table of fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import crawl, reports
from broadsheet.schemas import ARTICLE_FIELDS
from broadsheet.sources.articles import read_articles
from broadsheet.sources.crawled_corpus import CrawledCorpus
from broadsheet.sources.json_files import RECORDS_PER_FILE, write_json_batches
from broadsheet.sources.tables import read_table
from broadsheet.workspace import materialize


def build_corpus(
    spark: SparkSession,
    pages: str,
    output: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Add an article for each discovered, fetched link not yet in the corpus, and return the full corpus.

    Runs are incremental: HTML is read only for unprocessed fetches and newly discovered pages.
    Output is committed atomically, so restarting an interrupted run neither loses nor duplicates articles.
    """
    corpus = CrawledCorpus(spark, output)
    version = corpus.next_version()
    previous_outcomes = corpus.outcomes()
    fetches = read_table(spark, pages, "crawl_pages", spread=True)
    pending_fetches = (
        crawl.get_unprocessed_fetches(fetches, previous_outcomes)
        if version
        else fetches
    )
    with corpus.publish(version) as staging_path:
        outcomes = materialize(
            crawl.extract_fetch_outcomes(pending_fetches), f"{staging_path}/outcomes"
        ).union(previous_outcomes)
        new_links = materialize(
            crawl.new_links(
                crawl.get_first_successful_fetches(outcomes), corpus.seen()
            ),
            f"{staging_path}/seen",
        )
        articles = crawl.extract_selected_articles(fetches, new_links).select(
            "url", "fetch_id", *ARTICLE_FIELDS
        )
        write_json_batches(articles, f"{staging_path}/articles", records_per_file)
    return corpus.articles()


def crawl_and_report(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Update the corpus from the fetched pages, and run all four reports on the stored articles."""
    build_corpus(spark, pages, output)
    return reports.build_combined_report(materialize(read_articles(spark, output)))


def track_links(spark: SparkSession, pages: str, seen_output: str) -> DataFrame:
    """Write all distinct discovered links, and count the new links per group of ten archive pages."""
    fetches = read_table(spark, pages, "crawl_pages", spread=True)
    links_by_round = materialize(
        crawl.links_by_crawl_round(crawl.extract_links(fetches))
    )
    return crawl.crawl_progress(
        fetches,
        links_by_round,
        materialize(crawl.get_first_seen_links(links_by_round), seen_output),
    )
