"""Extract links and article records from a table of fetched pages.

Each page row has ``fetch_id``, ``url``, ``html`` and ``archive_page`` (the archive listing's page number,
or null for an article page). A fetch is considered failed if its ``html`` is null or empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import CZECH_MONTHS, parse_written_date
from broadsheet.functions.markup import ExtractionRule, Selector, extract_html_fields
from broadsheet.functions.numbers import first_number
from broadsheet.functions.text import collapse_whitespace
from broadsheet.operators.sequence import with_running_aggregate
from broadsheet.operators.stacking import union_all
from broadsheet.workspace import materialize

PAGES_PER_CRAWL_ROUND = 10
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class SiteProfile:
    """HTML extraction rules and localized month names for a news site."""

    links: ExtractionRule = ExtractionRule(
        Selector("a", "class", "art-link"), Selector("div", "class", "list-art"), "href"
    )
    title: ExtractionRule = ExtractionRule(
        Selector("h1", "itemprop", "name headline"), first_only=True
    )
    lead: ExtractionRule = ExtractionRule(
        Selector("div", "class", "opener"), first_only=True
    )
    paragraphs: ExtractionRule = ExtractionRule(
        Selector("p"), Selector("div", "id", "art-text")
    )
    breadcrumb: ExtractionRule = ExtractionRule(
        Selector("a"), Selector("ul", "class", "iph-breadcrumb")
    )
    images: ExtractionRule = ExtractionRule(
        Selector("img"), Selector("div", "class", "art-full"), every_container=True
    )
    date: ExtractionRule = ExtractionRule(
        Selector("span", "class", "time"), first_only=True
    )
    comments: ExtractionRule = ExtractionRule(
        Selector("span"),
        Selector("li", "class", "community-discusion"),
        first_only=True,
    )
    months: Sequence[str] = CZECH_MONTHS

    def picks(self, *field_names: str) -> dict[str, ExtractionRule]:
        return {name: getattr(self, name) for name in field_names}


DEFAULT_PROFILE = SiteProfile()


def filter_archive_fetches(pages: DataFrame) -> DataFrame:
    """Return archive listing fetches, including failed ones."""
    return pages.filter(F.col("archive_page").isNotNull())


def filter_article_fetches(pages: DataFrame) -> DataFrame:
    """Return article page fetches, including failed ones."""
    return pages.filter(F.col("archive_page").isNull())


def _is_successful_fetch() -> Column:
    return F.col("html") != ""


def extract_links(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Extract one row per article link (``href``) from each archive fetch. ``link_no`` is 1-based, in page order."""
    hrefs = extract_html_fields("html", profile.picks("links"))["links"]
    links = filter_archive_fetches(pages).select(
        "fetch_id", "archive_page", F.posexplode(hrefs).alias("index", "href")
    )
    return links.select(
        "fetch_id", (F.col("index") + 1).alias("link_no"), "archive_page", "href"
    )


def extract_articles(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each successful article fetch, retaining the ``keep`` columns. Only raw text extraction runs in Python."""
    rules = profile.picks(
        "title", "lead", "paragraphs", "breadcrumb", "images", "date", "comments"
    )
    parsed_pages = (
        filter_article_fetches(pages)
        .filter(_is_successful_fetch())
        .withColumn("raw", extract_html_fields("html", rules))
    )
    lines = F.concat("raw.lead", "raw.paragraphs", F.array(F.lit("")))
    articles = parsed_pages.select(
        "fetch_id",
        "url",
        *keep,
        F.get("raw.title", 0).alias("title"),
        F.array_join(lines, "\n").alias("content"),
        F.col("raw.breadcrumb").alias("category"),
        F.array_size("raw.images").alias("img_count"),
        _clean_date_text(F.get("raw.date", 0)).alias("original_created_date"),
        first_number(F.get("raw.comments", 0)).alias("discussion_count"),
    )
    return normalize_dates(articles, months=profile.months)


def extract_dates(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Extract only the date text and parsed timestamp from each successful article fetch."""
    date_text = _clean_date_text(
        F.get(extract_html_fields("html", profile.picks("date"))["date"], 0)
    )
    dates = (
        filter_article_fetches(pages)
        .filter(_is_successful_fetch())
        .select("fetch_id", date_text.alias("original_created_date"))
    )
    return normalize_dates(dates, months=profile.months)


def _clean_date_text(raw_text: Column) -> Column:
    return F.nullif(collapse_whitespace(F.translate(raw_text, "\r\n\t", "")), F.lit(""))


def normalize_dates(
    df: DataFrame,
    date_col: str = "original_created_date",
    months: Sequence[str] = CZECH_MONTHS,
) -> DataFrame:
    """Add ``formatted_created_date``, the timestamp parsed from the text in ``date_col``."""
    return df.withColumn(
        "formatted_created_date", parse_written_date(F.col(date_col), months)
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by exact match and return them as ``url``."""
    return links.select(F.col("href").alias("url")).distinct()


def new_links(urls: DataFrame, seen_urls: DataFrame) -> DataFrame:
    """Return the rows of ``urls`` whose ``url`` is not in ``seen_urls``."""
    return urls.join(seen_urls.select("url"), "url", "left_anti")


def extract_fetch_outcomes(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the successfully ``fetched`` article URL, if any, and the ``listed`` links for each ``fetch_id``."""
    is_archive = F.col("archive_page").isNotNull()
    listed_urls = extract_html_fields(
        F.when(is_archive, F.col("html")), profile.picks("links")
    )["links"]
    fetched_url = F.when(~is_archive & _is_successful_fetch(), F.col("url"))
    return pages.select(
        "fetch_id", fetched_url.alias("fetched"), listed_urls.alias("listed")
    )


def get_unprocessed_fetches(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return all fetches starting at the first one without an outcome. Only IDs are scanned to find it."""
    first_unprocessed_id = (
        pages.join(outcomes, "fetch_id", "left_anti").agg(F.min("fetch_id")).first()[0]
    )
    return pages.filter(F.col("fetch_id") >= first_unprocessed_id)


def get_first_successful_fetches(outcomes: DataFrame) -> DataFrame:
    """Return the ``url`` and ``fetch_id`` of each listed link's earliest successful fetch, from materialized outcomes."""
    fetches_by_url = outcomes.filter(F.col("fetched").isNotNull()).groupBy(
        F.col("fetched").alias("url")
    )
    links = outcomes.select(F.explode("listed").alias("href"))
    return fetches_by_url.agg(F.min("fetch_id").alias("fetch_id")).join(
        distinct_links(links), "url"
    )


def extract_selected_articles(
    pages: DataFrame,
    selected_fetches: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Extract articles for ``selected_fetches``, a materialized table of distinct IDs, without shuffling HTML.

    Up to ``max_broadcast`` IDs are broadcast so that only the selected pages are parsed. Above that limit, all
    pages in the ID range are parsed before the shuffle, and the much smaller records are sort-merge joined.
    """
    fetch_ids = selected_fetches.select("fetch_id")
    num_ids, min_id, max_id = fetch_ids.agg(
        F.count("*"), F.min("fetch_id"), F.max("fetch_id")
    ).first()
    candidates = pages.filter(F.col("fetch_id").between(min_id, max_id))
    if num_ids <= max_broadcast:
        return extract_articles(
            candidates.join(F.broadcast(fetch_ids), "fetch_id", "left_semi"), profile
        )
    return extract_articles(candidates, profile).join(
        fetch_ids.hint("shuffle_merge"), "fetch_id"
    )


def extract_listed_articles(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Extract one article per successfully fetched URL listed on an archive page."""
    first_fetches = get_first_successful_fetches(
        materialize(extract_fetch_outcomes(pages, profile))
    )
    return extract_selected_articles(
        pages, materialize(first_fetches.select("fetch_id")), profile
    )


def get_crawl_frontier(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return listed URLs with no successful fetch, with their first archive page and listing and failure counts."""
    listed_urls = (
        extract_links(pages, profile)
        .groupBy(F.col("href").alias("url"))
        .agg(
            F.min("archive_page").alias("first_archive_page"),
            F.count_distinct("archive_page").alias("listing_pages"),
        )
    )
    fetch_counts = (
        filter_article_fetches(pages)
        .groupBy("url")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(_is_successful_fetch()).alias("successes"),
        )
    )
    pending = (
        listed_urls.join(fetch_counts, "url", "left")
        .fillna(0, ["fetches", "successes"])
        .filter("successes = 0")
    )
    return pending.drop("successes").withColumnRenamed("fetches", "failed_fetches")


def _crawl_round() -> Column:
    page_index = F.col("archive_page") - 1
    round_start = page_index - F.pmod(page_index, F.lit(PAGES_PER_CRAWL_ROUND))
    return F.call_function("div", round_start, F.lit(PAGES_PER_CRAWL_ROUND)).alias(
        "crawl_round"
    )


def links_by_crawl_round(links: DataFrame) -> DataFrame:
    """Return distinct ``url`` and ``crawl_round`` pairs. A round covers ten consecutive archive pages."""
    return links.select(F.col("href").alias("url"), _crawl_round()).distinct()


def get_first_seen_links(round_links: DataFrame) -> DataFrame:
    """Return one row per ``url`` with the earliest ``crawl_round`` that lists it."""
    return round_links.groupBy("url").agg(F.min("crawl_round").alias("crawl_round"))


def crawl_progress(
    pages: DataFrame, round_links: DataFrame, first_seen_links: DataFrame
) -> DataFrame:
    """Count ``fetches``, ``links`` and ``new_links`` per ``crawl_round``, with a running total of ``seen_links``."""
    sources = {
        "fetches": filter_archive_fetches(pages).select(_crawl_round()),
        "links": round_links,
        "new_links": first_seen_links,
    }
    events = union_all(
        *(
            df.select("crawl_round", F.lit(metric).alias("kind"))
            for metric, df in sources.items()
        )
    )
    progress = events.groupBy("crawl_round").agg(
        *(F.count_if(F.col("kind") == metric).alias(metric) for metric in sources)
    )
    progress = with_running_aggregate(
        materialize(progress), "seen_links", F.sum, F.col("new_links"), "crawl_round"
    )
    return progress.withColumn(
        "seen_links", F.coalesce("seen_links", F.lit(0)) + F.col("new_links")
    )
