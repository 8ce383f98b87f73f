import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from broadsheet.functions.markup import ExtractionRule, Selector
from broadsheet.jobs import crawl as jobs
from broadsheet.operators import crawl
from broadsheet.plans import crawl as plans
from tests.page_tree import extract_article, extract_links
from tests.support import (
    assert_same_rows,
    frame,
    read_records,
    rows,
    get_sample_tables_dir,
    write_tables,
)


def listing(*hrefs):
    return '<div class="list-art">' + "".join(
        f'<a class="art-link" href="{href}">x</a>' for href in hrefs
    )


def fetches(*pages):
    return [
        (3 * n, url, archive_page, datetime(2024, 11, 1), html)
        for n, (url, archive_page, html) in enumerate(pages)
    ]


# Synthetic pages; several are intentionally malformed.
EDGE_CASE_PAGES = fetches(
    (
        "/1",
        1,
        listing("a", "a", "b?x&amp;y", "", "failed", "never")
        + "</div>"
        + listing("second-list"),
    ),
    ("/1", 1, None),
    ("/0", 0, "<DIV CLASS='x list-art'><p><A title='>' HREF=c/ class=art-link>"),
    ("/2", 2, listing() + "<a class='Art-link' href=d><a class=art-link>"),
    (
        "/11",
        11,
        "<!-- "
        + listing("hidden")
        + " --><script>"
        + listing("hidden")
        + "</script>"
        + listing("a", "never"),
    ),
    ("/25", 25, None),
    ("a", None, ""),
    (
        "a",
        None,
        '<h1 itemprop="name">no</h1><h1 itemprop="name headline"> A &amp; <b>č</b> &lt; 1 < 2</h1>'
        '<div class="art-full"><img><div class="art-full"><img alt="a > b"/></div><!-- <img> --></div><img>'
        '<span class="time">\n\t<span>4.&nbsp;října</span> \r\n 2024 6:55, aktualizováno</span>'
        '<div id="art-text"><p>one<b>bold<p>two<br>lines<script>"</p>"</script></i>!</p>stray<p></div><p>outside'
        '<div class="lead opener">lead</div><li class="community-discusion">7 <span>(1 234)</span>',
    ),
    ("a", None, '<h1 itemprop="name headline">fetched again</h1>'),
    (
        "b?x&y",
        None,
        '<ul class="iph-breadcrumb"><li><a>A</li><li><a></a></ul><div id="art-text"><p>cut &aacute',
    ),
    (
        "",
        None,
        '<span class="time"> </span><li class="community-discusion"><span>none</span>',
    ),
    (
        "c/",
        None,
        '<li class="community-discusion">closed</li><span>5</span><div class="opener"/>outside',
    ),
    ("failed", None, None),
    ("failed", None, ""),
    ("unlisted", None, "plain text"),
)


class ReferenceCrawl:
    """Expected results for a crawl_pages table, computed in plain Python."""

    def __init__(self, tables_dir):
        self.tables_dir = tables_dir
        pages = sorted(
            read_records(tables_dir, "crawl_pages"), key=lambda page: page["fetch_id"]
        )
        self.archives = [
            page | {"links": extract_links(page["html"])}
            for page in pages
            if page["archive_page"] is not None
        ]
        self.attempts = [page for page in pages if page["archive_page"] is None]
        self.articles = [
            page | extract_article(page["html"])
            for page in self.attempts
            if page["html"]
        ]
        self.listed_on = defaultdict(set)
        for page in self.archives:
            for link in page["links"]:
                self.listed_on[link].add(page["archive_page"])
        self.corpus = {
            page["url"]: page
            for page in reversed(self.articles)
            if page["url"] in self.listed_on
        }


@pytest.fixture(scope="module", params=["sample", "odd"])
def expected(request, session, tmp_path_factory):
    use_edge_cases = request.param == "odd"
    return ReferenceCrawl(
        write_tables(tmp_path_factory.mktemp("pages"), crawl_pages=EDGE_CASE_PAGES)
        if use_edge_cases
        else get_sample_tables_dir()
    )


def assert_same_records(actual_df, records):
    assert_same_rows(
        actual_df, [[record[name] for name in actual_df.columns] for record in records]
    )


def test_archive_links(spark, expected):
    links = [
        (page["fetch_id"], position, page["archive_page"], link)
        for page in expected.archives
        for position, link in enumerate(page["links"], 1)
    ]
    assert_same_rows(plans.archive_links(spark, expected.tables_dir), links)


@pytest.mark.parametrize(
    "query", [plans.extract_article_fields, plans.extract_publication_dates]
)
def test_article_fields(spark, expected, query):
    assert_same_records(query(spark, expected.tables_dir), expected.articles)


def test_stored_corpus(spark, expected):
    assert_same_records(
        plans.crawl_to_articles(spark, expected.tables_dir), expected.corpus.values()
    )


def test_frontier(spark, expected):
    attempt_counts = Counter(page["url"] for page in expected.attempts)
    pending = [
        (url, min(archive_pages), len(archive_pages), attempt_counts[url])
        for url, archive_pages in expected.listed_on.items()
        if url not in expected.corpus
    ]
    assert_same_rows(plans.crawl_frontier(spark, expected.tables_dir), pending)


def test_new_links_per_ten_archive_pages(spark, expected):
    groups = defaultdict(list)
    seen = set()
    progress = []
    for page in expected.archives:
        groups[(page["archive_page"] - 1) // 10].append(page["links"])
    for group, link_lists in sorted(groups.items()):
        links = set().union(*link_lists)
        progress.append(
            (group, len(link_lists), len(links), len(links - seen), len(links | seen))
        )
        seen |= links
    assert_same_rows(plans.crawl_round_new_links(spark, expected.tables_dir), progress)


def test_section_statistics(spark, expected):
    groups = defaultdict(list)
    for page in expected.corpus.values():
        date = page["formatted_created_date"]
        metrics = (
            1,
            len(page["content"].split()),
            page["img_count"],
            page["discussion_count"] or 0,
        )
        groups[next(iter(page["category"]), None), date and date.year].append(metrics)
    totals = [(*key, *map(sum, zip(*metrics))) for key, metrics in groups.items()]
    assert_same_rows(plans.crawl_section_statistics(spark, expected.tables_dir), totals)


def test_page_truncated_at_any_offset_yields_text_prefix(spark):
    html = '<div id="art-text"><p class="a>b">one<!-- <p>x --> <style>p{}</style><a href=\'/\'>two</a></p></div>'
    pages_df = frame(
        spark,
        "crawl_pages",
        fetches(*(("a", None, html[:end]) for end in range(1, len(html) + 1))),
    )
    contents = [
        content for (content,) in rows(crawl.extract_articles(pages_df), "content")
    ]
    assert len(contents) == len(html) and contents[-1] == "one two\n"
    assert all("one two".startswith(content.rstrip("</!\n")) for content in contents)


def test_random_markup_extraction_matches_reference_parser(spark):
    # Synthetic fragments, combined without regard for valid nesting.
    fragments = [
        *(
            f"<div class='{name}'>"
            for name in ("opener", "art-full", "x art-full", "art-full-x")
        ),
        *(
            f"</{tag}>"
            for tag in ("div", "DIV", "p", "a", "ul", "li", "span", "h1", "b")
        ),
        *(
            "<div id=art-text>",
            "<p>",
            "<P>",
            "<a>",
            "<b>",
            "<img>",
            "<img/>",
            "<br>",
            "<span>",
            "<span/>",
        ),
        *(
            "<ul class=iph-breadcrumb>",
            "<li class=community-discusion>",
            "<h1 itemprop='name headline'>",
        ),
        *(
            "<span class=time>",
            "<!-- <p> -->",
            "<script></div></script>",
            "1. ledna 2020",
            " 7 ",
            "&lt;",
            "\n",
            "č",
        ),
    ]
    rng = random.Random(1)
    pages = fetches(
        *(("a", None, "".join(rng.choices(fragments, k=60))) for _ in range(1000))
    )
    expected = [
        {"fetch_id": page[0], "url": "a", **extract_article(page[4])} for page in pages
    ]
    assert_same_records(
        crawl.extract_articles(frame(spark, "crawl_pages", pages)), expected
    )


def test_exceeding_broadcast_limit_returns_same_articles(spark):
    pages_df = frame(spark, "crawl_pages", EDGE_CASE_PAGES)
    fetch_ids_df = frame(spark, "fetch_id bigint", [(18,), (27,)])
    assert_same_rows(
        crawl.extract_selected_articles(pages_df, fetch_ids_df, max_broadcast=1),
        rows(crawl.extract_selected_articles(pages_df, fetch_ids_df)),
    )


def test_extracts_articles_with_custom_site_profile(spark):
    profile = crawl.SiteProfile(
        title=ExtractionRule(Selector("h2")),
        paragraphs=ExtractionRule(Selector("p"), Selector("article")),
    )
    pages_df = frame(
        spark,
        "crawl_pages",
        fetches(("a", None, "<h2>T</h2><article><p>x<p>y</article><p>z")),
    )
    assert rows(crawl.extract_articles(pages_df, profile), "title", "content") == [
        ("T", "x\ny\n")
    ]


def test_interrupted_or_repeated_run_stores_each_article_once(
    spark, tmp_path, monkeypatch
):
    pages = fetches(
        ("/1", 1, listing(*"abcde")),
        *((url, None, "<div class=opener>žluť") for url in "abcde"),
    )
    initial_path = (
        write_tables(tmp_path / "early", crawl_pages=pages[:4]) + "/crawl_pages.parquet"
    )
    updated_path = (
        write_tables(tmp_path / "later", crawl_pages=pages) + "/crawl_pages.parquet"
    )
    output_dir = tmp_path / "corpus"
    original_write = jobs.write_json_batches

    def write_then_interrupt(*args):
        original_write(*args)
        raise InterruptedError

    jobs.build_corpus(spark, initial_path, str(output_dir), records_per_file=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "write_json_batches", write_then_interrupt)
        jobs.build_corpus(spark, updated_path, str(output_dir))
    for _ in range(2):
        assert sorted(
            rows(jobs.build_corpus(spark, updated_path, str(output_dir)), "url")
        ) == [(url,) for url in "abcde"]
    file_contents = [
        file.read_text("utf-8") for file in output_dir.glob("version=0/articles/*.json")
    ]
    assert (
        max(text.count("\n") for text in file_contents) == 1
        and "".join(file_contents).count("žluť") == 3
    )


def test_incremental_run_parses_only_new_fetches_and_newly_listed_pages(
    spark, tmp_path
):
    pages = fetches(
        ("/1", 1, listing("a")),
        *((url, None, "x") for url in "abc"),
        ("/2", 2, listing("b")),
    )
    # Replace the already processed listing so that reparsing it would add article c.
    modified_pages = [*fetches(("/1", 1, listing("c"))), *pages[1:]]
    for name, table in {"early": pages[:4], "later": modified_pages}.items():
        path = write_tables(tmp_path / name, crawl_pages=table) + "/crawl_pages.parquet"
        corpus_df = jobs.build_corpus(spark, path, str(tmp_path / "corpus"))
    assert sorted(rows(corpus_df, "url")) == [("a",), ("b",)]
    assert rows(spark.read.parquet(str(tmp_path / "corpus/version=1/outcomes"))) == [
        (12, None, ["b"])
    ]


def test_late_arriving_fetch_is_processed(spark, tmp_path):
    pages = fetches(("a", None, "x"), ("/1", 1, listing("a")))
    for name, table in {"early": pages[1:], "later": pages}.items():
        path = write_tables(tmp_path / name, crawl_pages=table) + "/crawl_pages.parquet"
        corpus_df = jobs.build_corpus(spark, path, str(tmp_path / "corpus"))
    assert rows(corpus_df, "url") == [("a",)]


def test_query_parameters_are_not_decoded_as_html_entities(spark):
    pages_df = frame(
        spark,
        "crawl_pages",
        fetches(("/1", 1, listing("?id=1&section=a&copy=2&amp;b&#38;c&copy"))),
    )
    assert rows(crawl.extract_links(pages_df), "href") == [
        ("?id=1&section=a&copy=2&b&c©",)
    ]


def test_reports_cover_entire_stored_corpus(spark, expected):
    report = plans.crawl_to_reports(spark, expected.tables_dir).collect()
    metrics = {
        row.metric: row.amount for row in report if row.report == "corpus_report"
    }
    assert metrics["articles"] == len(expected.corpus)
    assert metrics["total_words"] == sum(
        len(page["content"].split()) for page in expected.corpus.values()
    )
    points = [
        (page["formatted_created_date"], page["fetch_id"])
        for page in expected.corpus.values()
    ]
    dated_points = sorted(point for point in points if point[0])
    growth = sorted(
        (row.amount, row.x_time, row.position)
        for row in report
        if row.metric == "growth"
    )
    assert growth == [
        (cumulative_count, *point)
        for cumulative_count, point in enumerate(dated_points, 1)
    ]
    assert len({row[:4] for row in report}) == len(report)
