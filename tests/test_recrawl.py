from collections import defaultdict
from itertools import pairwise

import pytest

from broadsheet.plans.crawl import crawl_changed_articles, crawl_field_coverage
from broadsheet.schemas import ARTICLE_FIELDS
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.page_tree import extract_article
from tests.support import (
    assert_same_rows,
    read_records,
    get_sample_tables_dir,
    write_tables,
)


def page(title):
    return (
        "an error page"
        if title is None
        else f'<h1 itemprop="name headline">{title}</h1>'
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, session, tmp_path_factory):
    if request.param == "sample":
        return get_sample_tables_dir()
    crawl_rows = [
        (900, "u", None, DST_GAP_TIMESTAMP, page("A")),
        (901, "u", 1, DST_GAP_TIMESTAMP, page("a listing")),
    ]
    recrawl_rows = [
        (n, "u", DST_GAP_TIMESTAMP.replace(minute=9 - n), page(title))
        for n, title in enumerate([None, *"ABA", ""])
    ]
    failed_fetch = (9, "u", DST_GAP_TIMESTAMP)
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        crawl_pages=crawl_rows,
        recrawl_pages=[*recrawl_rows, failed_fetch],
    )


@pytest.fixture(scope="module")
def fetches(tables):
    return [
        fetch | extract_article(fetch["html"])
        for table_name in ("crawl_pages", "recrawl_pages")
        for fetch in sorted(
            read_records(tables, table_name), key=lambda fetch: fetch["fetch_id"]
        )
        if fetch["html"] and fetch.get("archive_page") is None
    ]


def test_field_coverage(spark, tables, fetches):
    missing_values = dict.fromkeys(ARTICLE_FIELDS) | {
        "content": "",
        "category": [],
        "img_count": 0,
    }
    presence_flags = defaultdict(list)
    for fetch in fetches:
        for field, missing_value in missing_values.items():
            presence_flags[
                fetch["fetched_at"].replace(minute=0, second=0, microsecond=0), field
            ].append(fetch[field] != missing_value)
    expected = [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in presence_flags.items()
    ]
    assert_same_rows(crawl_field_coverage(spark, tables), expected)


def test_changed_articles(spark, as_if_large, tables, fetches):
    expected = []
    for url in {fetch["url"] for fetch in fetches}:
        url_fetches = [fetch for fetch in fetches if fetch["url"] == url]
        titles, _, comment_counts = histories = [
            [
                (n, fetch[field])
                for n, fetch in enumerate(url_fetches)
                if fetch[field] not in (None, "")
            ]
            for field in ("title", "content", "discussion_count")
        ]
        change_indices = [
            [n for (_, previous), (n, value) in pairwise(history) if value != previous]
            for history in histories
        ]
        if any(change_indices):
            first_last_values = [
                history[index][1] if history else None
                for history in (titles, comment_counts)
                for index in (0, -1)
            ]
            expected.append(
                (
                    url,
                    len(url_fetches),
                    *map(len, change_indices),
                    *first_last_values,
                    url_fetches[max(sum(change_indices, []))]["fetched_at"],
                )
            )
    assert expected
    assert_same_rows(crawl_changed_articles(spark, tables), expected)
