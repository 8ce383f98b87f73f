import json
from datetime import datetime

import pytest

from broadsheet.jobs import corpus as jobs
from broadsheet.operators import corpus, reports
from broadsheet.plans.corpus import sample_articles
from tests.odd_tables import ARTICLES
from tests.support import (
    assert_same_rows,
    frame,
    read_records,
    rows,
    get_sample_tables_dir,
    write_files,
    write_tables,
)


def article(title, content, category, image_count, created_date, comment_count):
    field_names = (
        "title",
        "content",
        "category",
        "img_count",
        "formatted_created_date",
        "discussion_count",
    )
    return dict(
        zip(
            field_names,
            (title, content, category, image_count, created_date, comment_count),
        )
    )


# As in a crawler export, these records have no IDs, so ties are broken by file order.
EXPORTED_ARTICLES = [
    article("x", "Covid-19 a", ["A", "B"], 1, "2021-03-01T10:00:00", 101),
    article("x", "b Covid-19", ["B", "A"], 4, "2021-03-01T10:00:00", 101),
    article(None, None, [], None, "2022-11-01T00:00:00", None),
    article(None, "", None, 1, None, 100),
]


@pytest.fixture
def export(tmp_path):
    return write_files(
        tmp_path,
        {
            "1.json": json.dumps(EXPORTED_ARTICLES[:3], indent=4),
            "2.json": json.dumps(EXPORTED_ARTICLES[3:]),
        },
    )


def test_corpus_report(spark, export):
    expected = [
        ("articles", "", None, 4),
        ("duplicate_titles", "", None, 1),
        ("oldest_date", "", "2021-03-01 10:00:00", None),
        ("most_commented", "", "x", 101),
        ("max_images", "", None, 4),
        ("year", "2021", None, 2),
        ("year", "2022", None, 1),
        ("category", "A", None, 2),
        ("category", "B", None, 2),
        ("distinct_categories", "", None, 2),
        ("top_word_2021", "Covid-19", None, 2),
        ("top_word_2021", "a", None, 1),
        ("top_word_2021", "b", None, 1),
        ("total_comments", "", None, 302),
        ("total_words", "", None, 4),
    ]
    assert_same_rows(jobs.report_corpus(spark, export), expected)


def test_word_report(spark, export):
    expected = [
        ("long_word", 1, "Covid-19", None, 2.0),
        ("covid_article", 1, "x", 1, 1.0),
        ("covid_article", 2, "x", 2, 1.0),
        ("covid_article", 3, None, 3, 0.0),
        ("shortest_article", 1, None, 3, 0.0),
        ("longest_article", 1, "x", 2, 2.0),
        ("mean_word_length", 1, None, None, 4.5),
        ("busiest_month", 1, "2021-3", None, 2.0),
        ("quietest_month", 1, "2022-11", None, 1.0),
    ]
    assert_same_rows(jobs.report_words(spark, export), expected)


def test_chart_series(spark, export):
    expected = [
        ("growth", 1, datetime(2021, 3, 1, 10), None, 1),
        ("growth", 2, datetime(2021, 3, 1, 10), None, 2),
        ("growth", 3, datetime(2022, 11, 1), None, 3),
        ("per_year", 2021, None, 2021, 2),
        ("per_year", 2022, None, 2022, 1),
        ("length_vs_comments", 1, None, 2, 101),
        ("length_vs_comments", 2, None, 2, 101),
        ("length_vs_comments", 4, None, 0, 100),
    ]
    assert_same_rows(jobs.chart_corpus(spark, export), expected)


def test_collection_report(spark, tmp_path):
    lines = "".join(
        json.dumps({"_id": {"$oid": "0"}, **record}) + "\n"
        for record in EXPORTED_ARTICLES
    )
    report_df = jobs.report_collection(
        spark, write_files(tmp_path, {"articles.jsonl": lines})
    )
    expected = [
        ("articles", None, 4.0),
        ("mean_images", None, 2.0),
        ("over_100_comments", None, 2.0),
        ("path_2022", [], 1.0),
    ]
    assert_same_rows(
        report_df.filter("metric <> 'random_article'").select(
            "metric", "category", "amount"
        ),
        expected,
    )
    ((article_id, title),) = rows(
        report_df.filter("metric = 'random_article'"), "article_id", "title"
    )
    assert title == EXPORTED_ARTICLES[article_id - 1]["title"]


def test_top_article_words(spark, export):
    assert rows(jobs.top_article_words(spark, export, min_length=2)) == [
        ("19", 1, 2),
        ("covid", 2, 2),
    ]


def test_empty_corpus_has_zero_counts_and_no_min_max_metrics(spark):
    empty_df = frame(spark, "articles", [])
    metrics = [
        "articles",
        "duplicate_titles",
        "distinct_categories",
        "total_comments",
        "total_words",
    ]
    assert_same_rows(
        reports.corpus_report(empty_df), [(metric, "", None, 0) for metric in metrics]
    )
    assert (
        rows(reports.word_report(empty_df))
        == rows(corpus.word_count_histogram(empty_df))
        == []
    )


@pytest.mark.parametrize(
    ("lengths", "edges", "filled"),
    [([0, 5, 10], (0.0, 10.0), {1: 1, 6: 1, 10: 1}), ([3, 3], (2.5, 3.5), {6: 2})],
)
def test_histogram_bins(spark, lengths, edges, filled):
    bins = sorted(
        rows(
            corpus.word_count_histogram(
                frame(spark, "content string", [("w " * n,) for n in lengths])
            )
        )
    )
    assert (bins[0][1], bins[-1][2]) == edges
    assert [row[3] for row in bins] == [
        filled.get(bin_number, 0) for bin_number in range(1, 11)
    ]


def test_sample_contains_distinct_source_articles(spark):
    articles = read_records(get_sample_tables_dir(), "articles")
    source_rows = {
        (row["article_id"], row["title"], row["formatted_created_date"])
        for row in articles
    }
    sampled_rows = {
        row[1:] for row in rows(sample_articles(spark, get_sample_tables_dir()))
    }
    assert len(sampled_rows) == 25 and sampled_rows <= source_rows


def test_sample_returns_all_rows_when_corpus_is_smaller_than_sample_size(
    spark, tmp_path
):
    sample_df = sample_articles(spark, write_tables(tmp_path, articles=ARTICLES))
    assert_same_rows(
        sample_df.drop("place"), [(row[0], row[1], row[6]) for row in ARTICLES]
    )
