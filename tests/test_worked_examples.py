"""Check queries against expected results computed by hand from their definitions, without Spark or SQL."""

import json
from datetime import date, datetime, timedelta

import pytest

from broadsheet.operators.ratings import similar_items
from broadsheet.plans import (
    corpus,
    flights,
    graph_reads,
    graph_writes,
    ratings,
    streams,
)
from tests import odd_tables
from tests.odd_tables import SPECIAL_CHARS_TEXT, DST_GAP_TIMESTAMP, make_message
from tests.support import assert_same_rows, frame, write_tables

ORVIK = "Orvik Talmesku"
SELLA = "Sella-Mir Vorquen"
DORNEL = "Dornel Halvesku"
VELMORAX = "The Velmorax"

EDGE_CASE_EXPECTED_ROWS = {
    graph_reads.movie_cast: [
        (1, SPECIAL_CHARS_TEXT, 6, 6, 118),
        (2, ORVIK, 1, 10, 100),
        (3, ORVIK, 1, 10, 102),
        (4, SELLA, 3, 10, 104),
        (5, SELLA, 3, 10, 106),
        (6, None, 5, 6, 116),
    ],
    graph_reads.actor_movies: [
        (100, 1, 10, VELMORAX),
        (102, 1, 10, VELMORAX),
        (108, 2, 11, SPECIAL_CHARS_TEXT),
    ],
    graph_reads.actor_movie_counts: [
        (1, ORVIK, 2),
        (2, ORVIK, 1),
        (3, SELLA, 4),
        (4, DORNEL, 0),
        (5, None, 2),
        (6, SPECIAL_CHARS_TEXT, 1),
    ],
    graph_reads.shared_movies: [
        *(
            (10, first_edge_id, second_edge_id, VELMORAX)
            for first_edge_id in (100, 102)
            for second_edge_id in (104, 106)
        ),
        (11, 108, 110, SPECIAL_CHARS_TEXT),
    ],
    graph_reads.average_actor_earnings: [(170_000_005 / 8, 8)],
    graph_reads.movie_scorecard: [
        (6, VELMORAX, 1, 1, 5.0, 2, 3, 0),
        (10, VELMORAX, 11, 2, 37 / 11, 2, 100_000_001, 2),
        (11, SPECIAL_CHARS_TEXT, 10, 4, 3.5, 2, 10_000_000, 0),
        (12, None, 7, 1, 19 / 7, 2, 60_000_001, 0),
    ],
    graph_reads.graph_integrity_audit: [
        ("ACTED_IN", 13, 2, 1, 1),
        ("DIRECTED", 1, 0, 0, 0),
        ("HAS_CONTACT", 7, 0, 1, 1),
        ("Viewed", 4, 0, 0, 1),
        ("VIEWED", 1, 0, 0, 0),
    ],
    graph_writes.graph_add_movies: [
        (3, "node_and_edge", 20, "New", 2024, "tag", 1, 5, ["a", None]),
        *((request_id, "rejected", *[None] * 7) for request_id in (6, 9, 12)),
        (15, "node_only", 99, *[None] * 6),
    ],
    graph_writes.graph_set_properties: [
        (1, ORVIK, None, None),
        (2, ORVIK, None, ""),
        (3, SELLA, "f", None),
        (4, DORNEL, "m", None),
        (5, None, None, None),
        (6, SPECIAL_CHARS_TEXT, "", None),
    ],
    graph_writes.label_rich_actors: [
        (3, SELLA, 50_000_002, ["Person", "Rich"]),
        (5, None, 60_000_001, ["Person", None, "Rich"]),
    ],
    corpus.category_shares: [("A", 5, 62.5), ("B", 3, 37.5)],
    corpus.title_term_trend: [
        (date(2021, 12, 1), 0, 1),
        (date(2022, 1, 1), 2, 0),
        *(
            (month, 0, 0)
            for month in (date(2022, 6, 1), date(2022, 12, 1), date(2024, 3, 1))
        ),
    ],
    corpus.articles_by_weekday: [(4, 1), (5, 2), (6, 3)],
    ratings.ratings_by_audience: [
        (1960, "m", 11, 1, SPECIAL_CHARS_TEXT, 2, 25 / 8),
        (1960, "m", 10, 2, VELMORAX, 1, 22 / 8),
        (1960, "m", 12, 3, None, 1, 19 / 7),
        (-10, "f", 11, 1, SPECIAL_CHARS_TEXT, 2, 5.0),
        (1950, "m", 6, 1, VELMORAX, 1, 5.0),
    ],
    flights.route_delay_rates: [
        ("X", "Y", 4, 1, 2, 0.5, 2.5),
        ("", "Y", 2, 0, 2, 0.5, -0.5),
        ("", "X", 2, 0, 1, 1.0, 4.0),
        ("🙂", "X", 1, 0, 1, 1.0, 7.0),
        ("Ａ", "X", 1, 0, 1, 1.0, 1.0),
    ],
    # The single carrier needs no feature index. Origins "", X, Ａ and 🙂 use indices 7-9; destinations Y and X use index 10.
    flights.flight_feature_vectors: [
        *(
            (n, 12, [0, 1, 2, 3, 5, 6, 8, 10, 11], [2006, 1, 1, 7, 2400, 60, 1, 1, 100])
            for n in (1, 2)
        ),
        (5, 12, [0, 1, 2, 3, 4, 5, 6, 9], [2008, 2, 2, 1, 900, 1000, 60, 1]),
        (11, 12, [0, 1, 2, 3, 4, 5, 6, 7, 11], [2008, 2, 2, 1, 900, 1000, 60, 1, 100]),
    ],
}


@pytest.fixture(scope="module")
def odd_dir(session, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.mark.parametrize("query", EDGE_CASE_EXPECTED_ROWS)
def test_query_returns_expected_rows_on_edge_case_tables(spark, odd_dir, query):
    assert_same_rows(query(spark, odd_dir), EDGE_CASE_EXPECTED_ROWS[query])


def write_article_feed(tables_dir, payloads):
    return write_tables(
        tables_dir,
        article_feed=[
            (0, offset, DST_GAP_TIMESTAMP, payload)
            for offset, payload in enumerate(payloads)
        ],
    )


def test_section_engagement(spark, tmp_path):
    records = [
        ("a", ["S"], 101),
        ("a b", ["S", "T"], 99),
        ("a b c", ["S"], 100),
        ("", [], 7),
        (None, ["S"], 5),
    ]
    articles = [
        (n, "t", text, categories, 0, None, None, comment_count)
        for n, (text, categories, comment_count) in enumerate(records)
    ]
    result = corpus.section_engagement(spark, write_tables(tmp_path, articles=articles))
    assert_same_rows(
        result, [("S", 3, 1, 2.0, 100.0, -0.5), (None, 1, 0, 0.0, 7.0, None)]
    )


def test_fold_baseline_errors(spark, tmp_path):
    records = [(7, 1), (7, 5), (7, 2), (8, 4), (7, 0), (7, 2)]
    tables_dir = write_tables(
        tmp_path,
        ratings=[
            (n, 1, movie_id, rating) for n, (movie_id, rating) in enumerate(records)
        ],
    )
    expected = [
        (1, 2, 0, 2.0, 5**0.5),
        (2, 1, 0, 2 / 3, 2 / 3),
        (3, 1, 1, 1.5, 1.5),
        (5, 1, 0, 2 / 3, 2 / 3),
    ]
    assert_same_rows(ratings.fold_baseline_errors(spark, tables_dir), expected)


@pytest.mark.parametrize("block_size", [1, 100])
def test_similar_movies(spark, block_size):
    records = [
        (1, 7, 5),
        (1, 7, 3),
        (2, 7, 4),
        (1, 8, 1),
        (2, 8, 2),
        (3, 8, 2),
        (1, 9, 5),
        (4, 9, 5),
    ]
    ratings_df = frame(
        spark, "ratings", [(n, *record) for n, record in enumerate(records)]
    )
    assert_same_rows(
        similar_items(ratings_df, block_size=block_size),
        [(7, 8, 1, 2, 11 / 15), (8, 7, 1, 2, 11 / 15)],
    )


RESENT_MESSAGES = [
    make_message(1, content="válka", discussion_count=101),
    make_message(0.5, title=None),
    "not json",
    make_message(1, img_count=3, discussion_count=150),
]


def test_upsert_keeps_latest_article_version(spark, tmp_path):
    expected_row = (
        "t1",
        DST_GAP_TIMESTAMP + timedelta(minutes=1),
        None,
        3,
        150,
        DST_GAP_TIMESTAMP,
        2,
    )
    assert_same_rows(
        streams.stream_upsert_articles(
            spark, write_article_feed(tmp_path, RESENT_MESSAGES)
        ),
        [expected_row],
    )


def test_monitor_summary(spark, tmp_path):
    expected = [
        ("titles", 3, 2),
        ("busy", 2, 251),
        ("out_of_order", 1, 30),
        ("windows", 9, 6),
    ]
    assert_same_rows(
        streams.monitor_article_feed(
            spark, write_article_feed(tmp_path, RESENT_MESSAGES)
        ),
        expected,
    )


def test_tagged_articles_are_converted_to_standard_schema(spark, tmp_path):
    required_fields = {"url": "u", "content": []}
    timestamp = "2024-03-31T02:30:00+01:00"
    valid_overrides = {
        "content": ["a", ""],
        "tags": ["x", None],
        "title": "č",
        "category": "c",
        "photo_count": 2,
        "time": timestamp,
    }
    # Synthetic values; each override intentionally violates the schema.
    invalid_overrides = [
        {"url": None},
        {"content": "a"},
        {"content": ["a", None]},
        {"category": ["c"]},
        {"comment_count": 1.0},
    ]
    payloads = [
        json.dumps(required_fields | overrides)
        for overrides in [
            valid_overrides,
            {"time": "2024-02-30T00:00:00Z"},
            *invalid_overrides,
        ]
    ]
    payloads += [
        '{"url": 1, "content": [], "url": "last", "x": {"y": 1, "y": 2}}',
        json.dumps(required_fields) + " x",
    ]
    expected = [
        (
            0,
            0,
            "u",
            ["x", None],
            "č",
            "a\n\n",
            ["c"],
            2,
            timestamp,
            datetime(2024, 3, 31, 2, 30),
            None,
        ),
        (0, 1, "u", None, None, "", [], None, "2024-02-30T00:00:00Z", None, None),
        (0, 7, "last", None, None, "", [], None, None, None, None),
    ]
    assert_same_rows(
        streams.convert_tagged_articles(spark, write_article_feed(tmp_path, payloads)),
        expected,
    )
