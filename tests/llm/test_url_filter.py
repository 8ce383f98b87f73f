import random

import pytest

from broadsheet.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tests.support import assert_same_rows, frame, rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield synthetic (url, blocked) pairs. Blocked URLs have a spam keyword embedded in the host or path."""
    rng = random.Random(seed)
    for index in range(count):
        host, path = ("".join(rng.choices("aeioubdgklmnrst", k=6)) for _ in range(2))
        kind = index % 5
        yield f"https://{host[:3]}{'jackpot' * (kind == 0)}{host[3:]}.example/{path}{'pillz' * (kind == 1)}", kind < 2


@pytest.fixture(scope="module")
def model(session):
    return fit_url_model(
        frame(
            session,
            LABELLED_URLS_SCHEMA,
            [*generate_labelled_urls(0, 600), (None, False), ("http://x", None)],
        ),
        500,
    )


def test_classifies_unseen_urls(spark, model):
    classified_df = classify_urls(
        frame(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1, 500)), model
    )
    assert classified_df.filter("blocked <> (verdict = 'block')").count() <= 5


def test_parses_host_and_path(spark, model):
    long_path = "/" + "a" * 1_000_000
    cases = [
        (None, "", ""),
        ("", "", ""),
        ("example.org/a", "", ""),
        ("://", "", ""),
        ("HTTP://WWW.Čaj.ORG:80/A/b?c=/d#e", "www.Čaj.org:80", "/A/b"),
        ("x?to=http://a.org#b/c://d", "a.org", ""),
        ("http://a.org/line\nbreak", "a.org", "/line\nbreak"),
        (f"http://a.org{long_path}", "a.org", long_path),
    ]
    assert_same_rows(
        classify_urls(frame(spark, "url string", cases), model).select(
            "url", "host", "path"
        ),
        cases,
    )


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule("block", "net"),
        UrlRule("allow", "example.net", "/en/"),
        UrlRule("block", "a.example.net", "/e"),
    ]
    cases = [
        ("http://net/", "net/", "block"),
        ("http://jackpot.example.net/en/pillz", "example.net/en/", "allow"),
        ("http://a.example.net/en/", "example.net/en/", "allow"),
        ("http://myexample.net/en/", "net/", "block"),
        ("http://example.net/EN/", "net/", "block"),
        ("http://example.net", None, "allow"),
        ("http://jackpot.example/pillz", None, "block"),
    ]
    classified_df = classify_urls(frame(spark, "url string", cases), model, rules)
    assert_same_rows(classified_df.select("url", "rule", "verdict"), cases)


def test_untrained_model_allows_all_urls_and_overwrites_colliding_columns(spark):
    pages_df = frame(
        spark, "url string, host int, score string", [("http://jackpot/", 1, "old")] * 2
    )
    untrained_model = fit_url_model(frame(spark, LABELLED_URLS_SCHEMA, []))
    assert (
        rows(classify_urls(pages_df, untrained_model))
        == [("http://jackpot/", "jackpot", 0.0, "/", None, "allow")] * 2
    )
    assert rows(classify_urls(pages_df.limit(0), untrained_model)) == []
