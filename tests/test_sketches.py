"""Check that each estimate is within its stated error bound of the exact value."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import sketches
from broadsheet.plans.flights import DELAY_QUANTILES, approx_delay_quantiles
from broadsheet.plans.ratings import approx_movie_audience
from broadsheet.plans.words import approx_frequent_words, approx_vocabulary_by_year
from tests import odd_tables
from tests.support import frame, read_records, rows, get_sample_tables_dir, write_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, session, tmp_path_factory):
    if request.param == "sample":
        return get_sample_tables_dir()
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


def tokenize_article(article):
    return re.findall(r"\w+", (article["content"] or "").lower())


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_vocabulary_by_year(spark, tables):
    words_by_year = defaultdict(list)
    seen_words = set()
    for article in read_records(tables, "articles"):
        if article["formatted_created_date"] and tokenize_article(article):
            words_by_year[article["formatted_created_date"].year] += tokenize_article(
                article
            )
    result = sorted(rows(approx_vocabulary_by_year(spark, tables)))
    assert [row[:2] for row in result] == sorted(
        (year, len(words)) for year, words in words_by_year.items()
    )
    for year, _, vocab_size, cumulative_vocab_size in result:
        seen_words.update(words_by_year[year])
        assert is_within_tolerance(
            vocab_size, len(set(words_by_year[year]))
        ) and is_within_tolerance(cumulative_vocab_size, len(seen_words))


def assert_frequent_items(result, counts):
    total = counts.total()
    estimates = {value: estimate for value, estimate, _ in result}
    assert {row[2] for row in result} == {total}
    assert {
        value for value, count in counts.items() if count >= total / 1000
    } <= estimates.keys()
    assert all(
        counts[value] >= total / 2000 >= abs(estimate - counts[value])
        for value, estimate in estimates.items()
    )


def test_frequent_words(spark, tables):
    counts = Counter(
        word
        for article in read_records(tables, "articles")
        for word in tokenize_article(article)
    )
    assert_frequent_items(rows(approx_frequent_words(spark, tables)), counts)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(600_000).selectExpr(
        "string(if(id % 3 = 0, -(id % 990), id)) AS value"
    )
    counts = Counter(str(-(n % 990) if n % 3 == 0 else n) for n in range(600_000))
    assert_frequent_items(
        rows(sketches.approx_frequent_values(values_df, "value")), counts
    )


def test_all_null_input_has_no_frequent_values(spark):
    assert (
        rows(
            sketches.approx_frequent_values(
                frame(spark, "value string", [(None,)]), "value"
            )
        )
        == []
    )


def test_movie_audiences(spark, tables):
    users_by_movie = defaultdict(list)
    for rating in read_records(tables, "ratings"):
        if rating["movie_id"] is not None and rating["user_id"] is not None:
            users_by_movie[rating["movie_id"]].append(rating["user_id"])
    result = rows(approx_movie_audience(spark, tables))
    assert {movie: count for movie, count, _ in result} == {
        movie: len(users) for movie, users in users_by_movie.items()
    }
    assert all(
        is_within_tolerance(estimate, len(set(users_by_movie[movie])))
        for movie, _, estimate in result
    )


def test_approx_distinct_count_with_high_cardinality(spark):
    ratings_df = spark.range(500_000).select(F.lit(1).alias("movie"), "id")
    assert is_within_tolerance(
        sketches.approx_distinct_by_key(ratings_df, "movie", "id")
        .first()
        .distinct_values,
        500_000,
    )


def test_delay_quantiles(spark, tables):
    delays = defaultdict(list)
    for flight in read_records(tables, "flights"):
        if flight["cancelled"] == 0 and re.fullmatch(
            "[+-]?[0-9]{1,9}", flight["arr_delay"] or ""
        ):
            delays[flight["unique_carrier"]].append(int(flight["arr_delay"]))
    result = rows(approx_delay_quantiles(spark, tables))
    assert {row[0]: row[1] for row in result} == {
        carrier: len(values) for carrier, values in delays.items()
    }
    for carrier, flight_count, *estimates in result:
        for quantile, estimate in zip(DELAY_QUANTILES.values(), estimates):
            assert estimate in delays[carrier]
            assert (
                sum(delay <= estimate for delay in delays[carrier])
                >= (quantile - 0.005) * flight_count - 1
            )
            assert (
                sum(delay < estimate for delay in delays[carrier])
                <= (quantile + 0.005) * flight_count + 1
            )
