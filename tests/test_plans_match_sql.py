"""Check every query expressible in SQL against DuckDB, on the sample tables and on handwritten edge cases."""

import pytest

from broadsheet.plans import (
    corpus,
    figures,
    flights,
    graph_reads,
    graph_writes,
    heroes,
    ratings,
    streams,
    weather,
    words,
)
from tests import odd_tables
from tests.support import assert_matches_sql, get_sample_tables_dir, write_tables

QUERIES = [
    (corpus.publish_article_messages, corpus.ARTICLE_MESSAGES_SQL),
    (corpus.category_shares, corpus.CATEGORY_SHARES_SQL),
    (corpus.word_count_histogram, corpus.WORD_COUNT_HISTOGRAM_SQL),
    (corpus.word_length_histogram, corpus.WORD_LENGTH_HISTOGRAM_SQL),
    (corpus.title_term_trend, corpus.TITLE_TERM_TREND_SQL),
    (corpus.articles_by_weekday, corpus.ARTICLES_BY_WEEKDAY_SQL),
    (corpus.out_of_order_articles, corpus.OUT_OF_ORDER_ARTICLES_SQL),
    (corpus.duplicate_title_groups, corpus.DUPLICATE_TITLE_GROUPS_SQL),
    (corpus.section_engagement, corpus.SECTION_ENGAGEMENT_SQL),
    (figures.corpus_totals, figures.CORPUS_TOTALS_SQL),
    (figures.text_totals, figures.TEXT_TOTALS_SQL),
    (figures.count_by_year, figures.ARTICLES_BY_YEAR_SQL),
    (figures.month_extremes, figures.MONTH_EXTREMES_SQL),
    (figures.cumulative_count, figures.GROWTH_CURVE_SQL),
    (figures.category_path_counts, figures.CATEGORY_PATHS_SQL),
    (figures.top_words_in_year, figures.TOP_WORDS_IN_YEAR_SQL),
    (figures.top_by_term, figures.TOP_BY_TERM_SQL),
    (figures.most_commented, figures.MOST_COMMENTED_SQL),
    (words.tokenize_lines, words.LINE_TOKENS_SQL),
    (words.article_initials_to_files, words.ARTICLE_INITIALS_SQL),
    (words.top_words_per_year, words.TOP_WORDS_PER_YEAR_SQL),
    (weather.station_min_temperature, weather.STATION_MINIMA_SQL),
    (weather.station_yearly_extremes, weather.STATION_YEARLY_EXTREMES_SQL),
    (ratings.rating_folds, ratings.RATING_FOLDS_SQL),
    (ratings.rating_user_holdouts, ratings.USER_HOLDOUTS_SQL),
    (ratings.fold_baseline_errors, ratings.FOLD_BASELINE_ERRORS_SQL),
    (ratings.ratings_by_audience, ratings.RATINGS_BY_AUDIENCE_SQL),
    (ratings.similar_movies, ratings.SIMILAR_MOVIES_SQL),
    (heroes.hero_degrees, heroes.HERO_DEGREES_SQL),
    (heroes.hero_separation, heroes.HERO_SEPARATION_SQL),
    (heroes.hero_components, heroes.HERO_COMPONENTS_SQL),
    (graph_reads.movie_cast, graph_reads.MOVIE_CAST_SQL),
    (graph_reads.actor_movies, graph_reads.ACTOR_MOVIES_SQL),
    (graph_reads.actor_movie_counts, graph_reads.ACTOR_MOVIE_COUNTS_SQL),
    (graph_reads.shared_movies, graph_reads.SHARED_MOVIES_SQL),
    (graph_reads.average_actor_earnings, graph_reads.AVERAGE_EARNINGS_SQL),
    (graph_reads.well_paid_contacts, graph_reads.WELL_PAID_CONTACTS_SQL),
    (graph_reads.costar_pairs, graph_reads.COSTAR_PAIRS_SQL),
    (graph_reads.actor_costar_distance, graph_reads.COSTAR_DISTANCE_SQL),
    (graph_reads.movie_scorecard, graph_reads.MOVIE_SCORECARD_SQL),
    (graph_reads.graph_integrity_audit, graph_reads.INTEGRITY_AUDIT_SQL),
    (graph_writes.graph_add_movies, graph_writes.ADDED_MOVIES_SQL),
    (graph_writes.graph_set_properties, graph_writes.ASSIGNED_PROPERTIES_SQL),
    (graph_writes.label_rich_actors, graph_writes.RICH_ACTORS_SQL),
    (graph_writes.merge_view_counts, graph_writes.MERGED_VIEW_COUNTS_SQL),
    (graph_writes.stream_graph_updates, graph_writes.COUNTED_VIEWS_SQL),
    (flights.route_delay_rates, flights.ROUTE_DELAY_RATES_SQL),
    (flights.flight_category_index, flights.CATEGORY_INDEX_SQL),
    (flights.flight_feature_vectors, flights.FEATURE_VECTORS_SQL),
    (streams.stream_sliding_word_counts, streams.SLIDING_WORD_COUNTS_SQL),
    (streams.stream_closed_window_top_words, streams.CLOSED_WINDOW_TOP_WORDS_SQL),
    (streams.decode_article_feed, streams.DECODED_FEED_SQL),
    (streams.stream_titles, streams.ARTICLE_TITLES_SQL),
    (streams.stream_busy_articles, streams.HIGH_COMMENT_ARTICLES_SQL),
    (streams.stream_out_of_order_articles, streams.OUT_OF_ORDER_MESSAGES_SQL),
    (streams.stream_late_articles, streams.LATE_MESSAGES_SQL),
    (streams.stream_keyword_windows, streams.KEYWORD_WINDOWS_SQL),
    (streams.stream_upsert_articles, streams.LATEST_ARTICLES_SQL),
    (streams.monitor_article_feed, streams.MONITOR_SUMMARY_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)


@pytest.fixture(scope="module")
def odd_dir(session, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, query, sql):
    assert_matches_sql(
        query(spark, get_sample_tables_dir()), sql, get_sample_tables_dir()
    )


@parametrize_queries
def test_matches_sql_on_edge_case_tables_treated_as_large(
    spark, as_if_large, odd_dir, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
