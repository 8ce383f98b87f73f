"""Parameterized queries that compute individual corpus report metrics directly from ``articles``."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import corpus
from broadsheet.plans.corpus import CONTENT_WORDS_SQL
from broadsheet.sources.tables import load_table


def corpus_totals(
    spark: SparkSession,
    tables_dir: str,
    busy_threshold: int = corpus.BUSY_COMMENT_THRESHOLD,
) -> DataFrame:
    """Compute the article count, earliest date, and image and comment statistics without reading text columns."""
    return corpus.corpus_totals(
        load_table(spark, tables_dir, "articles"), busy_threshold
    )


CORPUS_TOTALS_SQL = """
SELECT count(*) AS article_count, min(formatted_created_date) AS oldest_date, max(img_count) AS max_image_count,
       avg(img_count) AS avg_image_count, coalesce(sum(discussion_count), 0)::BIGINT AS total_comments,
       count(*) FILTER (discussion_count > 100) AS busy_articles
FROM articles
"""


def text_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total word count, mean word length, and the ids of the shortest and longest articles."""
    return corpus.text_totals(
        load_table(spark, tables_dir, "articles", spread=True)
    ).selectExpr(
        "total_words",
        "avg_word_length",
        "shortest.article_id AS shortest_id",
        "longest.article_id AS longest_id",
    )


TEXT_TOTALS_SQL = f"""
SELECT coalesce(sum(len(words)), 0)::BIGINT AS total_words,
       sum(list_sum([length(word) FOR word IN words])) / sum(len(words)) AS avg_word_length,
       first(article_id ORDER BY len(words), article_id) AS shortest_id,
       last(article_id ORDER BY len(words), article_id) AS longest_id
FROM (SELECT article_id, coalesce({CONTENT_WORDS_SQL}, []) AS words FROM articles)
"""


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count articles by publication year."""
    return corpus.count_by_year(load_table(spark, tables_dir, "articles"))


ARTICLES_BY_YEAR_SQL = """
SELECT year(formatted_created_date)::INT AS pub_year, count(*) AS articles
FROM articles WHERE formatted_created_date IS NOT NULL GROUP BY ALL
"""


def month_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the months with the most and fewest articles."""
    return corpus.month_extremes(load_table(spark, tables_dir, "articles")).selectExpr(
        "busiest.month_start AS busiest_month",
        "busiest.articles AS most_articles",
        "quietest.month_start AS quietest_month",
        "quietest.articles AS fewest_articles",
    )


MONTH_EXTREMES_SQL = """
SELECT first(start ORDER BY n DESC, start) AS busiest_month, max(n) AS most_articles,
       first(start ORDER BY n, start) AS quietest_month, min(n) AS fewest_articles
FROM (SELECT date_trunc('month', formatted_created_date)::DATE AS start, count(*) AS n
      FROM articles WHERE formatted_created_date IS NOT NULL GROUP BY ALL)
"""


def cumulative_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the running article count in publication order, excluding articles without a date."""
    return corpus.cumulative_count(load_table(spark, tables_dir, "articles"))


GROWTH_CURVE_SQL = """
SELECT article_id, formatted_created_date, row_number() OVER (ORDER BY formatted_created_date, article_id) AS position
FROM articles WHERE formatted_created_date IS NOT NULL
"""


def category_path_counts(
    spark: SparkSession, tables_dir: str, year: int = 2022
) -> DataFrame:
    """Count the articles published in ``year`` by full category path."""
    return corpus.category_path_counts(load_table(spark, tables_dir, "articles"), year)


CATEGORY_PATHS_SQL = """
SELECT category, count(*) AS articles FROM articles WHERE year(formatted_created_date) = 2022 GROUP BY category
"""


def top_words_in_year(
    spark: SparkSession, tables_dir: str, year: int = 2021, k: int = 5
) -> DataFrame:
    """Return the ``k`` most frequent words in ``year``, without normalizing case or punctuation."""
    return corpus.top_words_in_year(
        load_table(spark, tables_dir, "articles", spread=True), year, k
    )


TOP_WORDS_IN_YEAR_SQL = f"""
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, count(*) AS occurrences
FROM (SELECT unnest({CONTENT_WORDS_SQL}) AS word FROM articles WHERE year(formatted_created_date) = 2021)
GROUP BY word QUALIFY place <= 5
"""


def top_by_term(
    spark: SparkSession, tables_dir: str, term: str = "covid-19", k: int = 3
) -> DataFrame:
    """Return the ``k`` articles that mention ``term`` most often."""
    return corpus.top_by_term(
        load_table(spark, tables_dir, "articles", spread=True), term, k
    )


TOP_BY_TERM_SQL = """
SELECT article_id, title, (len(string_split(lower(coalesce(content, '')), 'covid-19')) - 1)::INT AS mentions,
       row_number() OVER (ORDER BY mentions DESC, article_id)::INT AS place
FROM articles QUALIFY place <= 3
"""


def most_commented(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Return the ``k`` articles with the most comments."""
    return corpus.most_commented(load_table(spark, tables_dir, "articles"), k)


MOST_COMMENTED_SQL = """
SELECT article_id, title, discussion_count, 1 AS place FROM articles
WHERE discussion_count IS NOT NULL ORDER BY discussion_count DESC, article_id LIMIT 1
"""
