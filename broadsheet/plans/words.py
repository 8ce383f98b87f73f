"""Tokenization and word frequency queries on ``text_lines`` and ``articles``."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions import text
from broadsheet.jobs.words import count_article_initials
from broadsheet.operators.corpus import LONG_WORD_LENGTH, drop_undated, publication_year
from broadsheet.operators.sketches import approx_distinct_growth, approx_frequent_values
from broadsheet.operators.words import top_words_per_group, explode_words
from broadsheet.sources.tables import load_table, table_path
from broadsheet.workspace import scratch_path

# SQL equivalents of the four tokenizers; %s is a placeholder for the text column.
WHITESPACE_TOKENS_SQL = r"regexp_extract_all(%s, '[^\t-\r\x1c-\x1f\x{85}\pZ]+')"
PLAIN_TOKENS_SQL = r"regexp_extract_all(lower(%s), '[\pL\pN_]+')"
JOINED_TOKENS_SQL = r"regexp_extract_all(lower(%s), '[\pL\pN_]+(?:÷+[\pL\pN_]+)*')"
ASCII_TOKENS_SQL = r"regexp_split_to_array(lower(regexp_replace(%s, '[^a-zA-Z0-9 \t-\r]', '', 'g')), '[ \t-\r]+')"


def _load_texts_with_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_undated(load_table(spark, tables_dir, "articles", spread=True)).select(
        publication_year(), "content"
    )


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize each line with all four tokenizers, returning one column per tokenizer."""
    return load_table(spark, tables_dir, "text_lines", spread=True).select(
        "line_id",
        text.tokens_whitespace("line").alias("space_words"),
        text.tokens_word("line").alias("plain_words"),
        text.tokens_initial("line").alias("joined_words"),
        text.tokens_ascii("line").alias("ascii_words"),
    )


LINE_TOKENS_SQL = f"""
SELECT line_id, {WHITESPACE_TOKENS_SQL % "line"} AS space_words, {PLAIN_TOKENS_SQL % "line"} AS plain_words,
       {JOINED_TOKENS_SQL % "line"} AS joined_words, {ASCII_TOKENS_SQL % "line"} AS ascii_words
FROM text_lines
"""


def article_initials_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus's word counts per first character to part files, and read them back."""
    return count_article_initials(
        spark, table_path(tables_dir, "articles"), scratch_path(spark, "initials")
    )


ARTICLE_INITIALS_SQL = f"""
SELECT word[1] AS initial, count(*) AS words
FROM (SELECT unnest({JOINED_TOKENS_SQL % "content"}) AS word FROM articles) GROUP BY ALL
"""


def top_words_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 most frequent long words per year, with their document frequencies."""
    ranked_df = top_words_per_group(
        _load_texts_with_year(spark, tables_dir),
        "content",
        "pub_year",
        min_length=LONG_WORD_LENGTH,
    )
    return ranked_df.withColumnRenamed("texts", "articles")


TOP_WORDS_PER_YEAR_SQL = f"""
SELECT pub_year, word, row_number() OVER (PARTITION BY pub_year ORDER BY count(*) DESC, word)::INT AS place,
       count(*) AS occurrences, count(DISTINCT article_id) AS articles
FROM (SELECT article_id, year(formatted_created_date)::INT AS pub_year,
             unnest({PLAIN_TOKENS_SQL % "content"}) AS word FROM articles)
WHERE pub_year IS NOT NULL AND length(word) >= 6 GROUP BY pub_year, word QUALIFY place <= 20
"""


def approx_vocabulary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the word count per year, with approximate yearly and cumulative vocabulary sizes."""
    words = explode_words(
        _load_texts_with_year(spark, tables_dir),
        "content",
        text.tokens_word,
        keep=["pub_year"],
    )
    growth_df = approx_distinct_growth(words, "pub_year", "word")
    return growth_df.toDF("pub_year", "words", "vocabulary", "vocabulary_so_far")


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of the corpus, with approximate counts."""
    words = explode_words(
        load_table(spark, tables_dir, "articles", spread=True),
        "content",
        text.tokens_word,
    )
    return approx_frequent_values(words, "word").withColumnRenamed(
        "total_rows", "total_words"
    )
