"""Word count jobs for text files."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import words
from broadsheet.sources.tables import table_from_columns, read_table
from broadsheet.sources.text_files import (
    read_count_lines,
    read_lines,
    write_count_lines,
)

# Default input, for smoke-testing an installation.
SAMPLE_LINES = (
    "the morning edition goes to press at midnight",
    "the evening edition goes to press at noon",
)


def _output_counts(counts_df: DataFrame, output: str | None) -> DataFrame:
    if output is None:
        return counts_df
    write_count_lines(counts_df, output)
    return read_count_lines(counts_df.sparkSession, output, *counts_df.columns)


def top_words(
    spark: SparkSession, text: str, k: int = 20, min_length: int = 0
) -> DataFrame:
    """List the most frequent words in a text file or directory, ignoring case."""
    return words.top_words(read_lines(spark, text), "line", k, min_length=min_length)


def count_words(
    spark: SparkSession, text: str | None = None, output: str | None = None
) -> DataFrame:
    """Count words, without normalization, in a text file or directory (two sample lines by default).

    If ``output`` is set, write the counts there as ``(word,count)`` lines, then read them back and return them.
    """
    lines_df = (
        read_lines(spark, text)
        if text
        else table_from_columns(spark, line=SAMPLE_LINES)
    )
    return _output_counts(words.word_counts(lines_df, "line"), output)


def count_initials(spark: SparkSession, text: str) -> DataFrame:
    """Count the words in a text file or directory by their first character."""
    return words.count_words_by_initial(read_lines(spark, text), "line")


def count_article_initials(
    spark: SparkSession, articles: str, output: str | None = None
) -> DataFrame:
    """Count the words in a Parquet table of articles by their first character.

    If ``output`` is set, write the counts there as ``(initial,count)`` lines, then read them back and return them.
    """
    counts_df = words.count_words_by_initial(
        read_table(spark, articles, "articles", spread=True), "content"
    )
    return _output_counts(counts_df.select("initial", "words"), output)
