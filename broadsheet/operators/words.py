"""Word and initial-letter counts over a text column. The counting operators also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import (
    Tokenizer,
    tokens_ascii,
    tokens_initial,
    tokens_whitespace,
    tokens_word,
)
from broadsheet.operators.ranking import top_k, top_k_per_group

WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "15 seconds"


def word_frequency_order() -> list[Column]:
    """Return the sort order for word rankings: occurrences descending, with ties broken in code point order."""
    return [F.desc("occurrences"), F.asc("word")]


def explode_words(
    df: DataFrame, text_col: str, tokenizer: Tokenizer, keep: Sequence[str] = ()
) -> DataFrame:
    """Tokenize ``text_col`` into one row per ``word`` occurrence, retaining the columns in ``keep``."""
    return df.select(*keep, F.explode(tokenizer(text_col)).alias("word"))


def word_counts(
    df: DataFrame,
    text_col: str,
    tokenizer: Tokenizer = tokens_whitespace,
    min_length: int = 0,
) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` with at least ``min_length`` characters."""
    words = explode_words(df, text_col, tokenizer)
    if min_length:
        words = words.filter(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def top_words(
    df: DataFrame,
    text_col: str,
    k: int = 20,
    tokenizer: Tokenizer = tokens_word,
    min_length: int = 0,
) -> DataFrame:
    """Return the ``k`` most frequent words with their rank (``place``) and ``occurrences``."""
    ranked = top_k(
        word_counts(df, text_col, tokenizer, min_length), k, word_frequency_order()
    )
    return ranked.select("word", "place", "occurrences")


def top_words_per_group(
    df: DataFrame,
    text_col: str,
    group_col: str,
    k: int = 20,
    tokenizer: Tokenizer = tokens_word,
    min_length: int = 0,
) -> DataFrame:
    """Return the top ``k`` words per group with term frequency (``occurrences``) and document frequency (``texts``).

    Each document's distinct tokens are appended to its token array, so both counts come from one aggregation
    that shuffles only the vocabulary.
    """
    tokens = df.select(group_col, tokenizer(text_col).alias("tokens"))
    words = tokens.select(
        group_col,
        F.array_size("tokens").alias("size"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "index", "word"
        ),
    ).filter(F.length("word") >= min_length)
    is_occurrence = F.col("index") < F.col("size")
    counts = words.groupBy(group_col, "word").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("texts"),
    )
    ranked = top_k_per_group(counts, [group_col], k, word_frequency_order())
    return ranked.select(group_col, "word", "place", "occurrences", "texts")


def word_length_histogram(df: DataFrame, text_col: str) -> DataFrame:
    """Count the ``words`` for each observed ``word_length``."""
    words = explode_words(df, text_col, tokens_whitespace)
    return words.groupBy(F.length("word").alias("word_length")).agg(
        F.count("*").alias("words")
    )


def count_words_by_initial(df: DataFrame, text_col: str) -> DataFrame:
    """Count all ``words`` and ``ascii_words`` (a-z only) by their first character, ``initial``."""
    words = explode_words(df, text_col, tokens_initial)
    return words.groupBy(F.substring("word", 1, 1).alias("initial")).agg(
        F.count("*").alias("words"),
        F.count_if(F.col("word").rlike(r"\A[a-z]+\z")).alias("ascii_words"),
    )


def windowed_word_counts(
    df: DataFrame,
    text_col: str,
    time_col: str,
    window_duration: str = WINDOW_LENGTH,
    slide_duration: str = WINDOW_SLIDE,
    tokenizer: Tokenizer = tokens_ascii,
) -> DataFrame:
    """Count the ``occurrences`` of each word per sliding window over ``time_col``. The window end is exclusive."""
    words = explode_words(df, text_col, tokenizer, keep=[time_col])
    counts = words.groupBy(
        F.window(time_col, window_duration, slide_duration), "word"
    ).agg(F.count("*").alias("occurrences"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        "word",
        F.col("window.end").alias("window_end"),
        "occurrences",
    )
