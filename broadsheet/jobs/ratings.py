"""Jobs on headerless TSV files with user, movie, rating and timestamp columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.keyed import value_histogram
from broadsheet.operators.ratings import TOP_SCORE, top_rated_items
from broadsheet.operators.splits import kfold_split, per_key_holdout
from broadsheet.schemas import MOVIE_RECORD_SCHEMA
from broadsheet.sources.rating_files import read_ratings, write_splits
from broadsheet.sources.text_files import read_delimited, with_file_order_ids

FOLDS = 5


def count_ratings(spark: SparkSession, ratings: str) -> DataFrame:
    """Count how often each rating was given."""
    return value_histogram(read_ratings(spark, ratings), "rating", "rating_count")


def top_movies(
    spark: SparkSession,
    ratings: str,
    movies: str,
    score: int = TOP_SCORE,
    k: int = 10,
    multiline: bool = False,
) -> DataFrame:
    """List the movies with the most top ratings, looking up titles in a headerless ``id|title`` file."""
    titles = read_delimited(spark, movies, MOVIE_RECORD_SCHEMA, "|", multiline)
    return top_rated_items(read_ratings(spark, ratings), titles, score, k)


def write_folds(ratings: DataFrame, output: str, folds: int = FOLDS) -> None:
    """Write one train/test split per fold. Folds are contiguous ``line_no`` ranges, numbered from 1."""
    test_predicates = {str(fold): F.col("fold") == fold for fold in range(1, folds + 1)}
    write_splits(kfold_split(ratings, "line_no", folds), test_predicates, output)


def split_folds(
    spark: SparkSession, ratings: str, output: str, folds: int = FOLDS
) -> None:
    """Split the ratings into contiguous folds, and write a sorted test set and training set for each."""
    write_folds(
        with_file_order_ids(read_ratings(spark, ratings), "line_no"), output, folds
    )


def split_by_user(
    spark: SparkSession,
    ratings: str,
    output: str,
    start: int = 1,
    stop: int = 10,
    limit: int = 0,
) -> None:
    """Write each user's ratings at positions ``start`` to ``stop`` as a test set, and the rest as a training set.

    A positive ``limit`` ends the test set after that many lines of the input; 0 or less means no limit.
    """
    numbered_ratings = with_file_order_ids(read_ratings(spark, ratings), "line_no")
    split_df = per_key_holdout(
        numbered_ratings, "user_id", "line_no", start, stop, limit
    )
    write_splits(split_df, {f"{start}-{stop}": F.col("is_test")}, output)
