"""Movie rankings based on ratings. Duplicate and out-of-range ratings are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.cosines import compute_top_cosine_candidates
from broadsheet.operators.ranking import top_k, top_k_per_group
from broadsheet.workspace import materialize

TOP_SCORE = 5
RATINGS_PER_BLOCK = 6_000_000


def aggregate_ratings(
    ratings: DataFrame, keys: list[str], score: int = TOP_SCORE
) -> DataFrame:
    """Compute the count, sum and mean of non-null ratings per key, and the count of ratings equal to ``score``."""
    return ratings.groupBy(*keys).agg(
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("rating_avg"),
        F.count_if(F.col("rating") == score).alias("top_scores"),
    )


def top_rated_items(
    ratings: DataFrame, movies: DataFrame, score: int = TOP_SCORE, k: int = 10
) -> DataFrame:
    """Return the ``k`` entries of ``movies`` most often rated ``score``, with the mean of all their ratings.

    ``rating_avg_whole`` is that mean truncated toward zero, as in integer division.
    """
    rating_stats = aggregate_ratings(ratings, ["movie_id"], score).filter(
        F.col("top_scores") > 0
    )
    ranked = top_k(
        rating_stats.join(movies, "movie_id"), k, [F.desc("top_scores"), "movie_id"]
    )
    return ranked.select(
        "movie_id",
        "place",
        "title",
        F.col("top_scores").alias("rating_count"),
        "rating_avg",
        F.expr("rating_sum div rating_count").cast("int").alias("rating_avg_whole"),
    )


def top_rated_by_audience(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    score: int = TOP_SCORE,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` movies most often rated ``score`` in each audience segment.

    Segments are defined by all columns of ``users`` except ``user_id``. Null values form their own groups.
    """
    segment_cols = [name for name in users.columns if name != "user_id"]
    user_ratings = ratings.filter(F.col("rating").isNotNull()).join(users, "user_id")
    rating_stats = aggregate_ratings(
        user_ratings, [*segment_cols, "movie_id"], score
    ).filter(F.col("top_scores") > 0)
    ranked = top_k_per_group(
        rating_stats.join(movies, "movie_id"),
        segment_cols,
        k,
        [F.desc("top_scores"), "movie_id"],
    )
    return ranked.select(
        *segment_cols, "movie_id", "place", "title", "top_scores", "rating_avg"
    )


def similar_items(
    ratings: DataFrame,
    k: int = 10,
    min_raters: int = 2,
    block_size: int = RATINGS_PER_BLOCK,
) -> DataFrame:
    """Return each movie's ``k`` most similar movies by cosine similarity of their rating vectors.

    A pair needs at least ``min_raters`` raters in common. Ratings are deduplicated per user and movie, keeping the
    highest ``line_no``. Similarities are ranked to nine decimal places, with ties broken by the lower ID. Movies are
    compared in blocks of up to about ``block_size`` ratings, which bounds task memory without affecting the result.
    """
    latest = materialize(
        ratings.groupBy("user_id", "movie_id").agg(
            F.max_by("rating", "line_no").alias("rating")
        )
    )
    stats = latest.groupBy("movie_id").agg(
        F.count("*").alias("raters"), F.expr("sqrt(sum(rating * rating)) AS norm")
    )
    norms = stats.filter((F.col("raters") >= min_raters) & (F.col("norm") > 0)).drop(
        "raters"
    )
    candidates = compute_top_cosine_candidates(latest, norms, k, min_raters, block_size)
    ranked = top_k_per_group(
        candidates,
        ["movie_id"],
        k,
        [F.round("similarity", 9).desc(), "similar_movie_id"],
    )
    return ranked.select(
        "movie_id", "similar_movie_id", "place", "common_raters", "similarity"
    )
