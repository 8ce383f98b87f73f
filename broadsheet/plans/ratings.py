"""Queries on ``ratings``: evaluation splits, rating models and audiences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.jobs.ratings import write_folds
from broadsheet.ml.ratings import BiasModel, evaluate_baseline, filter_valid_ratings
from broadsheet.operators.movies import movie_list, person
from broadsheet.operators.ratings import similar_items, top_rated_by_audience
from broadsheet.operators.sequence import with_sequence_number
from broadsheet.operators.sketches import approx_distinct_by_key
from broadsheet.operators.splits import holdout_flag, kfold_split
from broadsheet.sources.rating_files import read_splits, write_splits
from broadsheet.sources.tables import load_table
from broadsheet.workspace import materialize, scratch_path

# Inclusive range of each user's ratings in each holdout test set, and the default test set size limit.
HOLDOUTS = {"a": (1, 10), "b": (11, 20)}
HOLDOUT_LIMIT = 100_000


def _load_rating_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kfold_split(load_table(spark, tables_dir, "ratings"), "line_no")


def rating_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a test set and a training set for each of five contiguous folds, and read the test sets back."""
    ratings = load_table(spark, tables_dir, "ratings")
    output_path = scratch_path(spark, "folds")
    write_folds(ratings, output_path)
    return read_splits(spark, output_path, "test").select(
        *ratings.columns, F.col("split").cast("int").alias("fold")
    )


RATING_FOLDS_SQL = (
    "SELECT *, ntile(5) OVER (ORDER BY line_no)::INT AS fold FROM ratings"
)


def rating_user_holdouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write two splits holding out each user's ratings 1-10 and 11-20, and return test set flags per rating."""
    ratings = load_table(spark, tables_dir, "ratings")
    numbered_df = materialize(
        with_sequence_number(ratings, "user_seq", "line_no", ["user_id"])
    )
    test_flags = {
        name: holdout_flag(numbered_df, "user_seq", "line_no", *bounds)
        for name, bounds in HOLDOUTS.items()
    }
    write_splits(numbered_df, test_flags, scratch_path(spark, "holdouts"))
    test_flags["a_limited"] = holdout_flag(
        numbered_df, "user_seq", "line_no", *HOLDOUTS["a"], HOLDOUT_LIMIT
    )
    return numbered_df.select(
        "line_no",
        "user_id",
        "user_seq",
        *(flag.alias(f"test_{n}") for n, flag in test_flags.items()),
    )


USER_HOLDOUTS_SQL = """
SELECT *, user_seq <= 10 AS test_a, user_seq BETWEEN 11 AND 20 AS test_b,
       user_seq <= 10 AND row_number() OVER (PARTITION BY user_seq <= 10 ORDER BY line_no) <= 100000 AS test_a_limited
FROM (SELECT line_no, user_id, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_seq
      FROM ratings)
"""


def fold_baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the per-movie mean rating baseline with five-fold cross-validation."""
    return evaluate_baseline(_load_rating_folds(spark, tables_dir))


FOLD_BASELINE_ERRORS_SQL = f"""
WITH usable AS (SELECT * FROM ({RATING_FOLDS_SQL})
                WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5),
predicted AS (
    SELECT fold, rating,
           (SELECT avg(rating) FROM usable o WHERE o.fold <> t.fold AND o.movie_id = t.movie_id) AS movie_mean,
           (SELECT avg(rating) FROM usable o WHERE o.fold <> t.fold) AS overall_mean
    FROM usable t)
SELECT fold, count(*) AS test_rows, count(*) FILTER (movie_mean IS NULL) AS unseen_rows,
       avg(abs(coalesce(movie_mean, overall_mean) - rating)) AS mae,
       sqrt(avg(pow(coalesce(movie_mean, overall_mean) - rating, 2))) AS rmse
FROM predicted WHERE overall_mean IS NOT NULL GROUP BY fold
"""


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit user and movie biases on folds 2 to 5, and predict the ratings in fold 1."""
    ratings = filter_valid_ratings(_load_rating_folds(spark, tables_dir))
    model = BiasModel.fit(ratings.filter(F.col("fold") > 1))
    return model.predict(
        ratings.filter(F.col("fold") == 1).select(
            "line_no", "user_id", "movie_id", "rating"
        )
    )


def ratings_by_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten movies by five-star rating count for each user birth decade and sex."""
    nodes = load_table(spark, tables_dir, "graph_nodes")
    birth_decade = (F.col("born") - F.pmod("born", F.lit(10))).alias("born_decade")
    users = nodes.filter(person()).select(
        F.col("node_id").alias("user_id"), birth_decade, "sex"
    )
    ranked_df = top_rated_by_audience(
        load_table(spark, tables_dir, "ratings"), users, movie_list(nodes)
    )
    return ranked_df.withColumnRenamed("top_scores", "five_stars")


RATINGS_BY_AUDIENCE_SQL = """
WITH totals AS (
    SELECT (floor(p.born / 10) * 10)::INT AS born_decade, p.sex, movie_id, m.title,
           count(*) FILTER (rating = 5) AS five_stars, avg(rating) AS rating_avg
    FROM ratings JOIN graph_nodes p ON p.node_id = user_id JOIN graph_nodes m ON m.node_id = movie_id
    WHERE list_contains(p.labels, 'Person') AND list_contains(m.labels, 'Movie') GROUP BY ALL)
SELECT born_decade, sex, movie_id,
       row_number() OVER (PARTITION BY born_decade, sex ORDER BY five_stars DESC, movie_id)::INT AS place,
       title, five_stars, rating_avg
FROM totals WHERE five_stars > 0 QUALIFY place <= 10
"""


def approx_movie_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rating count and approximate distinct user count for each movie."""
    audiences = approx_distinct_by_key(
        load_table(spark, tables_dir, "ratings"), "movie_id", "user_id"
    )
    return audiences.toDF("movie_id", "rating_rows", "raters")


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most similar movies for each rated movie, by cosine similarity of user ratings."""
    return similar_items(
        filter_valid_ratings(load_table(spark, tables_dir, "ratings")), k
    )


SIMILAR_MOVIES_SQL = """
WITH latest AS (
    SELECT user_id, movie_id, arg_max(rating, line_no) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL),
normed AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm FROM latest),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_raters,
           sum(a.rating * b.rating) / any_value(a.norm * b.norm) AS similarity
    FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) > 1)
SELECT movie_id, similar_movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INT AS place,
       common_raters, similarity
FROM cosines QUALIFY place <= 10
"""
