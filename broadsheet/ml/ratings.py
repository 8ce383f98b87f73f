"""Movie rating prediction: a cross-validated baseline and a user and movie bias model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.numbers import sum_or_zero
from broadsheet.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = 1, 5
PRIOR_RATINGS = 3.0


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings that are within the rating scale and have non-null user and movie ids."""
    with_ids = ratings.filter(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    )
    return with_ids.filter(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING))


def _out_of_fold_mean(*keys: str) -> Column:
    """Return the out-of-fold mean rating per key, or null if there is none. Expects ``fold, rating, rows`` columns."""

    def out_of_fold_sum(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(*keys)) - F.sum(value).over(
            Window.partitionBy(*keys, "fold")
        )

    return F.try_divide(
        out_of_fold_sum(F.col("rating") * F.col("rows")), out_of_fold_sum(F.col("rows"))
    )


def evaluate_baseline(ratings: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per ``fold`` when each rating is predicted by its movie's out-of-fold mean.

    Movies with no ratings in other folds fall back to the global out-of-fold mean. All folds are evaluated from one
    aggregation by movie, fold and rating, so each window holds at most five rows per fold.
    """
    row_count = F.col("rows")
    counts = (
        filter_valid_ratings(ratings)
        .groupBy("movie_id", "fold", "rating")
        .agg(F.count("*").alias("rows"))
    )
    counts = counts.withColumn(
        "error", F.abs(_out_of_fold_mean("movie_id") - F.col("rating"))
    )
    totals = counts.groupBy("fold", "rating").agg(
        F.sum(row_count).alias("rows"),
        sum_or_zero(F.when(F.col("error").isNull(), row_count)).alias("unseen"),
        sum_or_zero(row_count * F.col("error")).alias("absolute"),
        sum_or_zero(row_count * F.col("error") ** 2).alias("squared"),
    )
    totals = totals.withColumn(
        "error", F.abs(_out_of_fold_mean() - F.col("rating"))
    ).dropna(subset="error")
    return totals.groupBy("fold").agg(
        F.sum(row_count).alias("test_rows"),
        F.sum("unseen").alias("unseen_rows"),
        (
            F.sum(F.col("absolute") + F.col("unseen") * F.col("error"))
            / F.sum(row_count)
        ).alias("mae"),
        F.sqrt(
            F.sum(F.col("squared") + F.col("unseen") * F.col("error") ** 2)
            / F.sum(row_count)
        ).alias("rmse"),
    )


@dataclass(frozen=True)
class BiasModel:
    """Predicts a rating as the global mean plus a movie bias and a user bias."""

    mean: float
    movie_biases: DataFrame
    user_biases: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, prior: float = PRIOR_RATINGS) -> "BiasModel":
        """Fit the movie biases, then fit the user biases on the residuals.

        ``prior`` is a pseudo-count that shrinks biases based on few ratings towards zero.
        """
        totals = ratings.groupBy("movie_id").agg(
            F.sum("rating").alias("total"), F.count("*").alias("rows")
        )
        totals = materialize(totals)
        mean = totals.agg(F.try_divide(F.sum("total"), F.sum("rows"))).first()[0]
        if mean is None:
            mean = (LOWEST_RATING + HIGHEST_RATING) / 2
        movie_bias = (F.col("total") - mean * F.col("rows")) / (F.col("rows") + prior)
        movie_biases = totals.select("movie_id", movie_bias.alias("movie_bias"))
        user_bias = F.sum(F.col("rating") - mean - F.col("movie_bias")) / (
            F.count("*") + prior
        )
        user_biases = (
            ratings.join(movie_biases, "movie_id")
            .groupBy("user_id")
            .agg(user_bias.alias("user_bias"))
        )
        return cls(mean, movie_biases, materialize(user_biases))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Unseen users and movies get zero bias."""
        with_biases = pairs.join(self.movie_biases, "movie_id", "left").join(
            self.user_biases, "user_id", "left"
        )
        raw_prediction = self.mean + F.col("movie_bias") + F.col("user_bias")
        prediction = F.least(
            F.greatest(raw_prediction, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
        )
        return with_biases.fillna(0.0, ["movie_bias", "user_bias"]).select(
            *pairs.columns, prediction.alias("prediction")
        )
