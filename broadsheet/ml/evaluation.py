"""Evaluation metrics for DataFrames with a ``prediction`` column. Null predictions are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_absolute_error(predictions: DataFrame, label: str) -> DataFrame:
    """Add each row's ``abs_error``."""
    return predictions.withColumn(
        "abs_error", F.abs(F.col("prediction") - F.col(label))
    )


def mean_absolute_error(predictions: DataFrame, label: str) -> float | None:
    """Return the mean absolute error, or None if there are no predictions."""
    return with_absolute_error(predictions, label).agg(F.avg("abs_error")).first()[0]


def accuracy(predictions: DataFrame, label: str = "label") -> float | None:
    """Return the fraction of correct predictions, or None if there are no predictions."""
    return predictions.agg(
        F.avg((F.col("prediction") == F.col(label)).cast("int"))
    ).first()[0]
