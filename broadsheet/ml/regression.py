"""Regression with a single decision tree."""

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.ml.evaluation import mean_absolute_error, with_absolute_error
from broadsheet.ml.features import FeatureSpec, fit_encoder
from broadsheet.ml.training import build_training_set
from broadsheet.operators.ranking import DEFAULT_SEED

TREE_DEPTH = 5


def fit_predict_tree(
    df: DataFrame,
    features: FeatureSpec,
    label: str,
    row_id: str,
    depth: int = TREE_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a tree on rows where ``is_test`` is false, and predict all rows. No row may have missing features.

    Adds ``prediction``, ``abs_error`` and ``test_mae``, the mean absolute error on the test set.
    """
    training = df.filter(~F.col("is_test"))
    if training.isEmpty():
        predictions = df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        encoder = fit_encoder(training, features)
        tree = DecisionTreeRegressor(maxDepth=depth, seed=seed).fit(
            build_training_set(training, encoder, row_id, label)
        )
        predictions = tree.transform(encoder.transform(df)).select(
            *df.columns, "prediction"
        )
    test_mae = mean_absolute_error(predictions.filter("is_test"), label)
    return with_absolute_error(predictions, label).withColumn(
        "test_mae", F.lit(test_mae).cast("double")
    )
