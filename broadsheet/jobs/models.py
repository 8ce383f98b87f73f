"""Model training jobs on CSV files with a header."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.filesystem import drafted
from broadsheet.functions.numbers import is_finite
from broadsheet.ml.classification import (
    MIN_ACCURACY,
    classify_with_fallback,
    fit_logistic,
)
from broadsheet.ml.features import FeatureSpec
from broadsheet.ml.flights import (
    DELAY_FEATURES,
    build_delay_examples,
    get_complete_examples,
)
from broadsheet.ml.regression import fit_predict_tree
from broadsheet.operators.ranking import DEFAULT_SEED, train_test_split
from broadsheet.sources.headed_csv import read_flights, read_sales
from broadsheet.workspace import materialize, scratch_path

PRICE_FEATURES = FeatureSpec(("house_age", "distance_to_mrt", "convenience_stores"))

log = logging.getLogger(__name__)


def predict_prices(
    spark: SparkSession,
    sales: str,
    rejects: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict home prices with a decision tree, and report the errors on a 10 percent holdout set.

    Sales with a missing or non-finite feature or price are excluded, counted in the log, and written to ``rejects``.
    """
    sales_df = materialize(
        read_sales(spark, sales).select(
            "sale_no", *PRICE_FEATURES.columns, "unit_price"
        )
    )
    is_valid = PRICE_FEATURES.are_complete() & is_finite(F.col("unit_price"))
    rejects = rejects or scratch_path(spark, "unusable-sales")
    rejected_count = materialize(sales_df.filter(~is_valid), rejects).count()
    if rejected_count:
        log.warning(
            "%d sales lack a finite feature or price; they are listed in %s",
            rejected_count,
            rejects,
        )
    split_df = train_test_split(sales_df.filter(is_valid), "sale_no", seed=seed)
    predictions = fit_predict_tree(
        split_df, PRICE_FEATURES, "unit_price", "sale_no", seed=seed
    )
    return predictions.select(
        "sale_no", "unit_price", "is_test", "prediction", "abs_error", "test_mae"
    )


def label_flights(
    spark: SparkSession, flights: list[str], multiline: bool = False
) -> DataFrame:
    """Union yearly flight files, filter to flights that arrived, and label late arrivals."""
    return build_delay_examples(read_flights(spark, flights, multiline))


def predict_delays(
    spark: SparkSession,
    flights: list[str],
    min_accuracy: float = MIN_ACCURACY,
    seed: int = DEFAULT_SEED,
    multiline: bool = False,
) -> DataFrame:
    """Predict late arrivals with logistic regression, falling back to boosted trees if holdout accuracy is too low."""
    examples = get_complete_examples(read_flights(spark, flights, multiline))
    split_df = materialize(train_test_split(examples, "flight_id", seed=seed))
    predictions = classify_with_fallback(
        split_df, DELAY_FEATURES, "flight_id", min_accuracy
    )
    return predictions.select(
        "flight_id", "label", "is_test", "prediction", "model", "accuracy"
    )


def save_delay_model(flights: DataFrame, model_path: str) -> None:
    """Fit the logistic delay model on all complete examples and save it, with category encodings, to a new directory."""
    with drafted(flights.sparkSession, model_path) as staging_path:
        fit_logistic(materialize(get_complete_examples(flights)), DELAY_FEATURES).save(
            staging_path
        )


def train_delay_model(spark: SparkSession, model: str, flights: list[str]) -> None:
    """Fit the logistic delay model on yearly flight files and save it for scoring."""
    save_delay_model(read_flights(spark, flights), model)
