"""Features and training examples for the flight delay models."""

from pyspark.sql import DataFrame

from broadsheet.ml.features import FeatureSpec
from broadsheet.operators.flights import get_labeled_flights

# Features available before departure, in feature vector order.
DELAY_FEATURES = FeatureSpec(
    columns=(
        "flight_year",
        "flight_month",
        "day_of_month",
        "day_of_week",
        "crs_dep_time",
        "crs_arr_time",
        "unique_carrier",
        "crs_elapsed_time",
        "origin",
        "dest",
        "distance",
    ),
    categorical=("unique_carrier", "origin", "dest"),
)


def build_delay_examples(flights: DataFrame) -> DataFrame:
    """Return ``flight_id``, the feature columns and ``label`` for labelled flights. Features may still be null."""
    return get_labeled_flights(flights).select(
        "flight_id", *DELAY_FEATURES.columns, "label"
    )


def get_complete_examples(flights: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_delay_examples` with no missing features."""
    return build_delay_examples(flights).filter(DELAY_FEATURES.are_complete())
