"""Queries on ``flights``: delay statistics and the pipeline stages of the delay models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.jobs.models import save_delay_model
from broadsheet.ml.classification import classify, fit_boosted_trees
from broadsheet.ml.features import (
    build_feature_vectors,
    index_categories,
    sparse_vector_columns,
)
from broadsheet.ml.flights import (
    DELAY_FEATURES,
    build_delay_examples,
    get_complete_examples,
)
from broadsheet.operators import flights
from broadsheet.operators.ranking import train_test_split
from broadsheet.operators.sketches import approx_quantiles_by_key
from broadsheet.sources.tables import load_table, stream_table
from broadsheet.streaming.scoring import FlightScoring
from broadsheet.workspace import materialize, scratch_path

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FIRST_SCORED_YEAR = 2008

# SQL template for strict integer parsing; %(text)s is the string expression to parse.
INTEGER_SQL = "if(regexp_full_match(%(text)s, '[+-]?[0-9]{1,9}'), try_cast(%(text)s AS INT), NULL)"
FLIGHT_DELAYS_SQL = f"SELECT *, if(cancelled = 0, {INTEGER_SQL % {'text': 'arr_delay'}}, NULL) AS delay FROM flights"


def _load_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "flights")


def route_delay_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cancellation count, late arrival rate and mean delay per route."""
    return flights.route_delay_rates(_load_flights(spark, tables_dir))


ROUTE_DELAY_RATES_SQL = f"""
SELECT origin, dest, count(*) AS flight_count, count(*) FILTER (cancelled = 1) AS cancelled_count,
       count(delay) AS labelled_count, avg((delay > 0)::INT) AS late_share, avg(delay) AS mean_delay
FROM ({FLIGHT_DELAYS_SQL}) WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
"""


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 arrival delays per carrier."""
    labeled_flights = flights.get_labeled_flights(_load_flights(spark, tables_dir))
    quantiles = approx_quantiles_by_key(
        labeled_flights, "unique_carrier", "delay", DELAY_QUANTILES
    )
    return quantiles.withColumnRenamed("rows", "flight_count")


def flight_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index carriers, origins and destinations by descending frequency, starting at 0."""
    category_index = index_categories(
        build_delay_examples(_load_flights(spark, tables_dir)),
        DELAY_FEATURES.categorical,
    )
    return category_index.withColumnRenamed("rows", "flight_count")


CATEGORY_INDEX_SQL = f"""
SELECT feature, category_value, count(*) AS flight_count,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category_value) - 1)::INT AS category_index
FROM (SELECT unnest(['unique_carrier', 'origin', 'dest']) AS feature,
             unnest([unique_carrier, origin, dest]) AS category_value
      FROM ({FLIGHT_DELAYS_SQL}) WHERE delay IS NOT NULL)
WHERE category_value IS NOT NULL GROUP BY feature, category_value
"""


def flight_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a sparse vector of eight numeric and three one-hot encoded features for each valid flight."""
    vectors = build_feature_vectors(
        build_delay_examples(_load_flights(spark, tables_dir)), DELAY_FEATURES
    )
    return vectors.select("flight_id", *sparse_vector_columns("features"))


FEATURE_VECTORS_SQL = f"""
WITH slots AS (
    SELECT feature, category_value, [(slot = category_index)::INT FOR slot IN range(size - 1)] AS hot
    FROM (SELECT *, count(*) OVER (PARTITION BY feature) AS size FROM ({CATEGORY_INDEX_SQL}))),
vectors AS (
    SELECT flight_id, [flight_year, flight_month, day_of_month, day_of_week, crs_dep_time, crs_arr_time] || c.hot
                      || [{INTEGER_SQL % {"text": "crs_elapsed_time"}}] || o.hot || d.hot || [distance] AS vector
    FROM ({FLIGHT_DELAYS_SQL})
    JOIN slots c ON c.feature = 'unique_carrier' AND c.category_value = unique_carrier
    JOIN slots o ON o.feature = 'origin' AND o.category_value = origin
    JOIN slots d ON d.feature = 'dest' AND d.category_value = dest
    WHERE delay IS NOT NULL)
SELECT flight_id, len(vector)::INT AS vector_size,
       [slot::INT FOR slot IN range(len(vector)) IF vector[slot + 1] <> 0] AS positions,
       [amount::DOUBLE FOR amount IN vector IF amount <> 0] AS amounts
FROM vectors WHERE list_count(vector) = len(vector)
"""


def flight_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a reproducible random 90/10 train/test split of all flights."""
    return train_test_split(
        _load_flights(spark, tables_dir).select("flight_id"), "flight_id"
    )


def flight_delay_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict late arrivals with 50 gradient-boosted trees and report accuracy on the test set."""
    split = materialize(
        train_test_split(
            get_complete_examples(_load_flights(spark, tables_dir)), "flight_id"
        )
    )
    predictions, accuracy = classify(
        split, DELAY_FEATURES, "flight_id", fit_boosted_trees
    )
    return predictions.select(
        "flight_id",
        "label",
        "is_test",
        "prediction",
        F.lit(accuracy).cast("double").alias("accuracy"),
    )


def stream_flight_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the delay model on flights before 2008, save it, and score flights from 2008 onward as a stream."""
    in_scoring_period = F.col("flight_year") >= FIRST_SCORED_YEAR
    model_path = scratch_path(spark, "delay-model")
    save_delay_model(
        _load_flights(spark, tables_dir).filter(~in_scoring_period), model_path
    )
    scoring_stream = stream_table(spark, tables_dir, "flights").filter(
        in_scoring_period
    )
    return FlightScoring(spark, scratch_path(spark, "scores"), model_path).run(
        scoring_stream
    )
