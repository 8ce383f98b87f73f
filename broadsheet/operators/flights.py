"""Delay labels and delay statistics for scheduled flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.numbers import strict_integer


def with_delay_columns(flights: DataFrame) -> DataFrame:
    """Parse numeric string columns and add ``delay`` and ``label`` (1 if late, otherwise 0).

    Both are null unless ``cancelled`` is 0 and ``arr_delay`` is a valid integer.
    """
    delay = F.when(F.col("cancelled") == 0, strict_integer(F.col("arr_delay")))
    parsed_flights = flights.withColumns(
        {"crs_elapsed_time": strict_integer(F.col("crs_elapsed_time")), "delay": delay}
    )
    return parsed_flights.withColumn("label", (F.col("delay") > 0).cast("int"))


def get_labeled_flights(flights: DataFrame) -> DataFrame:
    """Return flights with a non-null label, as defined in :func:`with_delay_columns`."""
    return with_delay_columns(flights.filter(F.col("cancelled") == 0)).filter(
        F.col("delay").isNotNull()
    )


def route_delay_rates(flights: DataFrame) -> DataFrame:
    """Compute flight and cancellation counts, late arrival rate and mean delay per origin and destination."""
    flights_with_route = with_delay_columns(flights).filter(
        F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    return flights_with_route.groupBy("origin", "dest").agg(
        F.count("*").alias("flight_count"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_count"),
        F.count("label").alias("labelled_count"),
        F.avg("label").alias("late_share"),
        F.avg("delay").alias("mean_delay"),
    )
