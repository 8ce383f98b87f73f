"""Temperature extremes from station readings with columns ``station_id``, ``obs_day``, ``kind`` and ``tenths``."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import parse_compact_day

CELSIUS_PER_TENTH = 0.1

# Values of the ``kind`` column for daily minimum and maximum temperature readings.
DAILY_LOW = "TMIN"
DAILY_HIGH = "TMAX"


def _is_kind(kind: str) -> Column:
    return F.col("kind").contains(kind)


def _extreme_celsius(kind: str, agg_name: Literal["min", "max"]) -> Column:
    agg_func = {"min": F.min, "max": F.max}[agg_name]
    return (
        agg_func(F.when(_is_kind(kind), F.col("tenths"))) * CELSIUS_PER_TENTH
    ).alias(f"{agg_name}_celsius")


def _drop_incomplete_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(
        F.col("station_id").isNotNull() & F.col("tenths").isNotNull()
    )


def station_extreme(
    readings: DataFrame, kind: str = DAILY_HIGH, agg_name: Literal["min", "max"] = "max"
) -> DataFrame:
    """Return each station's min or max temperature in Celsius over readings whose kind contains ``kind``."""
    return (
        _drop_incomplete_readings(readings)
        .filter(_is_kind(kind))
        .groupBy("station_id")
        .agg(_extreme_celsius(kind, agg_name))
    )


def station_yearly_extremes(readings: DataFrame) -> DataFrame:
    """Return the min and max temperature and the number of days with a temperature reading per station and year."""
    temperatures = _drop_incomplete_readings(readings).filter(
        _is_kind(DAILY_LOW) | _is_kind(DAILY_HIGH)
    )
    dated_readings = temperatures.withColumn("day", parse_compact_day(F.col("obs_day")))
    yearly_stats = dated_readings.groupBy(
        "station_id", F.year("day").alias("obs_year")
    ).agg(
        _extreme_celsius(DAILY_LOW, "min"),
        _extreme_celsius(DAILY_HIGH, "max"),
        F.count_distinct("day").alias("observed_days"),
    )
    return yearly_stats.filter(F.col("observed_days") > 0)
