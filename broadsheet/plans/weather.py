"""Queries on ``weather_readings``."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import weather
from broadsheet.sources.tables import load_table


def station_min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the minimum temperature for each station."""
    return weather.station_extreme(
        load_table(spark, tables_dir, "weather_readings"), weather.DAILY_LOW, "min"
    )


STATION_MINIMA_SQL = """
SELECT station_id, min(tenths) * 0.1::DOUBLE AS min_celsius FROM weather_readings
WHERE station_id IS NOT NULL AND tenths IS NOT NULL AND contains(kind, 'TMIN') GROUP BY station_id
"""


def station_yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the minimum and maximum temperature for each station and year."""
    return weather.station_yearly_extremes(
        load_table(spark, tables_dir, "weather_readings")
    )


STATION_YEARLY_EXTREMES_SQL = """
SELECT station_id, obs_day[1:4]::INT AS obs_year,
       min(tenths) FILTER (contains(kind, 'TMIN')) * 0.1::DOUBLE AS min_celsius,
       max(tenths) FILTER (contains(kind, 'TMAX')) * 0.1::DOUBLE AS max_celsius,
       count(DISTINCT obs_day) AS observed_days
FROM weather_readings
WHERE station_id IS NOT NULL AND tenths IS NOT NULL AND regexp_matches(kind, 'TMIN|TMAX')
  AND regexp_full_match(obs_day, '[0-9]{8}') AND strftime(try_strptime(obs_day, '%Y%m%d'), '%Y%m%d') = obs_day
  AND obs_day >= '0001'
GROUP BY ALL
"""
