"""Aggregations by key over CSV files. ``multiline`` allows line breaks inside quoted fields."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.keyed import total_by_key
from broadsheet.operators.weather import DAILY_HIGH, DAILY_LOW, station_extreme
from broadsheet.schemas import PURCHASE_RECORD_SCHEMA, TABLE_SCHEMAS
from broadsheet.sources.tables import run_sql_with_views
from broadsheet.sources.text_files import read_csv_inferred, read_delimited

AVERAGE_FRIENDS_SQL = """
    SELECT CAST(age AS BIGINT) AS age, AVG(CAST(friends AS DOUBLE)) AS average_friends
    FROM people GROUP BY 1 ORDER BY 1
"""


def station_temperatures(
    spark: SparkSession, readings: str, lowest: bool = False, multiline: bool = False
) -> DataFrame:
    """Find each station's maximum or minimum temperature in a headerless CSV of station, date, type and value."""
    readings_df = read_delimited(
        spark, readings, TABLE_SCHEMAS["weather_readings"], multiline=multiline
    )
    return (
        station_extreme(readings_df, DAILY_LOW, "min")
        if lowest
        else station_extreme(readings_df, DAILY_HIGH, "max")
    )


def customer_totals(spark: SparkSession, purchases: str) -> DataFrame:
    """Sum spending per customer from a headerless CSV of customer, order and price, sorted by descending total."""
    return total_by_key(
        read_delimited(spark, purchases, PURCHASE_RECORD_SCHEMA),
        "customer_id",
        "price",
        "total_spent",
    )


def query_people(
    spark: SparkSession,
    people: str,
    query: str = AVERAGE_FRIENDS_SQL,
    multiline: bool = False,
) -> DataFrame:
    """Run SQL on CSV files with a header, registered as the ``people`` view; defaults to mean friend count by age."""
    return run_sql_with_views(
        spark, query, people=read_csv_inferred(spark, people, multiline=multiline)
    )
