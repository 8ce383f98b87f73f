"""Watermark helpers for ``timestamp_ntz`` columns, since Spark only supports watermarks on ``timestamp``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import ntz_to_utc_instant, instant_to_utc_ntz


def with_utc_watermark(
    stream: DataFrame, time_column: str, delay: str = "0 seconds"
) -> DataFrame:
    """Convert ``time_column`` to a UTC instant and set a watermark on it with the given ``delay``."""
    return stream.withColumn(
        time_column, ntz_to_utc_instant(F.col(time_column))
    ).withWatermark(time_column, delay)


def with_ntz_window_bounds(windowed_df: DataFrame) -> DataFrame:
    """Convert the bounds of windows over a :func:`with_utc_watermark` column back to ``timestamp_ntz``."""
    return windowed_df.withColumns(
        {
            bound: instant_to_utc_ntz(F.col(bound))
            for bound in ("window_start", "window_end")
        }
    )
