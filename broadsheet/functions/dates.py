"""Parsing and arithmetic for ``timestamp_ntz`` values. Results are independent of the session time zone."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Czech month names from January to December, first in the genitive, then in the nominative.
CZECH_MONTHS = tuple("""
    ledna února března dubna května června července srpna září října listopadu prosince
    leden únor březen duben květen červen červenec srpen září říjen listopad prosinec
    """.split())

# 'D. month YYYY' with an optional 'H:M', up to the end of the text or its first comma.
_CZECH_DATE_PATTERN = r"\A *([0-9]{1,2})\. ([^ ,]+) (?!0000)([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2}))? *(?:,|\z)"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)
_OFFSET_TIMESTAMP_PATTERN = r"\A(.{19})(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_written_date(text: Column, months: Sequence[str] = CZECH_MONTHS) -> Column:
    """Read a date such as ``4. října 2024 6:55, aktualizováno 8:00``; without a time it is midnight.

    ``months`` holds one or more lower-case spellings of the twelve months, one year after the other.
    Any other text, and any impossible date or time, gives null.
    """
    day, month_name, year, hour, minute = (
        F.regexp_extract(text, _CZECH_DATE_PATTERN, i) for i in range(1, 6)
    )
    month_numbers = json.dumps(
        {name: str(index % 12 + 1) for index, name in enumerate(months)}
    )
    month = F.try_element_at(
        F.from_json(F.lit(month_numbers), "map<string,string>"), F.lower(month_name)
    )
    time = F.when(hour == "", "0:0").otherwise(F.concat_ws(":", hour, minute))
    return F.concat(
        year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time
    ).try_cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds, truncated to microseconds."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp_ignoring_offset(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or an offset such as ``+01:00``, which is ignored."""
    return parse_iso_time(F.regexp_extract(text, _OFFSET_TIMESTAMP_PATTERN, 1))


def parse_compact_day(text: Column) -> Column:
    """Strictly parse ``yyyyMMdd`` as a date, returning null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, with fractional seconds only if they are nonzero."""
    return F.translate(timestamp.cast("string"), " ", "T")


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Unlike ``date_format``, this never shifts a timestamp in a DST gap."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this does not convert through the session time zone."""
    return F.concat(
        F.substring_index(timestamp.cast("string"), ":", 1), F.lit(":00:00")
    ).cast("timestamp_ntz")


def format_month_partition(timestamp: Column) -> Column:
    """Format as a ``yyyy-MM`` partition value."""
    return F.left(timestamp.cast("string"), F.lit(7))


def format_ten_minute_partition(timestamp: Column) -> Column:
    """Format as a ``yyyy-MM-ddTHH-m`` partition value, where ``m`` is the tens digit of the minute."""
    return F.translate(F.left(timestamp.cast("string"), F.lit(15)), " :", "T-")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("bigint")


def in_year(timestamp: Column, year: int) -> Column:
    """Build a range predicate for one calendar year that can be pushed down to file scans."""
    start, end = (
        F.lit(f"{value:04d}-01-01").cast("timestamp_ntz") for value in (year, year + 1)
    )
    return (timestamp >= start) & (timestamp < end)


def ntz_to_utc_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, because watermarks accept only instants."""
    epoch_seconds = (timestamp - F.expr(_EPOCH)).cast("decimal(20,6)")
    return F.timestamp_seconds(epoch_seconds)


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` in UTC; the inverse of :func:`ntz_to_utc_instant`."""
    epoch_seconds = F.unix_micros(instant).cast("decimal(19,0)") / 1_000_000
    return F.expr(_EPOCH) + epoch_seconds.cast("interval second")
