"""Strict JSON parsing and compact JSON serialization.

Spark's parsers ignore trailing content after the first value, so the text is parsed twice: once wrapped
in an object and once wrapped in an array. Only a single complete JSON value passes both checks.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def _parse_wrapped_json(text: Column, schema: str) -> Column:
    return F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")), schema, _STRICT_JSON_OPTIONS
    )


def _is_single_json_value(text: Column) -> Column:
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Returns false for null."""
    return (
        _is_single_json_value(text)
        & _parse_wrapped_json(text, "rejected string")["rejected"].isNull()
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one JSON object that matches ``schema``."""
    parsed_records = F.array(
        _parse_wrapped_json(text, f"value struct<{schema}>, rejected string")
    )
    valid_record = F.get(
        F.filter(parsed_records, lambda record: record["rejected"].isNull()), 0
    )
    return F.when(_is_single_json_value(text), valid_record["value"])


def compact_json(fields: Sequence[Column | str]) -> Column:
    """Serialize ``fields`` as a single-line JSON object, keeping nulls and leaving non-ASCII characters unescaped."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
