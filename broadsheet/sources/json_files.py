"""Read and write JSON files in three layouts: one array per file, JSON Lines, and concatenated objects.

The readers fail on malformed input rather than drop records; use ``json_audit`` to find corrupt files.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.dates import format_iso_timestamp, format_timestamp_seconds
from broadsheet.functions.json_text import JSON_WHITESPACE, compact_json
from broadsheet.operators.sequence import ROW_POSITION_COLUMNS, fill_missing_ids
from broadsheet.sources.formats import JSON_LINES, FileFormat
from broadsheet.sources.json_segments import FILE_START, read_json_segments
from broadsheet.sources.text_files import with_file_order_ids

RECORDS_PER_FILE = 3600


def read_json_records(
    spark: SparkSession, path: str, schema: str, id_column: str | None = None
) -> DataFrame:
    """Recursively read JSON files of any layout, indentation and size from ``path``, one row per object.

    Each file must contain a single array of objects, or objects separated only by whitespace. Anything else, such
    as a truncated file, raises an error. If ``id_column`` is set, the records are parsed once and materialized,
    and missing IDs are assigned by row position; see :func:`fill_missing_ids`.
    """
    segments = read_json_segments(spark, path, recursive=True)
    malformed_error = F.raise_error(
        F.concat(F.lit("not a whole JSON array or sequence of objects: "), "file")
    )
    text = F.when(
        _has_valid_delimiters(),
        F.when(F.col("closed"), F.ltrim("text", F.lit(f"[,{JSON_WHITESPACE}"))),
    ).otherwise(malformed_error)
    record = F.from_json(
        text, schema, {"mode": "FAILFAST", "allowSingleQuotes": "false"}
    )
    position_columns = (
        column.alias(name)
        for column, name in zip(
            [F.struct("file", "split"), F.col("serial")], ROW_POSITION_COLUMNS
        )
    )
    records = segments.select(
        F.inline(F.array_compact(F.array(record))), *position_columns
    )
    return (
        fill_missing_ids(records, id_column)
        if id_column
        else records.drop(*ROW_POSITION_COLUMNS)
    )


def _has_valid_delimiters() -> Column:
    """Return whether a segment's delimiters are valid for its position in the file."""
    prefix = F.translate(F.substring_index("text", "{", 1), JSON_WHITESPACE, "")
    is_first = F.col("brackets") == FILE_START
    in_array = F.col("brackets") == 1
    valid_before_object = F.when(is_first, prefix.isin("", "[")).otherwise(
        prefix == F.when(in_array, ",").otherwise("")
    )
    valid_at_eof = F.when(is_first, prefix.isin("", "[]")).otherwise(
        prefix == F.when(in_array, "]").otherwise("")
    )
    return F.when(F.col("closed"), valid_before_object).otherwise(
        valid_at_eof & ~F.col("text").contains("{")
    )


def read_collection(
    spark: SparkSession,
    path: str,
    schema: str,
    id_column: str,
    file_format: FileFormat = JSON_LINES,
) -> DataFrame:
    """Read a document collection export and fill in missing IDs. Fields not in ``schema`` are ignored."""
    if file_format == JSON_LINES:
        return read_json_records(spark, path, schema, id_column)
    return with_file_order_ids(file_format.read(spark, path, schema), id_column)


def write_json_batches(
    df: DataFrame, path: str, batch_size: int = RECORDS_PER_FILE
) -> None:
    """Write UTF-8 JSON Lines to a new directory, with at most ``batch_size`` records per file."""
    JSON_LINES.write(with_iso_timestamps(df), path, maxRecordsPerFile=batch_size)


def write_json_arrays(df: DataFrame, path: str) -> None:
    """Write the rows to a new directory, with one JSON array per file."""
    write_array_files(
        with_iso_timestamps(df).select(compact_json(df.columns).alias("value")), path
    )


def write_array_files(elements: DataFrame, path: str) -> None:
    """Write the JSON strings in the ``value`` column as arrays, one per Arrow batch to bound their size."""

    def wrap_in_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bodies = (",\n".join(batch["value"].to_pylist()) for batch in batches)
        # An empty partition may still produce a file, which must contain an empty array.
        for body in chain([next(bodies, "")], bodies):
            yield pa.record_batch({"value": [f"[{body}]"]})

    elements.mapInArrow(wrap_in_arrays, "value string").write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def to_json_messages(
    df: DataFrame, fields: list[str], output_column: str = "payload"
) -> DataFrame:
    """Replace ``fields`` with one compact JSON message per row, truncating timestamps to seconds."""
    dtypes = dict(df.dtypes)
    values = [
        (
            format_iso_timestamp(format_timestamp_seconds(F.col(field))).alias(field)
            if dtypes[field] == "timestamp_ntz"
            else field
        )
        for field in fields
    ]
    return df.withColumn(output_column, compact_json(values)).drop(*fields)


def with_iso_timestamps(df: DataFrame) -> DataFrame:
    """Format ``timestamp_ntz`` columns as ISO strings; Spark's JSON writer would truncate them to milliseconds."""
    return df.withColumns(
        {
            name: format_iso_timestamp(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )
