"""Streaming sinks for files and executor stdout. See ``broadsheet.console`` for printing micro-batches."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from broadsheet.sources.formats import FileFormat


def start_query(
    writer: DataStreamWriter, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query with a ``trigger_interval`` such as ``1 second``, or with ``availableNow`` if none is given."""
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def file_writer(
    stream: DataFrame, path: str, file_format: FileFormat
) -> DataStreamWriter:
    """Return a writer for Spark's file sink, which appends each row exactly once."""
    return stream.writeStream.format(file_format.name).options(
        path=path, **file_format.write_options
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of a batch with a no-op write to trigger its side effects."""
    df.write.format("noop").mode("append").save()


def print_on_executors(df: DataFrame, column: str) -> None:
    """Print every value of a column, one per line, to the stdout of the executor that processes it."""

    def print_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sys.stdout.write(
                "".join(f"{value}\n" for value in batch["value"].to_pylist())
            )
        sys.stdout.flush()
        return iter(())

    force_evaluation(
        df.select(F.coalesce(column, F.lit("NULL")).alias("value")).mapInArrow(
            print_values, "value string"
        )
    )
