"""Print DataFrames and streaming micro-batches without truncation, unless the caller sets a row limit."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CODEC = "zstd"


def print_rows(df: DataFrame, limit: int = 0) -> None:
    """Print a header and then one line per row, in order. A nonzero ``limit`` caps the number of rows.

    The text is fetched compressed, one partition at a time, so the result need not fit in driver memory.
    """
    print("", *df.columns, "", sep="|")
    for size, compressed in compress_text_blocks(
        df.limit(limit) if limit else df
    ).toLocalIterator():
        sys.stdout.write(
            pa.decompress(compressed, size, _CODEC, asbytes=True).decode(
                errors="replace"
            )
        )
    sys.stdout.flush()


def compress_text_blocks(df: DataFrame) -> DataFrame:
    """Format rows as text lines and compress them in blocks on the executors, preserving order.

    Each output row holds a block's uncompressed ``size`` and its compressed bytes in ``packed``.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = b"".join(batch["line"].to_numpy(zero_copy_only=False))
            yield pa.record_batch(
                {
                    "size": [len(text)],
                    "packed": [pa.compress(text, _CODEC, asbytes=True)],
                }
            )

    cells = [
        F.coalesce(df[index].cast("string"), F.lit("NULL"))
        for index in range(len(df.columns))
    ]
    line = F.concat_ws("|", F.lit(""), *cells, F.lit(""))
    for line_break, escaped in {"\n": r"\n", "\r": r"\r"}.items():
        line = F.replace(line, F.lit(line_break), F.lit(escaped))
    lines = df.select(F.concat(line, F.lit("\n")).cast("binary").alias("line"))
    return lines.mapInArrow(compress_batches, "size bigint, packed binary")


def print_batch(batch: DataFrame, batch_id: int, limit: int = 0) -> None:
    """Print a micro-batch under its 1-based batch number. Use on any stream with ``foreachBatch(print_batch)``."""
    print(f"Batch {batch_id + 1}")
    print_rows(batch, limit)
