"""Read and write plain and delimited text files. A leading byte order mark is ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.sequence import fill_missing_ids, tag_row_positions
from broadsheet.sources.formats import delimited_format

_COUNT_LINE_PATTERN = r"(?s)\A\((.*),([0-9]+)\)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory into a ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Read headerless files by column position. Missing and malformed fields are null; extra fields are ignored."""
    return delimited_format(sep, multiline).read(spark, path, schema)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] = (),
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, inferring the schema in an extra pass. ``column_names`` renames the columns by position."""
    df = delimited_format(multiline=multiline).read(
        spark, path, header=header, inferSchema=True
    )
    return df.toDF(*column_names) if column_names else df


def with_file_order_ids(scan: DataFrame, id_column: str) -> DataFrame:
    """Apply :func:`fill_missing_ids` to a file scan, ordering rows by file path and then by position in the file."""
    split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return fill_missing_ids(tag_row_positions(scan, split).drop("_metadata"), id_column)


def write_text_parts(df: DataFrame, path: str, column: str) -> None:
    """Write one string column to part files in a new directory, one UTF-8 line per row."""
    df.select(column).write.text(path)


def write_count_lines(counts: DataFrame, path: str) -> None:
    """Write a DataFrame of keys and counts as lines of the form ``(key,count)``."""
    key_column, count_column = counts.columns
    lines = counts.select(
        F.concat(F.lit("("), key_column, F.lit(","), count_column, F.lit(")")).alias(
            "line"
        )
    )
    write_text_parts(lines, path, "line")


def read_count_lines(
    spark: SparkSession, path: str, key_column: str, count_column: str
) -> DataFrame:
    """Read the output of :func:`write_count_lines`. Keys may contain commas, quotes and brackets."""
    return read_lines(spark, path).select(
        F.regexp_extract("line", _COUNT_LINE_PATTERN, 1).alias(key_column),
        F.regexp_extract("line", _COUNT_LINE_PATTERN, 2)
        .cast("bigint")
        .alias(count_column),
    )
