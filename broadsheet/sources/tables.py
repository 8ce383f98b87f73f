"""Read Parquet tables by name, create in-memory DataFrames, and run SQL over temporary views."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from broadsheet.filesystem import Location
from broadsheet.schemas import TABLE_SCHEMAS

_MIN_TASK_BYTES = 128 * 1024
_MAX_REPARTITION_BYTES = 64 * 1024 * 1024
# Spark ignores files this much older than the newest one it has seen; the default is seven days.
_MAX_FILE_AGE = "100000d"


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``tables_dir``, which may be a Parquet file or directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet files with the declared schema of the table ``name``.

    Set ``spread`` to repartition before expensive per-row work; see :func:`repartition_small_table`.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_small_table(df, path) if spread else df


def load_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` using :func:`read_table`."""
    return read_table(spark, table_path(tables_dir, name), name, spread)


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for new files of any age, oldest first. A ``files_per_batch`` of 0 means no limit."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch > 0
        else reader
    )


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    files_per_batch: int = 0,
    spread: bool = False,
) -> DataFrame:
    """Read a table as a stream, including files added later.

    Reading all available files in one batch makes their order irrelevant. Limit ``files_per_batch`` for a large
    backlog, unless the job requires ordered rows and the files were written out of order.
    """
    reader = file_stream_reader(spark, files_per_batch).schema(TABLE_SCHEMAS[name])
    # The file source accepts a single file only through a glob, hence the braces.
    stream = reader.parquet(table_path(tables_dir, f"{{{name}}}"))
    return (
        repartition_small_table(stream, table_path(tables_dir, name))
        if spread
        else stream
    )


def repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table of at most 64 MB if it has too few files to use the available cores."""
    spark = df.sparkSession
    num_files, size_bytes = Location(spark, path).usage()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_files < num_partitions and size_bytes <= _MAX_REPARTITION_BYTES
        else df
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def table_from_columns(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from small in-memory sequences, one per column."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def run_sql_with_views(
    spark: SparkSession, query: str, **tables: DataFrame
) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword, then run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
