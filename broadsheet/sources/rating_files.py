"""Read and write ratings and their train/test splits as headerless TSV of user, movie, rating and timestamp."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.filesystem import drafted
from broadsheet.schemas import RATING_RECORD_SCHEMA
from broadsheet.session import estimate_partition_count
from broadsheet.sources.formats import TSV

_SPLIT_SORT_KEYS = ["user_id", "movie_id", "line_no"]
_SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "line_no"]


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings from a file or directory. Malformed fields are null."""
    return TSV.read(spark, path, RATING_RECORD_SCHEMA)


def write_splits(
    ratings: DataFrame, test_conditions: Mapping[str, Column], output_path: str
) -> None:
    """Write ``split=<name>/role=test`` and ``role=train`` partitions for each test condition to a new directory.

    Lines keep the input layout, with ``line_no`` appended. Each partition's part files, read in name order, are
    sorted by user and movie. The ratings are shuffled and formatted once, and all splits are written in one pass.
    """
    spark = ratings.sparkSession
    partitioned_df = ratings.repartitionByRange(
        estimate_partition_count(spark, ratings.count()), *_SPLIT_SORT_KEYS
    )
    line = F.concat_ws(
        "\t",
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in _SPLIT_COLUMNS),
    )
    assignments = [
        F.struct(
            F.lit(name).alias("split"),
            F.when(is_test, "test").when(~is_test, "train").alias("role"),
        )
        for name, is_test in test_conditions.items()
    ]
    lines = (
        partitioned_df.withColumn("line", line)
        .select("line", *_SPLIT_SORT_KEYS, F.inline(F.array(*assignments)))
        .dropna(subset="role")
    )
    sorted_lines = lines.sortWithinPartitions("split", "role", *_SPLIT_SORT_KEYS).drop(
        *_SPLIT_SORT_KEYS
    )
    with drafted(spark, output_path) as staging_path:
        sorted_lines.write.partitionBy("split", "role").text(staging_path)


def read_splits(spark: SparkSession, path: str, role: str) -> DataFrame:
    """Read the ``test`` or ``train`` sets written by :func:`write_splits`, including the ``split`` column."""
    splits = TSV.read(
        spark,
        path,
        f"{RATING_RECORD_SCHEMA}, line_no bigint, split string, role string",
    )
    return splits.filter(F.col("role") == role).drop("role")
