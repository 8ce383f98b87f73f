"""Jobs on a co-appearance network stored as an adjacency list file and a names file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import adjacency
from broadsheet.sources.text_files import read_lines, with_file_order_ids
from broadsheet.workspace import materialize


def _read_names(spark: SparkSession, path: str) -> DataFrame:
    return adjacency.parse_names(
        with_file_order_ids(read_lines(spark, path), "line_id")
    )


def find_most_connected(spark: SparkSession, network: str, names: str) -> DataFrame:
    """Find the hero with the most co-appearances."""
    return adjacency.most_connected(
        adjacency.compute_degrees(read_lines(spark, network)), _read_names(spark, names)
    )


def find_least_connected(spark: SparkSession, network: str, names: str) -> DataFrame:
    """List the heroes with exactly one co-appearance (``one``) and those with the lowest nonzero count (``fewest``).

    Each listing has one row per matching line in the names file, with the line number in ``name_line_id``.
    """
    degrees = materialize(adjacency.compute_degrees(read_lines(spark, network)))
    heroes = _read_names(spark, names)
    degree_one_heroes = adjacency.vertices_with_degree(degrees, heroes, 1).select(
        F.lit("one").alias("listing"), "*"
    )
    return degree_one_heroes.union(
        adjacency.least_connected(degrees, heroes).select(F.lit("fewest"), "*")
    )
