"""DataFrame union helpers."""

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*tables: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, tables)
