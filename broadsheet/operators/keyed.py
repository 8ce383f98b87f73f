"""Aggregations and upserts by key. Map-side aggregation avoids sending all rows for a hot key to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.numbers import whole_cents


def value_histogram(
    df: DataFrame, value_col: str, output_col: str = "rows"
) -> DataFrame:
    """Count rows per non-null value, in ascending order of value."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias(output_col))
        .orderBy(value_col)
    )


def total_by_key(
    df: DataFrame, key_col: str, amount_col: str, output_col: str = "total"
) -> DataFrame:
    """Return exact monetary totals per key, largest first. Each amount is converted to whole cents before summing."""
    totals = df.groupBy(key_col).agg(
        F.sum(whole_cents(F.col(amount_col))).alias(output_col)
    )
    return totals.orderBy(F.desc_nulls_last(output_col), F.asc_nulls_last(key_col))


def latest_per_key(df: DataFrame, key_cols: list[str], order_by: Column) -> DataFrame:
    """Return the latest row for each key, determined by the greatest ``order_by`` value."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), order_by).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*").select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, key_cols: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows that match on ``key_cols`` and inserting the rest."""
    unchanged = target.join(updates.select(*key_cols), key_cols, "left_anti").select(
        *target.columns
    )
    return unchanged.unionByName(updates, allowMissingColumns=True)
