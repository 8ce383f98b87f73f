"""Approximate aggregations using mergeable sketches, whose shuffle size per group is independent of row count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%; estimates are nearly exact at low cardinality.
_HLL_BITS = 14
_MERGE_TASKS = 256


def approx_distinct_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the exact count of non-null values (``rows``) and approximate ``distinct_values`` per non-null key."""
    sketches = _distinct_sketches(df, key_col, value_col)
    return sketches.select(
        key_col, "rows", F.hll_sketch_estimate("sketch").alias("distinct_values")
    )


def approx_distinct_growth(df: DataFrame, period_col: str, value_col: str) -> DataFrame:
    """Compute :func:`approx_distinct_by_key` per calendar period, plus the cumulative estimate ``distinct_so_far``.

    The cumulative estimate merges one sketch per period, so the input is scanned only once.
    """
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(period_col))
    return _distinct_sketches(df, period_col, value_col).select(
        period_col,
        "rows",
        F.hll_sketch_estimate("sketch").alias("distinct_values"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def _distinct_sketches(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    non_null = df.filter(F.col(key_col).isNotNull() & F.col(value_col).isNotNull())
    return non_null.groupBy(key_col).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(value_col, _HLL_BITS).alias("sketch"),
    )


def approx_frequent_values(
    df: DataFrame, value_col: str, inverse_support: int = 1000
) -> DataFrame:
    """Return values with a frequency of at least ``1 / inverse_support``, with ``estimated_count`` and ``total_rows``.

    Counts are never underestimated and are overestimated by less than half the threshold, so no value below half
    the threshold is returned. Sketches are merged in two stages so that no single task receives them all.
    """
    max_tracked = 10 * inverse_support
    merge_task = F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS)).alias("merge_task")
    values = df.filter(F.col(value_col).isNotNull()).select(
        F.col(value_col).alias("item"), merge_task
    )
    partial_sketches = values.groupBy("merge_task").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    candidates = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
        "total_rows",
    )
    frequent = candidates.filter(
        F.col("count") * inverse_support >= F.col("total_rows")
    )
    return frequent.toDF(value_col, "estimated_count", "total_rows")


def approx_quantiles_by_key(
    df: DataFrame,
    key_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the exact ``rows`` and each named quantile per key, with a rank error of about ``rows / accuracy``."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), accuracy
    ).alias("estimates")
    stats = df.groupBy(key_col).agg(F.count(value_col).alias("rows"), estimates)
    return stats.select(
        key_col,
        "rows",
        *(F.get("estimates", i).alias(name) for i, name in enumerate(quantiles)),
    )
