"""Row numbering and running aggregates that avoid sorting an entire table or key in a single task."""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from broadsheet.session import get_shuffle_partitions
from broadsheet.workspace import materialize, prepare_for_join

# Keys with more rows than this setting are split into slices that are processed by separate tasks.
SLICE_ROWS_SETTING = "spark.broadsheet.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

ROW_POSITION_COLUMNS = ("_block", "_serial")

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


def _preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_cols``, which must uniquely identify each row."""
    return with_row_index(
        df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols), output_col
    )


def with_row_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based index in the current row order without a shuffle. Rows are materialized first to keep it stable."""
    return number_tagged_rows(
        materialize(tag_row_positions(df, F.spark_partition_id())), output_col
    )


def tag_row_positions(df: DataFrame, block_id: Column) -> DataFrame:
    """Tag each row with its contiguous block, such as a partition or file split, and its position in that block."""
    return df.withColumns(
        dict(zip(ROW_POSITION_COLUMNS, (block_id, F.monotonically_increasing_id())))
    )


def number_tagged_rows(tagged: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number, in block order, to the materialized output of :func:`tag_row_positions`.

    Only one row per block goes through a global window, to compute each block's starting offset.
    """
    block_stats = tagged.groupBy("_block").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    rows_before = F.coalesce(
        F.sum("size").over(_preceding_rows_window([], "_block")), F.lit(0)
    )
    offsets = block_stats.select(
        "_block", (rows_before + 1 - F.col("first")).alias("_shift")
    )
    with_offsets = tagged.join(prepare_for_join(offsets, tagged), "_block")
    return with_offsets.withColumn(output_col, F.col("_serial") + F.col("_shift")).drop(
        *ROW_POSITION_COLUMNS, "_shift"
    )


def fill_missing_ids(tagged: DataFrame, id_col: str) -> DataFrame:
    """Materialize the output of :func:`tag_row_positions` and fill in missing IDs in ``id_col``.

    Existing IDs are preserved. A row without one gets its 1-based position plus the maximum existing ID, if any.
    """
    materialized = materialize(
        tagged
        if id_col in tagged.columns
        else tagged.withColumn(id_col, F.lit(None).cast("bigint"))
    )
    null_count, max_id = materialized.agg(
        F.count_if(F.col(id_col).isNull()), F.max(id_col)
    ).first()
    if not null_count:
        return materialized.drop(*ROW_POSITION_COLUMNS)
    numbered = number_tagged_rows(materialized, "_position")
    return numbered.withColumn(
        id_col, F.coalesce(id_col, F.col("_position") + (max_id or 0))
    ).drop("_position")


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
    order_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``agg_func(value)`` over the preceding rows of the same key. The result is null for a key's first row.

    ``agg_func`` must be able to merge its own partial results: ``sum``, ``min`` or ``max``.
    ``order_col`` must be a non-null integer column that is unique within a key. Null keys are grouped together.

    Hot keys are split into slices by ``order_col``. Each slice is prefixed with a synthetic row holding the
    aggregate of the preceding slices, so all slices can be computed in parallel.
    """
    with_value = df.withColumn("_value", value)
    sliced = _slice_hot_keys(with_value, keys, order_col)
    if sliced is None:
        return with_value.withColumn(
            output_col, agg_func("_value").over(_preceding_rows_window(keys, order_col))
        ).drop("_value")
    hot_key_rows = sliced.where(F.col("_slice").isNotNull())
    slice_aggs = hot_key_rows.groupBy(*keys, "_slice").agg(
        agg_func("_value").alias("_value")
    )
    prefix_aggs = slice_aggs.withColumn(
        "_value", agg_func("_value").over(_preceding_rows_window(keys, "_slice"))
    )
    return (
        sliced.unionByName(prefix_aggs, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func("_value").over(
                _preceding_rows_window([*keys, "_slice"], order_col)
            ),
        )
        .where(F.col(order_col).isNotNull())
        .drop("_value", "_slice")
    )


def with_sequence_number(
    df: DataFrame, output_col: str, order_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per key. See :func:`with_running_aggregate` for the requirements on ``order_col``."""
    with_counts = with_running_aggregate(
        df, output_col, F.sum, F.lit(1), order_col, keys
    )
    return with_counts.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def with_lag(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the value of ``value_col`` from the previous row of the same key, even if that value is null."""
    with_previous = with_running_aggregate(
        df, output_col, F.max, F.struct(order_col, value_col), order_col, keys
    )
    return with_previous.withColumn(output_col, F.col(output_col)[value_col])


def out_of_order(
    df: DataFrame,
    time_col: str,
    order_col: str,
    keys: Sequence[str] = (),
    output_col: str = "prev_date",
) -> DataFrame:
    """Return rows timestamped strictly before the key's previous row, adding that row's timestamp as ``output_col``."""
    return with_lag(df, output_col, time_col, order_col, keys).where(
        F.col(time_col) < F.col(output_col)
    )


def filter_late_rows(
    df: DataFrame,
    time_col: str,
    order_col: str,
    keys: Sequence[str] = (),
    output_col: str = "watermark_time",
) -> DataFrame:
    """Return rows timestamped strictly before the watermark, which is added as ``output_col``.

    The watermark is the maximum timestamp among the preceding rows of the same key.
    """
    return with_running_aggregate(
        df, output_col, F.max, F.col(time_col), order_col, keys
    ).where(F.col(time_col) < F.col(output_col))


def values_at_positions(
    df: DataFrame, order_col: str, positions: Sequence[int]
) -> list[int]:
    """Return the sorted values of ``order_col`` at a few 1-based positions, ignoring out-of-range positions.

    For a large table, rows are counted per slice and only the slices containing a requested position are sorted.
    """
    values = df.select(order_col)
    sliced = _slice_hot_keys(values, [], order_col)
    if sliced is None:
        numbered = values.withColumn(
            "position", F.row_number().over(Window.orderBy(order_col))
        )
    else:
        slices = sliced.groupBy("_slice").count()
        slices = slices.withColumn(
            "before",
            F.coalesce(
                F.sum("count").over(_preceding_rows_window([], "_slice")), F.lit(0)
            ),
        )
        has_position = F.exists(
            F.lit(list(positions)),
            lambda pos: (pos - F.col("before")).between(1, F.col("count")),
        )
        position = F.col("before") + F.row_number().over(
            Window.partitionBy("_slice").orderBy(order_col)
        )
        numbered = sliced.join(
            F.broadcast(slices.where(has_position)), "_slice"
        ).withColumn("position", position)
    return sorted(
        row[order_col]
        for row in numbered.where(F.col("position").isin(*positions)).collect()
    )


def _slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame | None:
    """Add a ``_slice`` index that increases with ``order_col`` for hot keys and is null for other keys.

    Return None if there are no hot keys. Hot keys and slice boundaries are estimated from a sample whose size is
    bounded by the number of shuffle partitions. Sampling affects only how work is distributed, never the result.
    """
    spark, row_count = df.sparkSession, df.count()
    rows_per_slice = max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))),
        row_count // (_SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    if row_count <= rows_per_slice:
        return None
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    key_hash = F.xxhash64(F.lit(0), *keys)
    sample = df.select(
        key_hash.alias("key"), F.col(order_col).cast("double").alias("at")
    ).sample(step / rows_per_slice, 0)
    sample_pdf = sample.toArrow().to_pandas()
    hot_key_pdf = sample_pdf[sample_pdf.groupby("key")["at"].transform("size") > step]
    if hot_key_pdf.empty:
        return None
    boundaries = hot_key_pdf["at"].sort_values().iloc[step::step].unique().tolist()
    bucketizer = Bucketizer(
        splits=[-float("inf"), *boundaries, float("inf")],
        inputCol=order_col,
        outputCol="_slice",
    )
    is_hot_key = key_hash.isin(hot_key_pdf["key"].unique().tolist())
    return bucketizer.transform(df).withColumn(
        "_slice", F.when(is_hot_key, F.col("_slice").cast("int"))
    )
