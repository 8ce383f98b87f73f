"""Evaluation splits based on row order. ``order_col`` must be a unique, non-null integer column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.sequence import values_at_positions, with_sequence_number
from broadsheet.workspace import materialize


def kfold_split(df: DataFrame, order_col: str, k: int = 5) -> DataFrame:
    """Assign each row to a contiguous ``fold`` from 1 to ``k``. The first ``N mod k`` folds get one extra row.

    Only the ``order_col`` values at the fold boundaries are looked up; the rows themselves are not shuffled.
    """
    fold_size, remainder = divmod(df.count(), k)
    start_positions = [
        fold * fold_size + min(fold, remainder) + 1 for fold in range(1, k)
    ]
    boundaries = values_at_positions(df, order_col, start_positions)
    return df.withColumn(
        "fold",
        sum(
            ((F.col(order_col) >= boundary).cast("int") for boundary in boundaries),
            F.lit(1),
        ),
    )


def holdout_flag(
    df: DataFrame,
    sequence_col: str,
    order_col: str,
    start: int,
    stop: int,
    limit: int = 0,
) -> Column:
    """Return a flag for rows whose ``sequence_col`` is between ``start`` and ``stop``, inclusive.

    If ``limit`` is positive, only the first ``limit`` matching rows of the whole table by ``order_col`` are flagged.
    """
    is_holdout = F.col(sequence_col).between(start, stop)
    if limit > 0:
        for cutoff in values_at_positions(df.filter(is_holdout), order_col, [limit]):
            is_holdout &= F.col(order_col) <= cutoff
    return is_holdout


def per_key_holdout(
    df: DataFrame,
    key_col: str,
    order_col: str,
    start: int = 1,
    stop: int = 10,
    limit: int = 0,
) -> DataFrame:
    """Flag rows ``start`` to ``stop`` of each key as ``is_test``. A positive ``limit`` caps the total flagged."""
    numbered = materialize(with_sequence_number(df, "_sequence", order_col, [key_col]))
    is_test = holdout_flag(numbered, "_sequence", order_col, start, stop, limit)
    return numbered.withColumn("is_test", is_test).drop("_sequence")
