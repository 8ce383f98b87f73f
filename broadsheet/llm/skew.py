"""Lookup join for skewed data, where a single join key may account for a large share of the rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 50_000
MIN_HOT_KEY_ROWS = 200


def skew_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup ``table`` that has one row per key, with the key's frequency in ``count``.

    Lookup rows for up to ``MAX_HOT_KEYS`` of the most frequent keys are broadcast to avoid a shuffle. Only the
    remaining rows are shuffled, and none of their keys can account for more than ``1 / MAX_HOT_KEYS`` of all rows.
    """
    hot_keys = (
        table.filter(F.col("count") >= MIN_HOT_KEY_ROWS)
        .orderBy(F.desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_lookup = F.broadcast(hot_keys.drop("count"))
    non_hot_joined = df.join(hot_lookup, list(join_keys), "left_anti").join(
        table.drop("count"), list(join_keys), how
    )
    if how == "left_anti":
        return non_hot_joined
    return non_hot_joined.unionByName(
        df.join(hot_lookup, list(join_keys), "inner" if how == "left" else how)
    )
