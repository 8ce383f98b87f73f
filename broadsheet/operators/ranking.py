"""Top-k ranking, deterministic sampling and deterministic train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def top_k(df: DataFrame, k: int, order_cols: Sequence[Column | str]) -> DataFrame:
    """Return the first ``k`` rows by ``order_cols``, ranked in ``place``. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order_cols)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_cols)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_cols``, ranked in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def deterministic_uniform(id_col: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the ID and the seed, not on partitioning or row order."""
    hash_bits = F.xxhash64(F.lit(seed).cast("bigint"), F.col(id_col).cast("bigint"))
    return F.shiftrightunsigned(hash_bits, 11) / float(2**53)


def sample_rows(
    df: DataFrame, id_col: str, n: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample exactly ``n`` rows, or all rows if there are fewer, with the sample order in ``place``."""
    return top_k(df, n, [deterministic_uniform(id_col, seed), id_col])


def train_test_split(
    df: DataFrame, id_col: str, test_fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_test``, true for each row with probability ``test_fraction``. Requires no shuffle or sort."""
    return df.withColumn("is_test", deterministic_uniform(id_col, seed) < test_fraction)
