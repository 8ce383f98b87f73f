"""Training data preparation for MLlib's iterative estimators."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.ml.features import FeatureEncoder
from broadsheet.session import estimate_partition_count
from broadsheet.workspace import checkpoint_dataframe

# A multiple of common core counts, so few cores sit idle at the end of a pass.
_PARTITION_STEP = 24
_TARGET_PARTITION_ROWS = 500_000


def choose_partition_count(df: DataFrame) -> int:
    """Choose a low partition count, because estimators launch one task per partition in each of hundreds of passes.

    The count only grows beyond ``_PARTITION_STEP`` once partitions would exceed their target row count.
    """
    row_count = df.count()
    if not row_count:
        raise ValueError("there are no usable rows to train on")
    num_steps = ceil(row_count / (_PARTITION_STEP * _TARGET_PARTITION_ROWS))
    return min(
        estimate_partition_count(df.sparkSession, row_count),
        num_steps * _PARTITION_STEP,
    )


def build_training_set(
    df: DataFrame, encoder: FeatureEncoder, row_id: str, label: str
) -> DataFrame:
    """Return checkpointed ``features`` and ``label`` columns, partitioned and sorted by ``row_id``.

    Tree estimators sample within partitions, so this makes them independent of the input file splits.
    """
    encoded = encoder.transform(df).select(
        row_id, "features", F.col(label).alias("label")
    )
    repartitioned = encoded.repartition(
        choose_partition_count(df), row_id
    ).sortWithinPartitions(row_id)
    return checkpoint_dataframe(repartitioned.drop(row_id))
