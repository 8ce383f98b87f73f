"""Pack document pieces into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.columns import restore_columns
from broadsheet.llm.skew import skew_join
from broadsheet.workspace import materialize

DEFAULT_SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 20_000

_NO_FIT = np.iinfo(np.int32).max


def sum_of_squares_pack(
    lengths: Sequence[int], capacity: int, prefer_open_bins: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return the bin and offset of each.

    Each item is placed to minimize the sum of ``n[gap] ** 2``, where ``n[gap]`` counts the open bins with remaining
    capacity ``gap``. Full bins are excluded. Ties go to the tightest fit, so a new bin is the last choice. With
    ``prefer_open_bins``, a new bin is opened only if the item fits in no open bin.
    """
    gap_counts = np.zeros(capacity, np.int32)
    open_bins: list[list[int]] = [[] for _ in range(capacity)]
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_bins = 0
    for item_index, length in enumerate(lengths):
        # Change in the sum of squares for each possible remaining gap; the last entry represents a new bin.
        delta = 2 * gap_counts[: capacity - length + 1] + 1
        delta[0] = 0
        delta[-1] = _NO_FIT - 1 if prefer_open_bins else delta[-1]
        delta[:-1] = np.where(
            gap_counts[length:] > 0, delta[:-1] - 2 * gap_counts[length:] + 1, _NO_FIT
        )
        remaining_gap = int(delta.argmin())
        gap = remaining_gap + length
        if gap == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = open_bins[gap].pop()
            gap_counts[gap] -= 1
        if remaining_gap:
            open_bins[remaining_gap].append(bin_id)
            gap_counts[remaining_gap] += 1
        bins[item_index], offsets[item_index] = bin_id, capacity - gap
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from offset 0.

    Pieces are hash-partitioned on ``key_columns`` into groups of about ``group_pieces``, each a representative sample
    of lengths, and packed longest first. The standard algorithm opens spare bins that may never fill, so each group is
    also packed with ``prefer_open_bins``, keeping the result with fewer sequences. Packing tasks receive no payloads.

    Both output columns are null if ``length`` is null or outside 1 to ``capacity``. Duplicate rows are packed
    separately. Other columns pass through, but existing output columns are overwritten. Ties on length are broken
    by key hash, so results are deterministic. Empty input returns no rows.
    """
    key_hash = F.xxhash64(*key_columns).alias("key")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = materialize(
        pieces.select(F.struct("*").alias("row"), "length", key_hash, row_id),
        compression="zstd",
    )
    items = indexed.drop("row").filter(F.col("length").between(1, capacity))
    num_groups = max(1, ceil(items.count() / group_pieces))

    def pack_group(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("key", "ascending"), ("serial", "ascending")]
        )
        packings = (
            sum_of_squares_pack(table["length"].to_pylist(), capacity, prefer_open_bins)
            for prefer_open_bins in (False, True)
        )
        bins, offsets = min(packings, key=lambda packing: packing[0].max())
        return pa.table(
            {
                "serial": table["serial"],
                "sequence_id": bins * num_groups + group_key[0].as_py(),
                "offset": offsets,
            }
        )

    grouped_items = _assign_groups(items, num_groups, group_pieces)
    placements = grouped_items.groupBy("group").applyInArrow(
        pack_group, "serial long, sequence_id long, offset long"
    )
    output_columns = {name: F.col(name) for name in ("sequence_id", "offset")}
    return indexed.join(placements.hint("shuffle_hash"), "serial", "left").select(
        restore_columns(pieces.columns, output_columns)
    )


def _assign_groups(items: DataFrame, num_groups: int, group_pieces: int) -> DataFrame:
    """Assign items to groups by key hash, distributing rows with hot keys by row id to avoid skew."""
    hot_keys = materialize(
        items.groupBy("key")
        .count()
        .filter(F.col("count") > max(1, group_pieces // 100))
    )
    partition_hash = F.when(F.col("hot"), F.xxhash64("serial")).otherwise(F.col("key"))
    flagged = skew_join(items, hot_keys.withColumn("hot", F.lit(True)), ["key"], "left")
    return flagged.select(
        *items.columns, F.pmod(partition_hash, F.lit(num_groups)).alias("group")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``length``, token ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    return assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
