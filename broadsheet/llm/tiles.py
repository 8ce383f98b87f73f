"""Pairwise comparison within hash buckets, without materializing the pairs or loading a large bucket into one task.

A bucket with more than ``tile_rows`` rows is split into parts, and each pair of parts is an independent tile.
Each pair of rows belongs to exactly one tile of its bucket, so no comparisons are dropped.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.arrays import find_run_bounds
from broadsheet.llm.skew import skew_join
from broadsheet.workspace import materialize

TILE_ROWS = 1024
NO_CLIQUE = -1

TileComparator = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]


def compare_across(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    comparator: TileComparator,
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``comparator`` to each bucket's left and right rows. Both sides need the same columns, including ``id``."""
    df = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    side_filters = {"left": F.col("is_left"), "right": ~F.col("is_left")}
    bucket_sizes = df.groupBy(*keys).agg(
        *(
            F.ceil(F.count_if(is_on_side) / tile_rows).alias(f"{side}_parts")
            for side, is_on_side in side_filters.items()
        ),
        F.count("*").alias("count"),
    )
    df = skew_join(
        df,
        materialize(bucket_sizes.filter("left_parts > 1 OR right_parts > 1")),
        keys,
        "left",
    )
    for side, is_on_side in side_filters.items():
        num_parts = F.greatest(f"{side}_parts", F.lit(1))
        part_ids = F.when(
            is_on_side, F.array(F.pmod(F.xxhash64("id"), num_parts))
        ).otherwise(_index_range(F.lit(0), num_parts))
        df = df.withColumn(f"{side}_part", F.explode(part_ids))
    return _map_tiles(
        df.drop("left_parts", "right_parts"), keys, comparator, schema, mirrored=False
    )


def compare_within(
    df: DataFrame,
    keys: Sequence[str],
    comparator: TileComparator,
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Compare each bucket with itself. For diagonal tiles, ``comparator`` receives the same table as both arguments.

    ``df`` must have ``id`` and ``clique`` columns. Rows in the same clique (other than ``NO_CLIQUE``) do not need
    to be compared, so large buckets skip intra-clique tiles.
    """
    bucket_window = Window.partitionBy(*keys)
    clique_sizes = (
        df.groupBy(*keys, "clique")
        .count()
        .withColumn("parts", F.ceil(F.col("count") / tile_rows))
    )
    layout = clique_sizes.select(
        *keys,
        "clique",
        "count",
        "parts",
        (F.sum("parts").over(bucket_window.orderBy("clique")) - F.col("parts")).alias(
            "first"
        ),
        F.sum("parts").over(bucket_window).alias("end"),
        (F.sum("count").over(bucket_window) > tile_rows).alias("large"),
    )
    with_layout = skew_join(
        df, materialize(layout.filter("large")), [*keys, "clique"], "left"
    )
    with_layout = with_layout.fillna({"parts": 1, "first": 0, "end": 1})
    part_id = F.col("first") + F.pmod(F.xxhash64("id"), "parts")
    other_clique_parts = F.concat(
        _index_range(F.lit(0), F.col("first")),
        _index_range(F.expr("first + parts"), F.col("end")),
    )
    skip_own_clique = F.col("large") & (F.col("clique") != NO_CLIQUE)
    partner_parts = F.when(skip_own_clique, other_clique_parts).otherwise(
        _index_range(F.lit(0), F.col("end"))
    )
    tiled = with_layout.withColumn("partner", F.explode(partner_parts)).select(
        *df.columns,
        (part_id <= F.col("partner")).alias("is_left"),
        F.least(part_id, "partner").alias("left_part"),
        F.greatest(part_id, "partner").alias("right_part"),
    )
    return _map_tiles(tiled, keys, comparator, schema, mirrored=True)


def _index_range(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())


def _map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    comparator: TileComparator,
    schema: str,
    mirrored: bool,
) -> DataFrame:
    """Apply ``comparator`` to each tile. Most tiles are tiny, so they are streamed to Python in sorted batches."""
    tile_keys = [*keys, "left_part", "right_part"]

    def split_by_tile(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in tile_keys]
            for start, end in find_run_bounds(*key_columns):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, left_part, right_part), tile_slices in groupby(
            split_by_tile(batches), itemgetter(0)
        ):
            tile = pa.Table.from_batches(map(itemgetter(1), tile_slices))
            if mirrored and left_part == right_part:
                left = right = tile
            else:
                left = tile.filter(tile["is_left"])
                right = tile.filter(pc.invert(tile["is_left"]))
            if len(tile) > 1 and len(left) and len(right):
                yield from comparator(left, right)

    return (
        df.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(compare_tiles, schema)
    )
