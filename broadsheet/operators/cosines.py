"""Exact cosine similarity between movies in a sparse rating matrix, without shuffling rating pairs.

Movies are hash-partitioned into blocks, and each pair of blocks forms a tile. A tile receives the ratings of users who
rated movies in both blocks, so one task can fully score a movie pair and emit only each movie's top candidates.
"""

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.session import estimate_partition_count

_RATINGS_PER_SHARD = 500_000
_TILES_PER_CORE = 3
_PRODUCTS_PER_STEP = 100_000
# In units of 1e-9. Similarities that differ by more than this cannot tie when rounded to nine decimals.
_TIE_MARGIN = 2


def compute_top_cosine_candidates(
    ratings: DataFrame, norms: DataFrame, k: int, min_raters: int, block_size: int
) -> DataFrame:
    """Return a superset of each movie's top ``k`` matches as ``movie_id, similar_movie_id, common_raters, similarity``.

    ``ratings`` has one row per user and movie, and ``norms`` holds the ``norm`` of each movie to compare.
    On average, a block of movies holds at most ``block_size`` ratings.
    """
    spark = ratings.sparkSession
    num_ratings = ratings.count()
    parallelism = min(
        estimate_partition_count(spark, num_ratings),
        spark.sparkContext.defaultParallelism,
    )
    num_blocks = max(
        ceil(num_ratings / block_size), isqrt(2 * _TILES_PER_CORE * parallelism)
    )
    num_shards = max(ceil(num_ratings / _RATINGS_PER_SHARD), parallelism)
    num_tiles = num_blocks * (num_blocks + 1) // 2
    block_id = F.pmod(F.xxhash64("movie_id"), F.lit(num_blocks)).alias("block")
    shard_id = F.pmod(F.xxhash64("user_id"), F.lit(num_shards)).alias("shard")

    valid_ratings = ratings.dropna(subset=["user_id", "movie_id"]).fillna(0, "rating")
    sharded = valid_ratings.select(
        shard_id, block_id, "user_id", "movie_id", "rating"
    ).repartition(num_shards, "shard")
    batches = sharded.groupBy("shard").applyInArrow(
        _partition_into_tiles, "low bigint, high bigint, packed binary"
    )
    movies = norms.select(
        "*",
        block_id,
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("other"),
    ).selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "movie_id",
        "norm",
    )

    def score_tile(
        tile_key: tuple[pa.Scalar, ...], tile_batches: pa.Table, tile_movies: pa.Table
    ) -> pa.Table:
        return _compare_blocks(*tile_key, tile_batches, tile_movies, k, min_raters)

    id_type = dict(ratings.dtypes)["movie_id"]
    schema = f"movie_id {id_type}, similar_movie_id {id_type}, common_raters bigint, similarity double"
    batches, movies = (
        df.repartition(num_tiles, "low", "high").groupBy("low", "high")
        for df in (batches, movies)
    )
    return batches.cogroup(movies).applyInArrow(score_tile, schema)


def _partition_into_tiles(shard: pa.Table) -> pa.Table:
    """Split a user shard into one compressed batch per tile, keeping ratings the same user can pair in that tile."""
    shard = shard.sort_by([("block", "ascending"), ("movie_id", "ascending")])
    users = shard["user_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    ratings = shard.select(["movie_id", "rating"]).append_column(
        "user", pa.array(users)
    )
    block_ids, block_starts = np.unique(shard["block"].to_numpy(), return_index=True)
    rows_by_block = dict(
        zip(block_ids.tolist(), np.split(np.arange(len(users)), block_starts[1:]))
    )
    num_users = users.max() + 1

    def find_co_rated_rows(block_id: int, other_id: int) -> np.ndarray:
        ratings_per_user = np.bincount(
            users[rows_by_block[other_id]], minlength=num_users
        )
        return rows_by_block[block_id][
            ratings_per_user[users[rows_by_block[block_id]]] > int(block_id == other_id)
        ]

    batches = []
    for low, high in combinations_with_replacement(rows_by_block, 2):
        row_idx = np.concatenate(
            [
                find_co_rated_rows(block_id, other_id)
                for block_id, other_id in {low: high, high: low}.items()
            ]
        )
        if len(row_idx):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, ratings.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(ratings.take(row_idx))
            batches.append(
                {"low": low, "high": high, "packed": sink.getvalue().to_pybytes()}
            )
    return pa.Table.from_pylist(
        batches,
        pa.schema({"low": pa.int64(), "high": pa.int64(), "packed": pa.binary()}),
    )


class _RatingBlock(NamedTuple):
    """A block's movies and ratings, both sorted by movie ID. ``movies`` holds indices into ``ids``."""

    ids: pa.ChunkedArray
    norms: np.ndarray
    movies: np.ndarray
    users: np.ndarray
    ratings: np.ndarray


def _compare_blocks(
    low: pa.Scalar,
    high: pa.Scalar,
    batches: pa.Table,
    movies: pa.Table,
    k: int,
    min_raters: int,
) -> pa.Table:
    """Return each movie's top ``k`` candidates by cosine similarity from the tile's other block."""
    empty_ids = movies["movie_id"][:0]
    results = [
        _build_cosine_table(empty_ids, empty_ids, np.empty(0, np.int64), np.empty(0))
    ]
    if not len(batches) or not len(movies):
        return results[0]
    tables, num_users = [], 0
    for serialized in batches["packed"]:
        table = pa.ipc.open_stream(serialized.as_buffer()).read_all()
        users = table["user"].combine_chunks().dictionary_encode()
        tables.append(
            table.drop_columns("user").append_column(
                "user", pa.array(users.indices.to_numpy() + num_users)
            )
        )
        num_users += len(users.dictionary)
    ratings, blocks = pa.concat_tables(tables), []
    for block_id in dict.fromkeys([low, high]):
        block = movies.filter(pc.field("block") == block_id).sort_by("movie_id")
        positions = pc.index_in(ratings["movie_id"], block["movie_id"])
        block_ratings = (
            ratings.select(["user", "rating"])
            .add_column(0, "movie", positions)
            .drop_null()
            .sort_by("movie")
        )
        blocks.append(
            _RatingBlock(
                block["movie_id"],
                *(
                    column.to_numpy()
                    for column in [block["norm"], *block_ratings.columns]
                ),
            )
        )
    for block, other in zip(blocks, reversed(blocks)):
        for movie_idx, other_idx, rater_counts, dot_products in _iter_dot_products(
            block, other, num_users, min_raters
        ):
            cosines = dot_products / (block.norms[movie_idx] * other.norms[other_idx])
            non_self_idx = np.flatnonzero(
                (movie_idx != other_idx) | (block is not other)
            )
            top_idx = non_self_idx[
                _select_top_k_candidates(
                    movie_idx[non_self_idx], cosines[non_self_idx], k
                )
            ]
            results.append(
                _build_cosine_table(
                    block.ids.take(movie_idx[top_idx]),
                    other.ids.take(other_idx[top_idx]),
                    rater_counts[top_idx],
                    cosines[top_idx],
                )
            )
    return pa.concat_tables(results)


def _build_cosine_table(*columns: pa.ChunkedArray | np.ndarray) -> pa.Table:
    return pa.table(
        list(columns),
        names=["movie_id", "similar_movie_id", "common_raters", "similarity"],
    )


def _iter_dot_products(
    block: _RatingBlock, other: _RatingBlock, num_users: int, min_raters: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sorted movie index pairs with common rater counts and dot products, in chunks of movies from ``block``.

    Each movie generates at most one product per rating in ``other``, which bounds memory use per chunk.
    """
    user_order = np.argsort(other.users, kind="stable")
    other_movies = other.movies[user_order]
    other_ratings = other.ratings[user_order]
    ratings_per_user = np.bincount(other.users, minlength=num_users)
    user_offsets = np.cumsum(ratings_per_user) - ratings_per_user
    movie_starts = _find_run_starts(block.movies)
    chunk_ids = (
        np.cumsum(ratings_per_user[block.users])[movie_starts] // _PRODUCTS_PER_STEP
    )
    for start, end in pairwise(
        [*movie_starts[_find_run_starts(chunk_ids)], len(block.movies)]
    ):
        users = block.users[start:end]
        fanout = ratings_per_user[users]
        match_idx = np.repeat(
            user_offsets[users] - np.cumsum(fanout) + fanout, fanout
        ) + np.arange(fanout.sum())
        pair_keys = (
            np.repeat(block.movies[start:end].astype(np.int64) << 32, fanout)
            | other_movies[match_idx]
        )
        products = np.repeat(block.ratings[start:end].astype(np.float64), fanout)
        products *= other_ratings[match_idx].astype(np.float64)
        order = np.argsort(pair_keys, kind="stable")
        pair_starts = _find_run_starts(pair_keys[order])
        rater_counts = np.diff(pair_starts, append=len(pair_keys))
        valid_idx = np.flatnonzero(rater_counts >= min_raters)
        if len(valid_idx):
            pair_keys = pair_keys[order[pair_starts[valid_idx]]]
            dot_products = np.add.reduceat(products[order], pair_starts)
            yield pair_keys >> 32, pair_keys & 0xFFFFFFFF, rater_counts[
                valid_idx
            ], dot_products[valid_idx]


def _select_top_k_candidates(
    movies: np.ndarray, cosines: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of pairs that may rank in their movie's top ``k``. Pairs must be in ascending order.

    A pair is pruned if ``k`` others exceed its similarity by more than the tie margin, or tie exactly and precede it.
    """
    sort_keys = (movies << 32) - np.rint(cosines * 1e9).astype(np.int64)
    run_starts = _find_run_starts(movies)
    run_lengths = np.diff(run_starts, append=len(movies))
    cutoffs = np.sort(sort_keys)[run_starts + np.minimum(run_lengths, k) - 1]
    candidates = np.flatnonzero(
        sort_keys <= np.repeat(cutoffs, run_lengths) + _TIE_MARGIN
    )
    candidates = candidates[np.lexsort((cosines[candidates], movies[candidates]))]
    run_starts = _find_run_starts(movies[candidates], cosines[candidates])
    return candidates[
        np.arange(len(candidates))
        - np.repeat(run_starts, np.diff(run_starts, append=len(candidates)))
        < k
    ]


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
