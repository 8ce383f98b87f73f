"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH (Andoni et al., 2015)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.columns import bounded_sample
from broadsheet.llm.tiles import TILE_ROWS, compare_across
from broadsheet.llm.vectors import (
    to_scaled_matrix,
    to_unit_vectors,
    cosines,
    is_valid_vector,
    norms,
)
from broadsheet.workspace import materialize

MAX_PROBES = 128

_ROTATION_STEPS = 3
_TARGET_BUCKET_ROWS = 256
_VALUES_PER_BATCH = 1 << 18
_ROUNDING_TOLERANCE = 1e-12
_SCORED_SCHEMA = "query_id long, id long, score double"


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, num_columns = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> level + 1, 2, num_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, num_columns) / width**0.5


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with ``2 ** bits`` buckets each, for vectors padded to ``width`` (a power of two).

    Each hash rotates a vector using random sign flips and Hadamard transforms, then picks the nearest signed axis.
    A bucket id combines enough hashes to fill ``bits``; the last hash may use fewer axes. Each query searches
    ``probes`` buckets per table. ``recall`` is the recall measured on the tuning queries.
    """

    width: int
    tables: int
    bits: int
    seed: int = 0
    probes: int = 1
    recall: float | None = None

    def buckets(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` bucket ids per vector and table, best first. Ids are unique across tables."""
        batch_size = max(1, _VALUES_PER_BATCH // (self.width * num_probes))
        bucket_ids = np.zeros(
            (len(unit_vectors), self.tables, min(num_probes, 2**self.bits)), np.int64
        )
        for start in range(0, len(unit_vectors), batch_size):
            columns = unit_vectors[start : start + batch_size].T.astype(
                np.float32, order="C"
            )
            for table in range(self.tables):
                bucket_ids[start : start + batch_size, table] = (
                    self._codes(columns, table, num_probes) * self.tables + table
                )
        return bucket_ids

    def _codes(self, columns: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Find the top hash codes by beam search, scoring each by the sum of the vector's projections on its axes."""
        rng = np.random.default_rng([self.seed, table])
        codes = np.zeros((columns.shape[1], 1), np.int64)
        beam_scores = np.zeros((columns.shape[1], 1))
        for remaining_bits in range(self.bits, 0, -self.width.bit_length()):
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_STEPS, self.width, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            num_axes = min(self.width, 2 ** (remaining_bits - 1))
            projections = np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T
            scores = (beam_scores[:, :, None] + projections[:, None, :]).reshape(
                len(codes), -1
            )
            best = (
                scores.argmax(axis=1)[:, None]
                if num_probes == 1
                else np.argsort(-scores, stable=True)[:, :num_probes]
            )
            codes = np.take_along_axis(
                codes, best // (2 * num_axes), axis=1
            ) * 2 * num_axes + best % (2 * num_axes)
            beam_scores = np.take_along_axis(scores, best, axis=1)
        return codes


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tables: int = 6,
    target_recall: float = 0.98,
    tuning_queries: int = 256,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query: ``query_id``, 1-based ``rank``, id and cosine ``score``.

    All vectors are indexed in ``tables`` hash tables. Candidates from the probed buckets are reranked by exact
    cosine similarity in double precision. The probe count is tuned so that a sample of at most ``tuning_queries``
    queries reaches ``target_recall`` against brute-force search; ``sample_recall`` reports the measured recall.
    Queries with fewer than ``k`` candidates fall back to a tiled brute-force search.

    Self-matches by id are excluded, and ties are broken by the smaller id. Rows are dropped if the id is null or the
    vector is null, all zeros or contains a null or non-finite value. Shorter vectors are zero-padded. A duplicate id
    appears once, with its best score. Other columns are ignored, and empty input returns no rows.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        return df.filter(F.col("id").isNotNull() & is_valid_vector("vector"))

    members = materialize(
        _limit_duplicate_vectors(select_valid_vectors(vectors), k + 1)
    )
    valid_queries = materialize(select_valid_vectors(queries))
    lsh = tune_tables(
        members, valid_queries, k, tables, target_recall, tuning_queries, seed
    )
    probes = _assign_buckets(valid_queries, lsh, lsh.probes)
    index = _assign_buckets(members, lsh, 1)
    rerank = partial(_rerank, k=k, width=lsh.width)
    neighbours = materialize(
        _rank_top_k(
            compare_across(
                probes, index, ["bucket"], rerank, _SCORED_SCHEMA, tile_rows
            ),
            k,
        )
    )
    complete_query_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    fallback_queries = materialize(
        valid_queries.join(complete_query_ids.toDF("id"), "id", "left_anti")
    )
    if not fallback_queries.isEmpty():
        single_bucket_dfs = (
            df.withColumn("bucket", F.lit(0)) for df in (fallback_queries, members)
        )
        exact_neighbours = _rank_top_k(
            compare_across(
                *single_bucket_dfs, ["bucket"], rerank, _SCORED_SCHEMA, tile_rows
            ),
            k,
        )
        neighbours = neighbours.join(
            complete_query_ids, "query_id", "left_semi"
        ).unionByName(exact_neighbours)
    recall = F.lit(lsh.recall).cast("double").alias("sample_recall")
    return neighbours.select(
        "query_id", "rank", F.col("id").alias(id_column), "score", recall
    )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector, since larger ids would always lose the tie-break."""
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
        .distinct()
    )


def tune_tables(
    members: DataFrame,
    queries: DataFrame,
    k: int,
    tables: int,
    target_recall: float,
    tuning_queries: int,
    seed: int,
) -> CrossPolytopeTables:
    """Choose the most hash bits, then the fewest probes, that reach ``target_recall`` on a sample of the queries.

    Both DataFrames have the columns ``id, vector``. The bit count is reduced until ``MAX_PROBES`` probes are enough,
    which is guaranteed once they cover every bucket.
    """
    max_dimension = members.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1
    width = 1 << (max_dimension - 1).bit_length()
    max_bits = max(
        width.bit_length(), (members.count() // _TARGET_BUCKET_ROWS).bit_length() - 1
    )
    lsh = CrossPolytopeTables(width, tables, max_bits, seed)
    sample = (
        bounded_sample(queries, "id", tuning_queries, seed)
        .dropDuplicates(["id"])
        .toArrow()
    )
    ground_truth = _find_exact_neighbours(sample, members, k, width).toArrow()
    if not len(ground_truth):
        return lsh
    query_indices = pc.index_in(
        ground_truth["query_id"], value_set=sample["id"]
    ).to_numpy()
    while True:
        neighbour_buckets = lsh.buckets(
            to_unit_vectors(ground_truth["vector"], width), 1
        )
        probed_buckets = lsh.buckets(
            to_unit_vectors(sample["vector"], width), MAX_PROBES
        )[query_indices]
        recalls = np.logical_or.accumulate(
            (probed_buckets == neighbour_buckets).any(axis=1), axis=1
        ).mean(axis=0)
        if recalls[-1] >= min(target_recall, 1):
            probe_index = int(np.argmax(recalls >= min(target_recall, 1)))
            return replace(
                lsh, probes=probe_index + 1, recall=float(recalls[probe_index])
            )
        lsh = replace(lsh, bits=lsh.bits - 1)


def _find_exact_neighbours(
    sample: pa.Table, members: DataFrame, k: int, width: int
) -> DataFrame:
    """Return the ``vector`` of each exact nearest neighbour for each sampled ``query_id``."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(sample, pa.table(batch), k, width)

    return members.join(
        F.broadcast(_rank_top_k(members.mapInArrow(score_batches, _SCORED_SCHEMA), k)),
        "id",
    ).select("query_id", "vector")


def _assign_buckets(
    df: DataFrame, lsh: CrossPolytopeTables, num_probes: int
) -> DataFrame:
    """Explode each vector into one row for each of its top ``num_probes`` buckets in each hash table."""

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = lsh.buckets(to_unit_vectors(vectors, lsh.width), num_probes)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * lsh.tables * num_probes, bucket_ids.ravel()
        )

    bucketed = materialize(
        df.withColumn("buckets", F.arrow_udf(compute_buckets, "array<long>")("vector"))
    )
    return bucketed.select("id", "vector", F.explode("buckets").alias("bucket"))


def _rerank(
    queries: pa.Table, members: pa.Table, k: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` members for each query by cosine similarity.

    Rounding errors in a matrix product depend on its shape, so shortlisted candidates are rescored pairwise.
    This gives a pair the same score in every tile and makes identical vectors tie exactly.
    """
    query_ids = queries["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    left = to_scaled_matrix(queries["vector"], width)
    right = to_scaled_matrix(members["vector"], width)
    approx_scores = np.where(
        query_ids[:, None] == member_ids, -np.inf, cosines(left, right)
    )
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k, None] - _ROUNDING_TOLERANCE
        if len(members) > k
        else -np.inf
    )
    rows, columns = np.nonzero(approx_scores > threshold)
    chunks = np.array_split(
        np.arange(len(rows)), 1 + len(rows) * width // _VALUES_PER_BATCH
    )
    dot_products = np.concatenate(
        [(left[rows[chunk]] * right[columns[chunk]]).sum(axis=1) for chunk in chunks]
    )
    scores = dot_products / (norms(left)[rows] * norms(right)[columns])
    order = np.lexsort((member_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    yield pa.record_batch(
        {
            "query_id": query_ids[rows[top_k]],
            "id": member_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return deduplicated.withColumn("rank", rank).filter(F.col("rank") <= k)
