"""Find near-duplicate embeddings with p-stable LSH (Datar et al., 2004) and exact cosine similarity checks.

Edges are aggregated per tile and never materialized as a full list: for each vector, a tile emits its local edge
count and one reachable vertex. Two exact optimizations avoid quadratic cost on large groups of duplicates.
Identical vectors are deduplicated into one weighted row. Vectors within half the threshold angle of a dense
cluster's centroid form a clique by the triangle inequality, so they are compared only with vectors outside it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import splitmix64_finalize
from broadsheet.llm.columns import bounded_sample, hash128
from broadsheet.llm.components import assign_component_ids
from broadsheet.llm.skew import skew_join
from broadsheet.llm.tiles import NO_CLIQUE, TILE_ROWS, compare_within
from broadsheet.llm.vectors import (
    to_scaled_matrix,
    to_unit_vectors,
    cosines,
    is_valid_vector,
    norms,
)
from broadsheet.workspace import materialize

_CELL_WIDTH_IN_RADII = 4.0
_TARGET_BUCKET_ROWS = 256
_QUANTIZATION_SCALE = 2.0**20
_MIN_CLIQUE_SAMPLES = 4
_ROUNDING_TOLERANCE = 1e-9
_EDGE_SUMMARY_SCHEMA = "vertex long, links long, reached long"


def collision_probability(cell_over_distance: float) -> float:
    """Return the probability that one quantized Gaussian projection maps two points to the same cell."""
    ratio = cell_over_distance
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) * (1 - exp(-ratio * ratio / 2)) / ratio


@dataclass(frozen=True)
class StableTables:
    """LSH tables whose bucket keys combine several ``floor((dot(direction, unit_vector) + shift) / cell)`` hashes."""

    directions: np.ndarray
    shifts: np.ndarray
    cell: float

    @property
    def width(self) -> int:
        return self.directions.shape[1]

    @classmethod
    def design(
        cls, width: int, num_rows: int, threshold: float, miss_rate: float, seed: int
    ) -> "StableTables":
        """Choose enough projections to split ``num_rows`` unrelated vectors into small buckets, and enough tables
        that a pair exactly at ``threshold`` is missed with probability at most ``miss_rate``.
        """
        cell_width = _CELL_WIDTH_IN_RADII * sqrt(2 - 2 * threshold)
        p_near = collision_probability(_CELL_WIDTH_IN_RADII)
        p_far = collision_probability(cell_width / sqrt(2))
        num_projections = max(
            2, ceil(log(_TARGET_BUCKET_ROWS / max(num_rows, 1)) / log(p_far))
        )
        num_tables = ceil(log(miss_rate) / log(1 - p_near**num_projections))
        rng = np.random.default_rng(seed)
        directions = _quantize(
            rng.standard_normal((num_projections, width, num_tables))
        )
        return cls(
            directions,
            rng.uniform(0, cell_width, (num_projections, num_tables)),
            cell_width,
        )

    def codes(self, matrix: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        unit_vectors = _quantize(matrix / norms(matrix)[:, None])
        codes = np.ones((len(matrix), self.shifts.shape[1]), np.uint64)
        for directions, shifts in zip(self.directions, self.shifts):
            cells = np.floor((unit_vectors @ directions + shifts) / self.cell)
            codes = splitmix64_finalize(codes) + cells.astype(np.int64).view(np.uint64)
        return codes.view(np.int64)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so that dot products are exact and hash codes do not depend on batching."""
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def find_embedding_components(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    group_column: str | None = None,
    miss_rate: float = 1e-4,
    sample_rows: int = 2048,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Two rows share an edge if their cosine similarity is at least ``threshold`` and, when ``group_column`` is set,
    their groups are equal and non-null. There are no false positives. At any input size, a pair exactly at the
    threshold is missed with probability at most ``miss_rate``, and more similar pairs far less often. A sample of
    ``sample_rows`` rows is used to find dense clusters; it is only a performance optimization.

    Vectors that are null, zero or contain a null or non-finite value have no edges. Shorter vectors are
    zero-padded. Every row is returned and counts as a vector, even if its id is duplicated or null. Other columns
    are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    group_key = F.col(group_column) if group_column else F.lit(0)
    vectors_df = embeddings_df.select(
        F.col(id_column).alias("id"),
        group_key.alias("group"),
        F.col(vector_column).alias("vector"),
    )
    vectors_df = vectors_df.withColumn("key", hash128("group", "vector"))
    is_valid = F.col("group").isNotNull() & is_valid_vector("vector")
    distinct_df = vectors_df.filter(is_valid).groupBy(
        "key", F.xxhash64("group").alias("group"), "vector"
    )
    distinct_df = distinct_df.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct_df = materialize(
        distinct_df.withColumn("vertex", F.monotonically_increasing_id())
    )

    group_stats_df = distinct_df.groupBy("group").agg(
        F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")
    )
    width, max_group_rows = (
        value or 1
        for value in group_stats_df.agg(F.max("width"), F.max("rows")).first()
    )
    sample = (
        bounded_sample(distinct_df, "key", sample_rows, seed)
        .select("vector")
        .toArrow()["vector"]
    )
    tables = StableTables.design(width, max_group_rows, threshold, miss_rate, seed)
    edge_summary_df = _find_similarity_edges(
        distinct_df,
        tables,
        _find_dense_centroids(to_unit_vectors(sample, width), threshold),
        threshold,
        tile_rows,
    )

    degrees_df = edge_summary_df.groupBy("vertex").agg(F.sum("links").alias("links"))
    components_df = assign_component_ids(
        distinct_df, edge_summary_df.selectExpr("vertex AS src", "reached AS dst")
    )
    assignments_df = (
        distinct_df.join(degrees_df, "vertex", "left")
        .join(components_df, "vertex", "left")
        .selectExpr(
            "key",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, id) AS component_id",
            "copies AS count",
        )
    )
    keyed_df = materialize(
        vectors_df.select("id", F.when(is_valid, F.col("key")).alias("key"))
    )
    matched_df = skew_join(
        keyed_df.filter("key IS NOT NULL"), materialize(assignments_df), ["key"]
    ).drop("key")
    result_df = matched_df.union(
        keyed_df.filter("key IS NULL").selectExpr("id", "0L", "id")
    )
    return result_df.withColumn(
        "kept", F.expr("id <=> component_id")
    ).withColumnRenamed("id", id_column)


def _find_dense_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily cluster sampled vectors around those with the most neighbours and return the centroids in that order."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centroids = []
    for row in np.argsort(-adjacency.sum(axis=1), stable=True):
        member_mask = adjacency[row].copy()
        if member_mask.sum() >= _MIN_CLIQUE_SAMPLES:
            centroids.append(unit_vectors[member_mask].mean(axis=0))
            adjacency[:, member_mask] = False
    return np.reshape(centroids, (-1, unit_vectors.shape[1]))


def _find_similarity_edges(
    distinct_df: DataFrame,
    tables: StableTables,
    centroids: np.ndarray,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Materialize ``vertex, links, reached`` rows. ``links`` sums to each vertex's degree; the pairs span the components."""
    clique_threshold = sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def assign_buckets_and_cliques(vectors: pa.Array) -> pa.Array:
        matrix = to_scaled_matrix(vectors, tables.width)
        codes = tables.codes(matrix)
        # Use the first centroid in range so that a small cluster bordering a large one does not split it.
        in_range = np.column_stack(
            [
                np.zeros(len(matrix), bool),
                cosines(matrix, centroids) >= clique_threshold,
            ]
        )
        code_lists = pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
        )
        return pa.StructArray.from_arrays(
            [code_lists, in_range.argmax(axis=1) + NO_CLIQUE], ["codes", "clique"]
        )

    assignment = F.arrow_udf(
        assign_buckets_and_cliques, "codes array<long>, clique long"
    )("vector")
    hashed_df = distinct_df.select(
        F.col("vertex").alias("id"),
        "group",
        "vector",
        "copies",
        assignment.codes,
        assignment.clique,
    )
    hashed_df = materialize(
        hashed_df.toDF("id", "group", "vector", "copies", "codes", "clique")
    )
    bucketed_df = hashed_df.select(
        "*", F.posexplode("codes").alias("table", "code")
    ).drop("codes")
    compare_tile = partial(_find_tile_edges, tables=tables, threshold=threshold)
    tile_edges_df = compare_within(
        bucketed_df,
        ["group", "table", "code"],
        compare_tile,
        _EDGE_SUMMARY_SCHEMA,
        tile_rows,
    )

    members_df = hashed_df.filter(F.col("clique") != NO_CLIQUE)
    aggregations = (
        F.sum("copies").alias("size"),
        F.min("id").alias("first"),
        F.count("*").alias("count"),
    )
    cliques_df = materialize(members_df.groupBy("group", "clique").agg(*aggregations))
    clique_edges_df = skew_join(members_df, cliques_df, ["group", "clique"]).selectExpr(
        "id", "size - copies", "first"
    )
    return materialize(tile_edges_df.union(clique_edges_df))


def _find_tile_edges(
    left: pa.Table, right: pa.Table, tables: StableTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Find a tile's edges, excluding those within a clique. Count a pair only in the first table where it collides."""
    tile, right_offset = (
        (left, 0) if left is right else (pa.concat_tables([left, right]), len(left))
    )
    matrix = to_scaled_matrix(tile["vector"], tables.width)
    pairs = np.argwhere(
        cosines(matrix[: len(left)], matrix[right_offset:]) >= threshold
    ) + [0, right_offset]
    cliques = tile["clique"].to_numpy()[pairs]
    pairs = pairs[
        (pairs[:, 0] < pairs[:, 1])
        & ((cliques[:, 0] != cliques[:, 1]) | (cliques[:, 0] == NO_CLIQUE))
    ]
    if not len(pairs):
        return
    row_indices, pairs = np.unique(pairs, return_inverse=True)
    for prior_codes in tables.codes(matrix[row_indices]).T[: tile["table"][0].as_py()]:
        pairs = pairs[prior_codes[pairs[:, 0]] != prior_codes[pairs[:, 1]]]
    vertices = tile["id"].to_numpy()[row_indices]
    degrees = np.zeros(len(row_indices), np.int64)
    np.add.at(degrees, pairs, tile["copies"].to_numpy()[row_indices][pairs[:, ::-1]])
    root_vertices = vertices[_find_local_roots(pairs, len(row_indices))]
    yield pa.record_batch(
        {"vertex": vertices, "links": degrees, "reached": root_vertices}
    ).filter(degrees > 0)


def _find_local_roots(edges: np.ndarray, num_vertices: int) -> np.ndarray:
    """Return the smallest index in each vertex's connected component, using hooking and pointer jumping."""
    roots = np.arange(num_vertices)
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        np.minimum.at(roots, roots[edges].max(axis=1), roots[edges].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
