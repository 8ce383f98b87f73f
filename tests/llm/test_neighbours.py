import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.neighbours import (
    CrossPolytopeTables,
    hadamard_transform,
    find_nearest_neighbours,
)
from tests.llm.corpus import INVALID_VECTORS, VECTOR_SCHEMA, normalize_rows
from tests.support import (
    assert_same_rows,
    frame,
    read_records,
    rows,
    get_sample_tables_dir,
)


def compute_recall(results, vectors, query_ids):
    """Return recall@5 and validate every score and rank. Vector IDs must match their indices in `vectors`."""
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    np.fill_diagonal(cosines, -2)
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(row[1:4] for row in results if row[0] == query_id)
        ranks, ids, scores = map(list, zip(*neighbours))
        assert ranks == [1, 2, 3, 4, 5] and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(cosines[query_id, ids], abs=1e-14)
        hits += len(set(ids) & set(np.argsort(-cosines[query_id])[:5]))
    return hits / (5 * len(query_ids))


def test_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(50, 8)))
    tables = CrossPolytopeTables(width=8, tables=3, bits=6)
    probes = tables.buckets(unit_vectors, 64)
    assert (probes[:, :, :1] == tables.buckets(unit_vectors, 1)).all() and (
        probes[:, :, :9] == tables.buckets(unit_vectors, 9)
    ).all()
    assert all(sorted(buckets.ravel()) == list(range(3 * 64)) for buckets in probes)


def test_embedding_neighbours_meets_recall_target(spark):
    records = sorted(
        read_records(get_sample_tables_dir(), "embeddings"),
        key=lambda record: record["vec_id"],
    )
    results = rows(queries.embedding_neighbours(spark, get_sample_tables_dir()))
    assert (
        compute_recall(
            results,
            [record["embedding"] for record in records],
            range(0, len(records), 50),
        )
        >= 0.9
    )


def test_recall_generalizes_beyond_tuning_sample_and_tiling_preserves_results(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 24))
    vectors[:500] = vectors[0] + 0.05 * vectors[:500]
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    results = rows(find_nearest_neighbours(vectors_df, queries_df, tuning_queries=60))
    assert compute_recall(results, vectors, range(0, 1500, 5)) >= 0.9
    assert sorted(
        rows(
            find_nearest_neighbours(
                vectors_df, queries_df, tuning_queries=60, tile_rows=40
            )
        )
    ) == sorted(results)


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = frame(
        spark, VECTOR_SCHEMA, enumerate([[0.3, 0.7], [0.6, 1.4], [0.3, 0.7]] * 33)
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 98)"), k=3
    ).select("query_id", "rank", "vec_id")
    assert_same_rows(
        result_df, [(1, 1, 0), (1, 2, 2), (1, 3, 3), (98, 1, 0), (98, 2, 1), (98, 3, 2)]
    )


def test_outlier_query_has_full_recall(spark):
    vectors = 1 + 0.001 * np.random.default_rng(2).normal(size=(300, 16))
    vectors[0] *= -1
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    assert (
        compute_recall(
            rows(find_nearest_neighbours(vectors_df, vectors_df)), vectors, [0]
        )
        == 1
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    records = [
        (1, [3.0, 4.0, 0.0]),
        (1, [3.0, 4.0, 0.0]),
        (2, [-1.0]),
        (None, [1.0]),
        *enumerate(INVALID_VECTORS, 3),
    ]
    vectors_df = frame(spark, f"{VECTOR_SCHEMA}, score string, id string", records)
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df),
        [(1, 1, 2, -0.6, 1.0), (2, 1, 1, -0.6, 1.0)],
    )
    assert (
        rows(find_nearest_neighbours(vectors_df.limit(0), vectors_df))
        == rows(find_nearest_neighbours(vectors_df, vectors_df.limit(0)))
        == []
    )
