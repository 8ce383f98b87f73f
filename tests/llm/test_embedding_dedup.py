import numpy as np
import pyarrow as pa
import pytest

from broadsheet.llm import queries
from broadsheet.llm.embedding_dedup import StableTables, find_embedding_components
from broadsheet.llm.tiles import compare_within
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    reference_connected_components,
    normalize_rows,
)
from tests.support import (
    assert_same_rows,
    frame,
    read_records,
    rows,
    get_sample_tables_dir,
)


def brute_force_dedup(records):
    ids, vectors, labels = map(list, zip(*records))
    adjacency = (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    components = reference_connected_components(ids, adjacency)
    return zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        components,
        np.equal(ids, components).tolist(),
    )


def test_query_matches_brute_force(spark):
    records = [
        tuple(record.values())
        for record in read_records(get_sample_tables_dir(), "embeddings")
    ]
    assert_same_rows(
        queries.embedding_duplicates(spark, get_sample_tables_dir()),
        brute_force_dedup(records),
    )


@pytest.mark.parametrize(
    "settings", [{}, {"tile_rows": 48}, {"tile_rows": 48, "sample_rows": 1}]
)
def test_duplicates_clusters_and_chains_match_brute_force(spark, settings):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(700, 16))
    vectors[:300] = vectors[0] + rng.uniform(0.01, 0.45, (300, 1)) * vectors[:300]
    vectors[300:360] = vectors[[7, 299, 699]].repeat(20, axis=0)
    vectors[360:380] = np.pad(
        [(np.cos(0.3 * step), np.sin(0.3 * step)) for step in range(20)],
        [(0, 0), (0, 14)],
    )
    labels = [int(i % 4 == 0 and i < 360) for i in range(700)]
    records = list(zip(rng.permutation(700).tolist(), vectors.tolist(), labels))
    actual = find_embedding_components(
        frame(spark, VECTOR_SCHEMA, records),
        group_column="label",
        miss_rate=1e-7,
        **settings,
    )
    assert_same_rows(actual, brute_force_dedup(records))


@pytest.mark.parametrize("table_rows", [100, 100_000])
def test_miss_rate_at_similarity_threshold_is_within_tolerance(table_rows):
    rng, missed = np.random.default_rng(0), []
    for seed in range(40):
        base, orthogonal = np.linalg.qr(rng.normal(size=(100, 64, 2))).Q.transpose(
            2, 0, 1
        )
        lsh_tables = StableTables.design(64, table_rows, 0.93, 0.05, seed)
        missed += (
            (
                lsh_tables.codes(base)
                != lsh_tables.codes(0.93 * base + (1 - 0.93**2) ** 0.5 * orthogonal)
            )
            .all(axis=1)
            .tolist()
        )
    assert np.mean(missed) <= 0.06


def test_large_clique_is_compared_only_with_non_members_in_small_tiles(spark):
    def get_tile_sizes(left, right):
        yield pa.record_batch({"left": [len(left)], "right": [len(right)]})

    bucket_df = spark.range(3003).selectExpr(
        "id", "0 AS bucket", "if(id < 3, -1, 0) AS clique"
    )
    tile_sizes = rows(
        compare_within(
            bucket_df,
            ["bucket"],
            get_tile_sizes,
            "left long, right long",
            tile_rows=100,
        )
    )
    assert {left for left, _ in tile_sizes} == {3} and sum(
        right for _, right in tile_sizes
    ) == 3003
    assert max(right for _, right in tile_sizes) < 150


def test_handles_nulls_duplicates_and_invalid_vectors(spark):
    duplicates = [
        (5, [1.0, 0.0], 0),
        (5, [1.0, 0.0], 0),
        (None, [2.0], 0),
        (3, [1.0, 0.1], 0),
    ]
    singletons = [(6, [1.0], None), (7, [1.0], None), (8, [1.0], 1)]
    singletons += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_VECTORS * 2, 9)
    ]
    df = frame(
        spark, f"{VECTOR_SCHEMA}, kept string, key string", duplicates + singletons
    )
    expected = [(row[0], 3, 3, row[0] == 3) for row in duplicates] + [
        (row[0], 0, row[0], True) for row in singletons
    ]
    assert_same_rows(find_embedding_components(df, group_column="label"), expected)
    assert rows(find_embedding_components(df.limit(0))) == []


def test_normalization_avoids_overflow_and_underflow(spark):
    df = frame(
        spark,
        "vec_id bigint, embedding array<double>",
        [(1, [1e300, 1e300]), (2, [1e-300, 1.1e-300])],
    )
    assert_same_rows(find_embedding_components(df), [(1, 1, 1, True), (2, 1, 1, False)])
