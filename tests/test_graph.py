import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from broadsheet.jobs import graph as jobs
from broadsheet.operators import movies, traversal
from broadsheet.operators.graph import Graph, has_label
from broadsheet.operators.graph_writes import graph_set_property
from broadsheet.plans.graph_reads import (
    contact_influence_rank,
    graph_browse_nodes,
    well_paid_contacts,
)
from broadsheet.sources import graph_store
from broadsheet.sources.graph_store import GraphVersion, load_graph
from tests.odd_tables import GRAPH_EDGES, GRAPH_NODES, GRAPH_REQUESTS
from tests.support import assert_same_rows, frame, rows, write_tables

LINKS_SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(
        tmp_path / "base",
        graph_nodes=GRAPH_NODES,
        graph_edges=GRAPH_EDGES,
        graph_requests=GRAPH_REQUESTS,
    )


def reference_page_rank(vertices, edges, iterations):
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        next_scores = dict.fromkeys(vertices, 0.15 / len(vertices))
        for vertex, score in scores.items():
            targets = [dst for src, dst in edges if src == vertex] or vertices
            for target in targets:
                next_scores[target] += 0.85 * score / len(targets)
        scores = next_scores
    return scores.items()


def test_influence_ignores_self_loops_duplicate_edges_and_non_person_nodes(
    spark, tables
):
    expected = reference_page_rank(
        [1, 2, 3, 4, 5, 6], [(1, 4), (2, 4), (5, 4), (4, 3)], 20
    )
    assert_same_rows(contact_influence_rank(spark, tables), expected)


def test_page_rank_with_high_degree_vertex_split_into_blocks(spark, as_if_large):
    edges = [(0, n) for n in range(1, 20)] + [(n, 0) for n in range(1, 9)] + [(3, 4)]
    scores_df = traversal.page_rank(
        spark.range(22).toDF("vertex"),
        frame(spark, LINKS_SCHEMA, edges),
        3,
        block_size=4,
    )
    assert_same_rows(scores_df, reference_page_rank(range(22), edges, 3))


def test_connected_components_of_long_path_star_and_isolated_vertex(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (2**60, 2**60),
    ]
    expected = [
        *((n, 0, 300) for n in path),
        *((n, 1000, 101) for n in [2000, *range(1000, 1100)]),
        (2**60, 2**60, 1),
    ]
    assert_same_rows(
        traversal.connected_components(frame(spark, LINKS_SCHEMA, edges)), expected
    )


def test_all_vertices_are_unreachable_from_unknown_source(spark):
    assert_same_rows(
        traversal.degrees_of_separation(frame(spark, LINKS_SCHEMA, [(2, 3)]), 1),
        [(2, None), (3, None)],
    )


def build_cast_graph(spark, casts):
    people = {person for cast in casts for person in cast}
    nodes = [(person, ["Person"]) for person in people] + [
        (1000 + n, ["Movie"]) for n in range(len(casts))
    ]
    roles = [
        (person, 1000 + n, "ACTED_IN")
        for n, cast in enumerate(casts)
        for person in cast
    ]
    edges = [(edge_id, *role) for edge_id, role in enumerate(roles)]
    return Graph(frame(spark, "graph_nodes", nodes), frame(spark, "graph_edges", edges))


def test_deep_traversal_continues_after_pruning_visited_edges(spark, as_if_large):
    graph = build_cast_graph(spark, [(n, n + 1) for n in range(10)] + [(50, 51)])
    distances_df = movies.costar_distance(graph, F.col("node_id") == 0)
    assert_same_rows(distances_df, [(n, None, n) for n in range(11)])


def test_cast_split_into_blocks_yields_each_pair_once(spark, as_if_large):
    pairs_df = movies.find_costar_pairs(
        build_cast_graph(spark, [range(23), (1, 22)]), block_size=5
    )
    assert_same_rows(
        pairs_df,
        [
            (*pair, 2 if pair == (1, 22) else 1, None)
            for pair in combinations(range(23), 2)
        ],
    )


def test_browse_nodes_returns_all_node_columns(spark, tables):
    stored_nodes = rows(load_graph(spark, tables).nodes)
    result = rows(graph_browse_nodes(spark, tables))
    assert [row[:2] for row in result] == [("any", n) for n in range(1, 11)] + [
        ("movie", n) for n in range(1, 5)
    ]
    assert [row[2:] for row in result] == stored_nodes[:10] + [
        node for node in stored_nodes if "Movie" in node[1]
    ]


def test_contacts_are_sorted_by_pay_descending(spark, tables):
    assert rows(well_paid_contacts(spark, tables)) == [
        (None, 1999, 60_000_000),
        ("Orvik Talmesku", 1960, 30_000_000),
    ]


def test_new_property_is_null_for_unmatched_nodes(spark):
    nodes_df = graph_set_property(
        frame(spark, "graph_nodes", GRAPH_NODES),
        has_label("Critic"),
        "strict",
        F.lit(True),
    )
    assert rows(nodes_df.dropna(subset="strict"), "node_id", "strict") == [(2, True)]


def test_writes_are_cumulative_and_idempotent(spark, tables, tmp_path):
    store_dir = str(tmp_path / "store")
    base_graph = load_graph(spark, tables)
    states = []
    for _ in range(2):
        for job in (
            jobs.set_properties,
            jobs.add_movies,
            jobs.merge_views,
            jobs.label_actors,
        ):
            job(spark, tables, store_dir)
        graph = GraphVersion(base_graph, store_dir).graph
        states.append(
            (rows(graph.nodes.orderBy("node_id")), rows(graph.edges.orderBy("edge_id")))
        )
    assert states[0] == states[1]
    nodes, edges = states[0]
    assert len(nodes) == len(GRAPH_NODES) + 2 and len(
        {edge[0] for edge in edges}
    ) == len(edges)
    assert all(edge in edges for edge in rows(base_graph.edges) if edge[3] != "Viewed")
    assert [edge[6] for edge in edges if edge[1:4] == (1, 20, "Viewed")] == [3]


def test_failed_write_preserves_previous_version(spark, tables, tmp_path):
    base_graph = load_graph(spark, tables)
    store_dir = str(tmp_path / "store")
    failing_edges_df = base_graph.edges.filter(F.raise_error("stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        GraphVersion(base_graph, store_dir).replace(
            nodes=base_graph.nodes.limit(1), edges=failing_edges_df
        )
    assert_same_rows(
        GraphVersion(base_graph, store_dir).graph.nodes, rows(base_graph.nodes)
    )


def test_upserts_are_merged_across_versions_and_snapshots(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(graph_store, "SNAPSHOT_INTERVAL", 3)
    graph_version = GraphVersion(load_graph(spark, tables), str(tmp_path / "store"))
    names = dict(rows(graph_version.graph.nodes, "node_id", "full_name"))
    for version, node_id in enumerate([1, 1, 500, 2]):
        names[node_id] = f"name {version}"
        graph_version = graph_version.update(
            nodes=frame(spark, "graph_nodes", [(node_id, [], names[node_id])])
        )
        assert_same_rows(
            graph_version.graph.nodes.select("node_id", "full_name"), names.items()
        )


def test_merging_single_view_writes_only_affected_edges(spark, tmp_path):
    store_dir = tmp_path / "store"
    for version, (movie_id, expected_changes) in enumerate(
        [(10, [(142, 3), (144, None)]), (11, [(151, 1)]), (12, [(152, 1)])]
    ):
        view_request = {
            "request_id": version,
            "request_kind": "view",
            "person_id": 1,
            "movie_id": movie_id,
        }
        tables = write_tables(
            tmp_path,
            graph_nodes=GRAPH_NODES,
            graph_edges=GRAPH_EDGES,
            graph_requests=[view_request],
        )
        jobs.merge_views(spark, tables, str(store_dir))
        changed_edges_df = spark.read.parquet(
            f"{store_dir}/version={version}/changed_edges"
        )
        assert_same_rows(
            changed_edges_df.select("edge_id", "view_count"), expected_changes
        )
    graph = load_graph(spark, tables)
    fail_on_scan_graph = Graph(
        graph.nodes,
        graph.edges.filter(F.raise_error("the edges were scanned").isNull()),
    )
    assert (
        GraphVersion(fail_on_scan_graph, str(store_dir)).extensible_graph.last_edge_id
        == 152
    )
