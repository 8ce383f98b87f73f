"""Jobs that update the movie graph.

``tables`` is a directory with the Parquet tables ``graph_nodes``, ``graph_edges`` and ``graph_requests``. It is
never modified; each job commits its changes as a new version in the ``store`` directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import requests
from broadsheet.operators.graph_writes import assign_properties, graph_label_by_total
from broadsheet.operators.movies import ACTED_IN, VIEWED, movie, person
from broadsheet.sources.graph_store import GraphVersion, load_graph
from broadsheet.sources.tables import load_table
from broadsheet.workspace import materialize

SETTABLE_PROPERTIES = ("sex", "nickname")
RICH_EARNINGS = 50_000_000


def _load_requests(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    return requests.filter_by_kind(load_table(spark, tables, "graph_requests"), kind)


def _join_receipts(receipts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join receipts to ``table`` on ``key``. Null keys bypass the join to avoid skewing a single task."""
    return receipts.join(table, key).unionByName(
        receipts.filter(F.col(key).isNull()), allowMissingColumns=True
    )


def add_movies(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Add the requested movies, each with an ``ACTED_IN`` edge, and report what was stored for each request."""
    snapshot = GraphVersion(load_graph(spark, tables), store)
    create_requests = requests.get_pending_requests(
        _load_requests(spark, tables, requests.CREATE), snapshot.receipts
    )
    additions, receipts = requests.create_movies(
        requests.prune_graph_for_requests(create_requests, snapshot.extensible_graph),
        create_requests,
    )
    snapshot = snapshot.update(
        nodes=additions.nodes, edges=additions.edges, receipts=receipts
    )
    return (
        requests.filter_by_kind(snapshot.receipts, requests.CREATE)
        .transform(
            _join_receipts,
            snapshot.graph.nodes.select("node_id", "title", "released", "tagline"),
            "node_id",
        )
        .transform(
            _join_receipts,
            snapshot.graph.edges.select("edge_id", "src", "earnings", "role_names"),
            "edge_id",
        )
        .select(
            "request_id",
            "status",
            "node_id",
            "title",
            "released",
            "tagline",
            "src",
            "earnings",
            "role_names",
        )
    )


def merge_views(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Upsert queued views into ``VIEWED`` edges, counting each view exactly once, and return all ``VIEWED`` edges.

    ``old_edge_id`` is null for the edges that this run created.
    """
    snapshot = GraphVersion(load_graph(spark, tables), store)
    view_requests = _load_requests(spark, tables, requests.VIEW).select(
        "request_id", "request_kind", "person_id", "movie_id"
    )
    changed_edges, receipts = requests.count_views(
        snapshot.extensible_graph,
        requests.get_pending_requests(view_requests, snapshot.receipts),
    )
    updated_snapshot = snapshot.update(edges=changed_edges, receipts=receipts)
    old_edge_id = F.when(
        F.col("edge_id") <= snapshot.extensible_graph.last_edge_id, F.col("edge_id")
    )
    return updated_snapshot.graph.edges_of(VIEWED).select(
        "src", "dst", old_edge_id.alias("old_edge_id"), "view_count"
    )


def set_properties(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Apply queued property updates to person nodes, and return all person nodes after the update."""
    snapshot = GraphVersion(load_graph(spark, tables), store)
    assignments = _load_requests(spark, tables, requests.SET).withColumnRenamed(
        "person_id", "node_id"
    )
    snapshot = snapshot.replace(
        nodes=assign_properties(
            snapshot.graph.nodes, person(), assignments, SETTABLE_PROPERTIES
        )
    )
    return snapshot.graph.nodes.filter(person()).select(
        "node_id", "full_name", *SETTABLE_PROPERTIES
    )


def label_actors(
    spark: SparkSession,
    tables: str,
    store: str,
    threshold: int = RICH_EARNINGS,
    label: str = "Rich",
) -> DataFrame:
    """Label every actor whose total earnings exceed ``threshold``, and return those actors."""
    snapshot = GraphVersion(load_graph(spark, tables), store)
    actors = materialize(
        graph_label_by_total(
            snapshot.graph, person(), ACTED_IN, movie(), "earnings", threshold, label
        )
    )
    snapshot.update(whole=True, nodes=actors.drop("total"))
    return actors.select(
        "node_id", "full_name", F.col("total").alias("total_earnings"), "labels"
    )
