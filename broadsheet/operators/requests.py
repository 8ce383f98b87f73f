"""Convert a queue of ``create`` and ``view`` requests into changes to the movie graph.

Each request handler also returns one receipt per request, with the columns of ``RECEIPT_SCHEMA``. Stored with
the changes, the receipts record which requests have been applied and with what outcome.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.graph import Graph
from broadsheet.operators.graph_writes import graph_create, graph_upsert_edge_counter
from broadsheet.operators.movies import ACTED_IN, MOVIE, VIEWED, movie, person
from broadsheet.workspace import materialize, prefilter_by_keys, prepare_for_join

CREATE, SET, VIEW = "create", "set", "view"
STATUS_COUNTED = "counted"


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Filter requests or receipts to the given request kinds."""
    return requests.filter(F.col("request_kind").isin(*kinds))


def get_pending_requests(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return deduplicated requests that have no receipt yet. Assumes redeliveries are identical in all columns."""
    applied_ids = prefilter_by_keys(
        receipts.select("request_id"), requests.select("request_id")
    )
    return requests.distinct().join(applied_ids, "request_id", "left_anti")


def prune_graph_for_requests(requests: DataFrame, graph: Graph) -> Graph:
    """Return the graph with its node table, if large, filtered to the nodes that the requests reference."""
    referenced_ids = requests.select(
        F.explode(F.array("person_id", "movie_id")).alias("node_id")
    )
    return replace(graph, nodes=prefilter_by_keys(graph.nodes, referenced_ids))


def create_movies(graph: Graph, requests: DataFrame) -> tuple[Graph, DataFrame]:
    """Return the nodes and edges added by deduplicated ``create`` requests, along with their receipts.

    A request is ``rejected`` if its movie ID is null, belongs to an existing node, or appears in an earlier request.
    Otherwise its status is ``node_and_edge``, or ``node_only`` if its actor is not an existing person node.
    """
    earliest = requests.groupBy(F.col("movie_id").alias("node_id")).agg(
        F.min("request_id").alias("request_id")
    )
    available_ids = earliest.dropna().join(graph.nodes, "node_id", "left_anti")
    resolved = materialize(requests.join(available_ids, "request_id", "left"))
    accepted = resolved.filter(F.col("node_id").isNotNull())
    nodes = accepted.select(
        "node_id", F.array(F.lit(MOVIE)).alias("labels"), "title", "released", "tagline"
    )
    edges = accepted.select(
        "request_id",
        F.col("person_id").alias("src"),
        F.col("node_id").alias("dst"),
        F.lit(ACTED_IN).alias("edge_type"),
        "earnings",
        "role_names",
    )
    added = graph_create(graph, nodes, edges, person())
    status = F.when(F.col("node_id").isNull(), "rejected").when(
        F.col("edge_id").isNull(), "node_only"
    )
    receipts = (
        resolved.join(added.edges.select("request_id", "edge_id"), "request_id", "left")
        .withColumn("status", status.otherwise("node_and_edge"))
        .select(
            "request_id",
            "request_kind",
            "status",
            "person_id",
            "movie_id",
            "node_id",
            "edge_id",
        )
    )
    return Graph(added.nodes, added.edges.drop("request_id")), receipts


def count_views(
    graph: Graph, requests: DataFrame, create_receipts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the view edges upserted by deduplicated ``view`` requests, along with their receipts.

    A view is ``counted`` if its person and movie both exist, and ``skipped`` otherwise. ``create_receipts`` holds the
    receipts of movies created from the same queue; a view queued before its movie's ``create`` is also skipped.
    """
    people = graph.node_ids(person(), "person_id").withColumn("is_person", F.lit(True))
    movies = graph.node_ids(movie(), "movie_id").withColumn("is_movie", F.lit(True))
    is_valid = F.col("is_person") & F.col("is_movie")
    if create_receipts is not None:
        created_movies = create_receipts.selectExpr(
            "node_id AS movie_id", "request_id AS created_by"
        )
        movies = prepare_for_join(
            movies.join(created_movies, "movie_id", "left"), requests
        )
        is_valid &= F.col("created_by").isNull() | (
            F.col("created_by") < F.col("request_id")
        )
    status = F.when(is_valid, STATUS_COUNTED).otherwise("skipped").alias("status")
    enriched = requests.join(people, "person_id", "left").join(
        movies, "movie_id", "left"
    )
    receipts = materialize(
        enriched.select("request_id", "request_kind", status, "person_id", "movie_id")
    )
    view_edges = receipts.filter(F.col("status") == STATUS_COUNTED).selectExpr(
        "person_id AS src", "movie_id AS dst"
    )
    return graph_upsert_edge_counter(graph, view_edges, VIEWED, "view_count"), receipts
