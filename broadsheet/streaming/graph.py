"""Incrementally update a stored movie graph from a stream of requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators import requests
from broadsheet.operators.graph import Graph
from broadsheet.operators.graph_writes import append_to_graph
from broadsheet.operators.movies import VIEWED, movie_list
from broadsheet.sources.graph_store import GraphVersion
from broadsheet.streaming.job import PerBatchJob
from broadsheet.workspace import materialize


@dataclass
class GraphUpdates(PerBatchJob):
    """Apply ``create`` and ``view`` requests to ``base``. First deliveries must arrive in ``request_id`` order.

    Each batch's changed nodes, edges and receipts are committed in a single version, so a request is applied
    exactly once even if it is redelivered or its batch is replayed.
    """

    base: Graph

    reads_batch_once = True

    def current(self) -> GraphVersion:
        return GraphVersion(self.base, f"{self.folder}/graph")

    def transform(self, stream: DataFrame) -> DataFrame:
        return requests.filter_by_kind(stream, requests.CREATE, requests.VIEW)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = self.current()
        pending_requests = materialize(
            requests.get_pending_requests(batch, snapshot.receipts)
        )
        if pending_requests.isEmpty():
            return
        graph = requests.prune_graph_for_requests(
            pending_requests, snapshot.extensible_graph
        )
        additions, create_receipts = requests.create_movies(
            graph, requests.filter_by_kind(pending_requests, requests.CREATE)
        )
        updated_graph = append_to_graph(graph, additions)
        view_edges, view_receipts = requests.count_views(
            updated_graph,
            requests.filter_by_kind(pending_requests, requests.VIEW),
            create_receipts,
        )
        snapshot.update(
            nodes=additions.nodes,
            edges=additions.edges.unionByName(view_edges, allowMissingColumns=True),
            receipts=create_receipts.unionByName(
                view_receipts, allowMissingColumns=True
            ),
        )

    def result(self) -> DataFrame:
        """Return the number of new views and the maximum edge ``view_count`` per person and movie with counted views."""
        snapshot = self.current()
        keys = ["person_id", "movie_id"]
        counted_views = snapshot.receipts.filter(
            F.col("status") == requests.STATUS_COUNTED
        )
        edges = snapshot.graph.edges_of(VIEWED).withColumnsRenamed(
            {"src": "person_id", "dst": "movie_id"}
        )
        return (
            counted_views.groupBy(*keys)
            .agg(F.count("*").alias("new_views"))
            .join(
                edges.groupBy(*keys).agg(F.max("view_count").alias("view_count")), keys
            )
            .join(movie_list(snapshot.graph.nodes), "movie_id")
            .select(*keys, "title", "new_views", "view_count")
        )
