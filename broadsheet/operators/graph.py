"""Pattern queries on a property graph stored as node and edge tables.

Nodes have ``node_id``, ``labels`` and one column per property. Edges have ``edge_id``, ``src``, ``dst``,
``edge_type`` and their own property columns. A node pattern is any Column predicate on the nodes. Matches are
not deduplicated, so each parallel edge matches once. Edges with a missing endpoint never match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.numbers import sum_or_zero
from broadsheet.operators.ranking import top_k
from broadsheet.operators.sequence import with_global_row_number
from broadsheet.workspace import prepare_for_join

Direction = Literal["out", "in", "both"]


@dataclass(frozen=True)
class Graph:
    """A property graph's node and edge tables, and its maximum edge ID if known."""

    nodes: DataFrame
    edges: DataFrame
    last_edge_id: int | None = None

    def node_ids(self, pattern: Column, output_col: str) -> DataFrame:
        """Return the IDs of nodes matching ``pattern`` as ``output_col``."""
        return self.nodes.filter(pattern).select(F.col("node_id").alias(output_col))

    def edges_of(self, edge_type: str) -> DataFrame:
        return self.edges.filter(F.col("edge_type") == edge_type)

    def between(self, edges: DataFrame, source: Column, target: Column) -> DataFrame:
        """Filter ``edges`` to rows whose ``src`` node matches ``source`` and whose ``dst`` node matches ``target``."""
        source_edges = edges.join(self.node_ids(source, "src"), "src", "left_semi")
        return source_edges.join(self.node_ids(target, "dst"), "dst", "left_semi")

    def steps(self, edge_type: str, direction: Direction) -> DataFrame:
        """Return edges of ``edge_type`` oriented for traversal from ``src`` to ``dst``: forward, reversed or both.

        A self-loop produces one row regardless of direction.
        """
        edges = self.edges_of(edge_type)
        if direction == "out":
            return edges
        forward = F.struct("src", "dst")
        reverse = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
        bidirectional = F.when(
            F.col("src") == F.col("dst"), F.array(forward)
        ).otherwise(F.array(forward, reverse))
        endpoints = {"in": F.array(reverse), "both": bidirectional}[direction]
        return edges.select(
            *(name for name in edges.columns if name not in ("src", "dst")),
            F.inline(endpoints),
        )


def has_label(label: str, **properties: str | int) -> Column:
    """Build a pattern matching nodes with ``label`` and the given property values."""
    pattern = F.array_contains("labels", label)
    for name, value in properties.items():
        pattern &= F.col(name) == value
    return pattern


def graph_nodes(graph: Graph, n: int = 10, label: str | None = None) -> DataFrame:
    """Return the first ``n`` nodes with their ``place``, optionally filtered by label. Ordered by ID for determinism."""
    return top_k(
        graph.nodes if label is None else graph.nodes.filter(has_label(label)),
        n,
        ["node_id"],
    )


def _edges_from_anchor(
    graph: Graph, anchor: Column, edge_type: str, direction: Direction
) -> DataFrame:
    anchor_ids = prepare_for_join(graph.node_ids(anchor, "src"), graph.edges)
    return graph.steps(edge_type, direction).join(anchor_ids, "src", "left_semi")


def _join_neighbor_nodes(graph: Graph, edges: DataFrame, neighbor: Column) -> DataFrame:
    neighbor_nodes = graph.nodes.filter(neighbor).select(
        F.col("node_id").alias("dst"), F.struct("*").alias("neighbor")
    )
    return prepare_for_join(edges, graph.nodes).join(neighbor_nodes, "dst")


def graph_neighbors(
    graph: Graph,
    anchor: Column,
    edge_type: str,
    neighbor: Column,
    direction: Direction = "both",
) -> DataFrame:
    """Return one row per edge between an ``anchor`` node and a ``neighbor`` node.

    Each row has the edge's columns, with the anchor as ``src`` and the neighbor as ``dst``, and the
    neighbor's columns in the ``neighbor`` struct.
    """
    return _join_neighbor_nodes(
        graph, _edges_from_anchor(graph, anchor, edge_type, direction), neighbor
    )


def graph_sorted_neighbors(
    graph: Graph, anchor: Column, edge_type: str, neighbor: Column, sort_col: str
) -> DataFrame:
    """Sort :func:`graph_neighbors` matches by the neighbor's ``sort_col``, nulls last, with row numbers in ``place``."""
    matches = graph_neighbors(graph, anchor, edge_type, neighbor).select(
        f"neighbor.{sort_col}", "src", "dst", "edge_id"
    )
    return with_global_row_number(
        matches, [F.asc_nulls_last(sort_col), "dst", "edge_id"], "place"
    ).orderBy("place")


def graph_neighbor_count(
    graph: Graph,
    anchor: Column,
    edge_type: str,
    neighbor: Column,
    direction: Direction = "both",
) -> DataFrame:
    """Return each anchor node with its matching edge count as ``matches`` (0 if there are none)."""
    matched_edges = graph.steps(edge_type, direction).join(
        graph.node_ids(neighbor, "dst"), "dst", "left_semi"
    )
    counts = matched_edges.groupBy(F.col("src").alias("node_id")).agg(
        F.count("*").alias("matches")
    )
    return (
        graph.nodes.filter(anchor).join(counts, "node_id", "left").fillna(0, "matches")
    )


def graph_common_neighbors(
    graph: Graph,
    first_anchor: Column,
    second_anchor: Column,
    edge_type: str,
    neighbor: Column,
    direction: Direction = "both",
) -> DataFrame:
    """Return one row per pair of edges connecting the two anchors to the same ``neighbor`` node (``dst``)."""
    first_edges, second_edges = (
        _edges_from_anchor(graph, anchor, edge_type, direction).select(
            "dst", F.col("edge_id").alias(id_col)
        )
        for anchor, id_col in (
            (first_anchor, "first_edge_id"),
            (second_anchor, "second_edge_id"),
        )
    )
    return _join_neighbor_nodes(graph, first_edges.join(second_edges, "dst"), neighbor)


def graph_edge_average(
    graph: Graph, source: Column, edge_type: str, target: Column, value_col: str
) -> DataFrame:
    """Return one row with the ``average`` of ``value_col`` and the number of matching ``edges`` where it is non-null."""
    edges = graph.between(
        graph.edges_of(edge_type).filter(F.col(value_col).isNotNull()), source, target
    )
    return edges.agg(F.avg(value_col).alias("average"), F.count("*").alias("edges"))


def aggregate_outgoing_edges(
    graph: Graph, edges: DataFrame, target: Column, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate the ``edges`` that point to a ``target`` node, grouped by source ``node_id``."""
    matched_edges = edges.join(graph.node_ids(target, "dst"), "dst", "left_semi")
    return matched_edges.groupBy(F.col("src").alias("node_id")).agg(*aggregates)


def audit_graph_integrity(graph: Graph) -> DataFrame:
    """Count total edges, dangling edges, self-loops and parallel edges beyond the first, per edge type."""
    pair_counts = graph.edges.groupBy("edge_type", "src", "dst").count()
    for endpoint in ("src", "dst"):
        known_nodes = graph.nodes.select(
            F.col("node_id").alias(endpoint), F.lit(True).alias(f"{endpoint}_known")
        )
        pair_counts = pair_counts.join(known_nodes, endpoint, "left")

    def count_edges_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return pair_counts.groupBy("edge_type").agg(
        F.sum("count").alias("edges"),
        count_edges_where(
            F.col("src_known").isNull() | F.col("dst_known").isNull()
        ).alias("missing_end"),
        count_edges_where(F.col("src") == F.col("dst")).alias("loops"),
        F.sum(F.col("count") - 1).alias("surplus_parallel"),
    )
