"""Bulk updates to a property graph. Each operation returns the new or changed rows without persisting them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.graph import Graph, aggregate_outgoing_edges
from broadsheet.operators.sequence import with_row_index
from broadsheet.workspace import materialize, prepare_for_join


def get_max_edge_id(graph: Graph) -> int:
    """Return the maximum edge ID, above which new IDs are assigned. Scans edges only if ``last_edge_id`` is unset."""
    if graph.last_edge_id is not None:
        return graph.last_edge_id
    return graph.edges.agg(F.max("edge_id")).first()[0] or 0


def _assign_edge_ids(graph: Graph, new_edges: DataFrame) -> DataFrame:
    return with_row_index(new_edges, "edge_id").withColumn(
        "edge_id", F.col("edge_id") + get_max_edge_id(graph)
    )


def graph_create(
    graph: Graph, new_nodes: DataFrame, new_edges: DataFrame, source: Column
) -> Graph:
    """Build a graph of additions from ``new_nodes`` and the ``new_edges`` pointing to them, assigning edge IDs.

    An edge is created only if its ``src`` matches ``source``; its destination node is added regardless.
    """
    matched_edges = new_edges.join(graph.node_ids(source, "src"), "src", "left_semi")
    return Graph(new_nodes, _assign_edge_ids(graph, matched_edges))


def append_to_graph(graph: Graph, additions: Graph) -> Graph:
    """Append new nodes and edges to the graph. Properties missing from either side are filled with null."""
    return Graph(
        graph.nodes.unionByName(additions.nodes, allowMissingColumns=True),
        graph.edges.unionByName(additions.edges, allowMissingColumns=True),
        (
            None
            if graph.last_edge_id is None
            else max(graph.last_edge_id, get_max_edge_id(additions))
        ),
    )


def graph_set_property(
    nodes: DataFrame, pattern: Column, name: str, value: Column
) -> DataFrame:
    """Set a property on nodes matching ``pattern`` and return all nodes. A null value removes the property."""
    return nodes.withColumn(
        name,
        F.when(pattern, value).otherwise(
            F.col(name) if name in nodes.columns else None
        ),
    )


def assign_properties(
    nodes: DataFrame,
    pattern: Column,
    assignments: DataFrame,
    property_names: Sequence[str],
) -> DataFrame:
    """Apply ``assignments`` (``node_id, prop_name, prop_value, request_id``) to matching nodes and return all nodes.

    Properties not in ``property_names`` are ignored. The highest ``request_id`` per node and property takes precedence.
    """
    latest_values = [
        F.max_by(
            F.struct("prop_value"),
            F.when(F.col("prop_name") == name, F.col("request_id")),
        ).alias(name)
        for name in property_names
    ]
    valid_assignments = assignments.filter(F.col("prop_name").isin(*property_names))
    nodes = nodes.join(
        valid_assignments.groupBy("node_id").agg(
            F.struct(*latest_values).alias("_assigned")
        ),
        "node_id",
        "left",
    )
    for name in property_names:
        assignment = F.col("_assigned")[name]
        nodes = graph_set_property(
            nodes, pattern & assignment.isNotNull(), name, assignment["prop_value"]
        )
    return nodes.drop("_assigned")


def graph_label_by_total(
    graph: Graph,
    source: Column,
    edge_type: str,
    target: Column,
    value_col: str,
    threshold: int,
    label: str,
) -> DataFrame:
    """Label and return ``source`` nodes whose ``total`` of ``value_col`` on edges to ``target`` exceeds ``threshold``."""
    totals = aggregate_outgoing_edges(
        graph, graph.edges_of(edge_type), target, [F.sum(value_col).alias("total")]
    )
    matched_nodes = graph.nodes.filter(source).join(
        totals.filter(F.col("total") > threshold), "node_id"
    )
    lacks_label = F.array_position("labels", label) == 0
    return graph_set_property(
        matched_nodes, lacks_label, "labels", F.array_append("labels", label)
    )


def graph_upsert_edge_counter(
    graph: Graph, events: DataFrame, edge_type: str, counter_col: str
) -> DataFrame:
    """Increment ``counter_col`` once per ``src, dst`` row in ``events`` and return the upserted edges.

    All existing edges for a pair are incremented, and null counters stay null. An edge is inserted if none exists.
    Use ``graph.between`` first to filter out events with missing endpoints.
    """
    increments = prepare_for_join(
        events.groupBy("src", "dst").agg(F.count("*").alias("_hits")), graph.edges
    )
    updated_edges = materialize(
        graph.edges_of(edge_type)
        .join(increments, ["src", "dst"])
        .withColumn(counter_col, F.col(counter_col) + F.col("_hits"))
        .drop("_hits")
    )
    unmatched_pairs = increments.join(updated_edges, ["src", "dst"], "left_anti")
    new_edges = unmatched_pairs.select(
        "src",
        "dst",
        F.lit(edge_type).alias("edge_type"),
        F.col("_hits").alias(counter_col),
    )
    return updated_edges.unionByName(
        _assign_edge_ids(graph, new_edges), allowMissingColumns=True
    )
