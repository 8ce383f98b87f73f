"""Group near-duplicates into connected components using the similarity edges between distinct records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.skew import skew_join
from broadsheet.operators.traversal import find_component_representatives
from broadsheet.workspace import materialize


def assign_component_ids(vertices_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign each ``vertex`` that has an edge a ``component_id``: the smallest ``id`` in its connected component."""
    representatives_df = find_component_representatives(edges_df)
    members_df = representatives_df.join(vertices_df.select("vertex", "id"), "vertex")
    component_ids_df = members_df.groupBy("leader").agg(
        F.min("id").alias("component_id"), F.count("*").alias("count")
    )
    return skew_join(
        representatives_df, materialize(component_ids_df), ["leader"]
    ).select("vertex", "component_id")
