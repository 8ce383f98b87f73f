"""Queries on ``hero_lines``, the raw adjacency lists of a co-appearance graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.adjacency import compute_degrees, parse_edges
from broadsheet.operators.traversal import connected_components, degrees_of_separation
from broadsheet.sources.tables import load_table

HUB_HERO_ID = 1

HERO_LINKS_SQL = """
SELECT DISTINCT unnest([head, id]) AS src, unnest([id, head]) AS dst
FROM (SELECT pieces[1]::BIGINT AS head,
             unnest([piece::BIGINT FOR piece IN pieces IF regexp_full_match(piece, '[0-9]{1,18}')]) AS id
      FROM (SELECT string_split(trim(line, ' '), ' ') AS pieces FROM hero_lines WHERE file_name = 'graph')
      WHERE regexp_full_match(pieces[1], '[0-9]{1,18}'))
"""


def _load_network_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "hero_lines").filter(
        F.col("file_name") == "graph"
    )


def hero_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each hero's degree (number of co-appearances)."""
    return compute_degrees(_load_network_lines(spark, tables_dir))


HERO_DEGREES_SQL = """
SELECT pieces[1]::BIGINT AS hero_id, sum(len(pieces) - 1)::BIGINT AS connections, count(*) AS line_count
FROM (SELECT string_split(trim(line, ' '), ' ') AS pieces FROM hero_lines WHERE file_name = 'graph')
WHERE regexp_full_match(pieces[1], '[0-9]{1,18}') GROUP BY ALL
"""


def hero_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each hero's degrees of separation from the hub, or null if unreachable."""
    edges = parse_edges(_load_network_lines(spark, tables_dir))
    return degrees_of_separation(edges, HUB_HERO_ID).withColumnRenamed(
        "vertex", "hero_id"
    )


HERO_SEPARATION_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({HERO_LINKS_SQL}),
reached(hero_id, hops) USING KEY (hero_id) AS (
    SELECT DISTINCT src, 0 FROM links WHERE src = 1
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN links ON src = hero_id
    WHERE dst NOT IN (SELECT hero_id FROM recurring.reached))
SELECT hero_id, hops FROM (SELECT DISTINCT src AS hero_id FROM links) LEFT JOIN reached USING (hero_id)
"""


def hero_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each hero's connected component and its size."""
    edges = parse_edges(_load_network_lines(spark, tables_dir))
    return connected_components(edges).withColumnRenamed("vertex", "hero_id")


HERO_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({HERO_LINKS_SQL}),
lowest(hero_id, component_id) USING KEY (hero_id) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL
    SELECT dst, min(sender.component_id) FROM lowest sender JOIN links ON src = sender.hero_id
    JOIN recurring.lowest held ON held.hero_id = dst WHERE sender.component_id < held.component_id GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
"""
