"""Queries that apply ``graph_requests`` to the movie graph and store the result as a new version."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.jobs import graph as jobs
from broadsheet.plans.graph_reads import GRAPH_CTES_SQL
from broadsheet.sources.graph_store import load_graph
from broadsheet.sources.tables import stream_table
from broadsheet.streaming.graph import GraphUpdates
from broadsheet.workspace import scratch_path

# Shared CTEs: deduplicated requests, and the accepted create requests that insert a node.
REQUEST_CTES_SQL = f"""
{GRAPH_CTES_SQL},
requests AS (SELECT DISTINCT * FROM graph_requests),
accepted AS (
    SELECT * FROM requests
    WHERE request_kind = 'create' AND movie_id IS NOT NULL AND movie_id NOT IN (SELECT node_id FROM graph_nodes)
    QUALIFY request_id = min(request_id) OVER (PARTITION BY movie_id))
"""


def graph_add_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the requested movies and their ``ACTED_IN`` edges, and return the outcome of each request."""
    return jobs.add_movies(spark, tables_dir, scratch_path(spark, "graph"))


ADDED_MOVIES_SQL = f"""
WITH {REQUEST_CTES_SQL}
SELECT r.request_id,
       CASE WHEN n.movie_id IS NULL THEN 'rejected' WHEN e.movie_id IS NULL THEN 'node_only'
            ELSE 'node_and_edge' END AS status,
       n.movie_id AS node_id, n.title, n.released, n.tagline, e.person_id AS src, e.earnings, e.role_names
FROM requests r LEFT JOIN accepted n USING (request_id)
LEFT JOIN (SELECT * FROM accepted WHERE person_id IN (SELECT node_id FROM people)) e USING (request_id)
WHERE r.request_kind = 'create'
"""


def graph_set_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set or remove the ``sex`` and ``nickname`` properties as requested, then return all person nodes."""
    return jobs.set_properties(spark, tables_dir, scratch_path(spark, "graph"))


ASSIGNED_PROPERTIES_SQL = f"""
WITH {REQUEST_CTES_SQL},
winners AS (SELECT * FROM requests WHERE request_kind = 'set'
            QUALIFY request_id = max(request_id) OVER (PARTITION BY person_id, prop_name))
SELECT node_id, full_name, if(s.request_id IS NULL, sex, s.prop_value) AS sex, n.prop_value AS nickname
FROM people LEFT JOIN winners s ON s.person_id = node_id AND s.prop_name = 'sex'
LEFT JOIN winners n ON n.person_id = node_id AND n.prop_name = 'nickname'
"""


def label_rich_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the ``Rich`` label to actors with total earnings above 50 million, and return those actors."""
    return jobs.label_actors(spark, tables_dir, scratch_path(spark, "graph"))


RICH_ACTORS_SQL = f"""
WITH {GRAPH_CTES_SQL}
SELECT node_id, full_name, sum(earnings)::BIGINT AS total_earnings,
       if(list_contains(labels, 'Rich'), labels, list_append(labels, 'Rich')) AS labels
FROM people JOIN engagements ON src = node_id GROUP BY ALL HAVING sum(earnings) > 50000000
"""


def merge_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert ``Viewed`` edges, adding queued views to each person-movie count, and return all ``Viewed`` edges."""
    return jobs.merge_views(spark, tables_dir, scratch_path(spark, "graph"))


MERGED_VIEW_COUNTS_SQL = f"""
WITH {REQUEST_CTES_SQL},
hits AS (SELECT person_id AS src, movie_id AS dst, count(*) AS views FROM requests
         WHERE request_kind = 'view' AND person_id IN (SELECT node_id FROM people)
           AND movie_id IN (SELECT node_id FROM movies) GROUP BY ALL)
SELECT src, dst, edge_id AS old_edge_id, if(edge_id IS NULL, views, view_count + coalesce(views, 0)) AS view_count
FROM (SELECT * FROM graph_edges WHERE edge_type = 'Viewed') FULL JOIN hits USING (src, dst)
"""


def stream_graph_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply create and view requests as a stream, and return the person-movie pairs with accepted views."""
    job = GraphUpdates(
        spark, scratch_path(spark, "graph"), load_graph(spark, tables_dir)
    )
    return job.run(stream_table(spark, tables_dir, "graph_requests"))


COUNTED_VIEWS_SQL = f"""
WITH {REQUEST_CTES_SQL},
catalogue AS (SELECT node_id AS movie_id, title, NULL AS created_by FROM movies
              UNION ALL SELECT movie_id, title, request_id FROM accepted),
hits AS (SELECT person_id, movie_id, c.title, count(*) AS new_views FROM requests JOIN catalogue c USING (movie_id)
         WHERE request_kind = 'view' AND person_id IN (SELECT node_id FROM people)
           AND (created_by IS NULL OR created_by < request_id) GROUP BY ALL)
SELECT hits.*, max(if(edge_id IS NULL, 0, view_count) + new_views) AS view_count
FROM hits LEFT JOIN graph_edges ON edge_type = 'Viewed' AND src = person_id AND dst = movie_id GROUP BY ALL
"""
