"""Queries that read the movie graph in ``graph_nodes`` and ``graph_edges``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import graph as patterns
from broadsheet.operators import movies
from broadsheet.operators.movies import ACTED_IN, MOVIE, movie, person
from broadsheet.sources.graph_store import load_graph
from broadsheet.sources.tables import load_table

# Default query parameters.
ACTOR = "Orvik Talmesku"
COSTAR = "Sella-Mir Vorquen"
TITLE = "The Velmorax"
CONTACT_HUB = "Dornel Halvesku"
CONTACT_HUB_BORN = 1956

# Shared CTEs: people, movies, roles (ACTED_IN edges in either direction) and engagements (person to movie only).
GRAPH_CTES_SQL = """
people AS (SELECT * FROM graph_nodes WHERE list_contains(labels, 'Person')),
movies AS (SELECT * FROM graph_nodes WHERE list_contains(labels, 'Movie')),
roles AS (
    SELECT edge_id, person_id, movie_id, p.full_name, m.title, m.released
    FROM (SELECT DISTINCT edge_id, unnest([src, dst]) AS person_id, unnest([dst, src]) AS movie_id
          FROM graph_edges WHERE edge_type = 'ACTED_IN')
    JOIN people p ON p.node_id = person_id JOIN movies m ON m.node_id = movie_id),
engagements AS (
    SELECT * FROM graph_edges
    WHERE edge_type = 'ACTED_IN' AND src IN (SELECT node_id FROM people) AND dst IN (SELECT node_id FROM movies))
"""


def graph_browse_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List ten nodes with any label and ten movie nodes, including their labels and properties."""
    graph = load_graph(spark, tables_dir)
    any_nodes, movie_nodes = (
        patterns.graph_nodes(graph, label=label).select(
            F.lit(name).alias("listing"), "place", *graph.nodes.columns
        )
        for name, label in (("any", None), ("movie", MOVIE))
    )
    return any_nodes.union(movie_nodes)


def movie_cast(spark: SparkSession, tables_dir: str, title: str = TITLE) -> DataFrame:
    """Return the cast of all movies with the given title, sorted by name."""
    graph = load_graph(spark, tables_dir)
    cast = patterns.graph_sorted_neighbors(
        graph, movie(title=title), ACTED_IN, person(), "full_name"
    )
    return cast.selectExpr(
        "place", "full_name", "dst AS person_id", "src AS movie_id", "edge_id"
    )


MOVIE_CAST_SQL = f"""
WITH {GRAPH_CTES_SQL}
SELECT row_number() OVER (ORDER BY full_name NULLS LAST, person_id, edge_id) AS place,
       full_name, person_id, movie_id, edge_id
FROM roles WHERE title = '{TITLE}'
"""


def actor_movies(spark: SparkSession, tables_dir: str, actor: str = ACTOR) -> DataFrame:
    """Return the movies of all actors with the given name, one row per ``ACTED_IN`` edge."""
    roles = patterns.graph_neighbors(
        load_graph(spark, tables_dir), person(full_name=actor), ACTED_IN, movie()
    )
    return roles.selectExpr(
        "edge_id", "src AS person_id", "dst AS movie_id", "neighbor.title"
    )


ACTOR_MOVIES_SQL = f"""
WITH {GRAPH_CTES_SQL} SELECT edge_id, person_id, movie_id, title FROM roles WHERE full_name = '{ACTOR}'
"""


def actor_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count movie appearances per person."""
    counts = patterns.graph_neighbor_count(
        load_graph(spark, tables_dir), person(), ACTED_IN, movie()
    )
    return counts.selectExpr(
        "node_id AS person_id", "full_name", "matches AS movie_count"
    )


ACTOR_MOVIE_COUNTS_SQL = f"""
WITH {GRAPH_CTES_SQL}
SELECT node_id AS person_id, full_name, (SELECT count(*) FROM roles WHERE person_id = node_id) AS movie_count
FROM people
"""


def shared_movies(
    spark: SparkSession, tables_dir: str, first: str = ACTOR, second: str = COSTAR
) -> DataFrame:
    """Return the movies featuring both named actors, one row per pair of ``ACTED_IN`` edges."""
    actor_filters = person(full_name=first), person(full_name=second)
    common_movies = patterns.graph_common_neighbors(
        load_graph(spark, tables_dir), *actor_filters, ACTED_IN, movie()
    )
    return common_movies.selectExpr(
        "dst AS movie_id", "first_edge_id", "second_edge_id", "neighbor.title"
    )


SHARED_MOVIES_SQL = f"""
WITH {GRAPH_CTES_SQL}
SELECT movie_id, a.edge_id AS first_edge_id, b.edge_id AS second_edge_id, a.title
FROM roles a JOIN roles b USING (movie_id) WHERE a.full_name = '{ACTOR}' AND b.full_name = '{COSTAR}'
"""


def average_actor_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute average earnings over person-to-movie ``ACTED_IN`` edges."""
    earnings_stats = patterns.graph_edge_average(
        load_graph(spark, tables_dir), person(), ACTED_IN, movie(), "earnings"
    )
    return earnings_stats.toDF("average_earnings", "paid_edges")


AVERAGE_EARNINGS_SQL = f"""
WITH {GRAPH_CTES_SQL} SELECT avg(earnings) AS average_earnings, count(earnings) AS paid_edges FROM engagements
"""


def well_paid_contacts(
    spark: SparkSession,
    tables_dir: str,
    name: str = CONTACT_HUB,
    born: int = CONTACT_HUB_BORN,
    born_from: int = 1960,
    min_fee: int = 10_000_000,
) -> DataFrame:
    """Return a person's contacts born in ``born_from`` or later who earned at least ``min_fee`` for a movie.

    Results are sorted by maximum earnings, descending.
    """
    anchor_filter = person(full_name=name, born=born)
    contact_filter = person() & (F.col("born") >= born_from)
    return movies.graph_contact_max(
        load_graph(spark, tables_dir),
        anchor_filter,
        contact_filter,
        F.col("earnings") >= min_fee,
    )


WELL_PAID_CONTACTS_SQL = f"""
WITH {GRAPH_CTES_SQL}
SELECT full_name, born, max(earnings) AS max_earnings FROM people JOIN engagements ON src = node_id
WHERE born >= 1960 AND earnings >= 10000000 AND node_id IN (
    SELECT src FROM graph_edges JOIN people ON node_id = dst
    WHERE edge_type = 'HAS_CONTACT' AND full_name = '{CONTACT_HUB}' AND born = {CONTACT_HUB_BORN})
GROUP BY ALL
"""


def costar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all co-star pairs with their number of shared movies."""
    return movies.find_costar_pairs(load_graph(spark, tables_dir))


COSTAR_PAIRS_SQL = f"""
WITH {GRAPH_CTES_SQL}
SELECT a.person_id AS person_a, b.person_id AS person_b, count(DISTINCT movie_id) AS shared_movies,
       min(a.released) AS first_released
FROM roles a JOIN roles b USING (movie_id) WHERE a.person_id < b.person_id GROUP BY ALL
"""


def actor_costar_distance(
    spark: SparkSession, tables_dir: str, actor: str = ACTOR
) -> DataFrame:
    """Compute the minimum number of co-star hops from any actor with the given name to each reachable actor."""
    return movies.costar_distance(
        load_graph(spark, tables_dir), person(full_name=actor)
    )


COSTAR_DISTANCE_SQL = f"""
WITH RECURSIVE {GRAPH_CTES_SQL},
reached(id, hops) USING KEY (id) AS (
    SELECT node_id, 0 FROM people WHERE full_name = '{ACTOR}'
    UNION ALL
    SELECT DISTINCT b.person_id, hops + 1
    FROM reached JOIN roles a ON a.person_id = id JOIN roles b USING (movie_id)
    WHERE b.person_id NOT IN (SELECT id FROM recurring.reached))
SELECT id AS person_id, full_name, hops FROM reached JOIN people ON node_id = id
"""


def contact_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each person's PageRank in the directed contact graph."""
    return movies.contact_page_rank(load_graph(spark, tables_dir))


def movie_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate ratings, cast size, fees and views per movie."""
    return movies.movie_scorecard(
        load_graph(spark, tables_dir), load_table(spark, tables_dir, "ratings")
    )


MOVIE_SCORECARD_SQL = f"""
WITH {GRAPH_CTES_SQL}
SELECT m.node_id AS movie_id, title, rated.*, acted.*, viewed.* FROM movies m,
LATERAL (SELECT count(rating) AS rating_count, count(*) FILTER (rating = 5) AS five_stars,
                avg(rating) AS rating_avg FROM ratings r WHERE r.movie_id = m.node_id) rated,
LATERAL (SELECT count(DISTINCT src) AS cast_size, coalesce(sum(earnings), 0)::BIGINT AS total_fees
         FROM engagements WHERE dst = m.node_id) acted,
LATERAL (SELECT coalesce(sum(view_count), 0)::BIGINT AS total_views FROM graph_edges
         WHERE edge_type = 'Viewed' AND dst = m.node_id AND src IN (SELECT node_id FROM people)) viewed
"""


def graph_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count self-loops, parallel edges and edges with a missing endpoint, per edge type."""
    return patterns.audit_graph_integrity(load_graph(spark, tables_dir))


INTEGRITY_AUDIT_SQL = """
SELECT edge_type, count(*) AS edges, count(*) FILTER (a.node_id IS NULL OR b.node_id IS NULL) AS missing_end,
       count(*) FILTER (src = dst) AS loops, count(*) - count(DISTINCT (src, dst)) AS surplus_parallel
FROM graph_edges LEFT JOIN graph_nodes a ON a.node_id = src LEFT JOIN graph_nodes b ON b.node_id = dst
GROUP BY edge_type
"""
