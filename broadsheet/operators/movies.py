"""Queries over a graph of people and movies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.numbers import sum_or_zero
from broadsheet.operators.graph import Graph, graph_neighbors, has_label
from broadsheet.operators.ratings import aggregate_ratings
from broadsheet.operators.traversal import (
    hop_distances,
    build_adjacency_blocks,
    page_rank,
)
from broadsheet.session import get_shuffle_partitions
from broadsheet.workspace import materialize, prepare_for_join

# Node labels and edge types of the movie graph (case-sensitive).
PERSON = "Person"
MOVIE = "Movie"
ACTED_IN = "ACTED_IN"
HAS_CONTACT = "HAS_CONTACT"
VIEWED = "Viewed"

CAST_BLOCK_SIZE = 256


def person(**properties: str | int) -> Column:
    """Return a predicate matching person nodes with the given property values."""
    return has_label(PERSON, **properties)


def movie(**properties: str | int) -> Column:
    """Return a predicate matching movie nodes with the given property values."""
    return has_label(MOVIE, **properties)


def movie_list(nodes: DataFrame) -> DataFrame:
    """Return the ``movie_id`` and ``title`` of every movie node."""
    return nodes.filter(movie()).select(F.col("node_id").alias("movie_id"), "title")


def graph_contact_max(
    graph: Graph, anchor_filter: Column, contact_filter: Column, fee_filter: Column
) -> DataFrame:
    """Return the ``max_earnings`` of each person with a contact edge to an anchor node, highest first.

    ``anchor_filter`` and ``contact_filter`` are node predicates, and ``fee_filter`` selects the ``ACTED_IN`` edges
    to aggregate. People with the same name and birth year are grouped into one row.
    """
    neighbors = graph_neighbors(
        graph, anchor_filter, HAS_CONTACT, contact_filter, "in"
    ).select("neighbor.*")
    contacts = prepare_for_join(
        neighbors.select("node_id", "full_name", "born").distinct(), graph.edges
    )
    fees = (
        graph.edges_of(ACTED_IN)
        .filter(fee_filter)
        .join(contacts, F.col("src") == F.col("node_id"))
    )
    movie_fees = fees.join(graph.node_ids(movie(), "dst"), "dst", "left_semi")
    max_earnings = movie_fees.groupBy("full_name", "born").agg(
        F.max("earnings").alias("max_earnings")
    )
    return max_earnings.orderBy(F.desc("max_earnings"), "full_name", "born")


def _cast_edges(graph: Graph) -> DataFrame:
    """Return distinct movie (``src``) to actor (``dst``) edges, matching ``ACTED_IN`` in either direction."""
    edges = graph.steps(ACTED_IN, "both").select("src", "dst")
    return materialize(graph.between(edges.distinct(), movie(), person()))


def find_costar_pairs(graph: Graph, block_size: int = CAST_BLOCK_SIZE) -> DataFrame:
    """Return each pair of co-stars with their ``shared_movies`` count and earliest shared release year.

    The output is quadratic in cast size. To avoid skew, casts are split into blocks and the block pairs
    are distributed across tasks, so no single task generates all the pairs of a large cast.
    """
    blocks = build_adjacency_blocks(_cast_edges(graph), block_size)
    years = graph.nodes.filter(movie()).select(
        F.col("node_id").alias("src"), "released"
    )
    lower_blocks = blocks.select(
        "src", F.col("block").alias("lower_block"), F.col("targets").alias("lower_cast")
    )
    upper_blocks = blocks.join(years, "src").withColumn(
        "lower_block", F.explode(F.sequence(F.lit(0), "block"))
    )
    pairs = (
        upper_blocks.join(lower_blocks, ["src", "lower_block"])
        .repartition(
            get_shuffle_partitions(blocks.sparkSession), "src", "block", "lower_block"
        )
        .withColumn("person_a", F.explode("lower_cast"))
        .withColumn("person_b", F.explode("targets"))
        .filter(F.col("person_a") < F.col("person_b"))
    )
    return pairs.groupBy("person_a", "person_b").agg(
        F.count("*").alias("shared_movies"), F.min("released").alias("first_released")
    )


def costar_distance(graph: Graph, source_filter: Column) -> DataFrame:
    """Return each reachable person's shortest co-star distance (``hops``) from any node matching ``source_filter``.

    Each hop traverses actor-to-movie and then movie-to-actor edges, which avoids enumerating co-star pairs.
    """
    movie_to_actor = _cast_edges(graph)
    actor_to_movie = movie_to_actor.select(
        F.col("dst").alias("src"), F.col("src").alias("dst")
    )
    distances = hop_distances(
        graph.node_ids(source_filter, "vertex"), [actor_to_movie, movie_to_actor]
    )
    names = graph.nodes.select(F.col("node_id").alias("vertex"), "full_name")
    return distances.join(names, "vertex").select(
        F.col("vertex").alias("person_id"), "full_name", "hops"
    )


def contact_page_rank(graph: Graph) -> DataFrame:
    """Compute each person's PageRank ``score`` over distinct contact edges between people, excluding self-loops."""
    contacts = (
        graph.edges_of(HAS_CONTACT)
        .filter(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )
    scores = page_rank(
        graph.node_ids(person(), "vertex"), graph.between(contacts, person(), person())
    )
    return scores.withColumnRenamed("vertex", "person_id")


def movie_scorecard(graph: Graph, ratings: DataFrame) -> DataFrame:
    """Return one row per movie with its ratings, cast size, fees and views, each aggregated before the join."""
    edges = graph.edges.filter(F.col("edge_type").isin(ACTED_IN, VIEWED))
    is_acting_edge = F.col("edge_type") == ACTED_IN
    edge_stats = (
        edges.join(graph.node_ids(person(), "src"), "src", "left_semi")
        .groupBy(F.col("dst").alias("movie_id"))
        .agg(
            F.count_distinct(F.when(is_acting_edge, F.col("src"))).alias("cast_size"),
            sum_or_zero(F.when(is_acting_edge, F.col("earnings"))).alias("total_fees"),
            sum_or_zero(F.when(~is_acting_edge, F.col("view_count"))).alias(
                "total_views"
            ),
        )
    )
    rating_stats = aggregate_ratings(ratings, ["movie_id"]).select(
        "movie_id",
        "rating_count",
        F.col("top_scores").alias("five_stars"),
        "rating_avg",
    )
    scorecards = (
        movie_list(graph.nodes)
        .join(rating_stats, "movie_id", "left")
        .join(edge_stats, "movie_id", "left")
    )
    return scorecards.fillna(
        0, ["rating_count", "five_stars", "cast_size", "total_fees", "total_views"]
    )
