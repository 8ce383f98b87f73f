"""Iterative graph algorithms over edge lists with columns ``src, dst``.

Each iteration is materialized to shared storage, which truncates the query plan and limits recomputation
after an executor failure to one iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from broadsheet.functions.numbers import sum_or_zero
from broadsheet.operators.sequence import with_sequence_number
from broadsheet.session import estimate_partition_count
from broadsheet.workspace import (
    cached,
    is_large,
    materialize,
    scratch_path,
    scratch_scope,
    prepare_for_join,
)

PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85
LINK_BLOCK_SIZE = 1024

_FIRST_PRUNING_HOP = 8


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Return each link and its reverse in a single scan."""
    reverse = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return links.select(F.inline(F.array(F.struct("src", "dst"), reverse)))


def build_adjacency_blocks(links: DataFrame, block_size: int) -> DataFrame:
    """Group distinct links into adjacency list blocks with columns ``src, block, targets``.

    Each block holds at most ``block_size`` targets, with lower ids assigned to lower blocks.
    """
    numbered = with_sequence_number(links, "number", "dst", ["src"])
    block = F.expr(f"(number - 1) div {block_size}").alias("block")
    num_partitions = estimate_partition_count(links.sparkSession, links.count())
    blocks = numbered.select("src", block, "dst").repartition(
        num_partitions, "src", "block"
    )
    return blocks.groupBy("src", "block").agg(F.collect_list("dst").alias("targets"))


def hop_distances(sources: DataFrame, link_tables: Sequence[DataFrame]) -> DataFrame:
    """Return the minimum ``hops`` from any of the distinct ``sources`` to each reachable ``vertex``.

    Uses breadth-first search. One hop follows a link from each of ``link_tables`` in order and must be
    reversible. It can then only reach the previous, current or next level, so older levels need no rereading.
    Small frontiers are broadcast, so the links are scanned without a shuffle. After 8, 16, 32, ... hops,
    visited links are pruned to avoid rescanning the whole graph during a long tail of iterations.
    """
    spark = sources.sparkSession
    levels_path = scratch_path(spark, "levels")
    levels_reader = spark.read.schema("vertex bigint, hops int")
    reached = sources
    previous_frontier = sources.limit(0)
    with scratch_scope(spark):
        for hops in count():
            frontier = materialize(reached, f"{levels_path}/hops={hops}")
            if frontier.isEmpty():
                break
            if (
                hops >= _FIRST_PRUNING_HOP
                and hops.bit_count() == 1
                and is_large(link_tables[0])
            ):
                link_tables = _prune_visited_links(
                    link_tables, levels_reader.parquet(levels_path), hops
                )
            reached = _expand_frontier(frontier, link_tables[0])
            for links in link_tables[1:]:
                reached = _expand_frontier(prepare_for_join(reached, links), links)
            reached, previous_frontier = (
                reached.join(frontier.union(previous_frontier), "vertex", "left_anti"),
                frontier,
            )
    return levels_reader.parquet(levels_path)


def _prune_visited_links(
    link_tables: Sequence[DataFrame], visited: DataFrame, hops: int
) -> list[DataFrame]:
    """Drop links that start at an earlier BFS level or end at a visited vertex."""
    link_tables = list(link_tables)
    link_tables[0] = link_tables[0].join(
        visited.filter(F.col("hops") < hops).selectExpr("vertex AS src"),
        "src",
        "left_anti",
    )
    link_tables[-1] = link_tables[-1].join(
        visited.selectExpr("vertex AS dst"), "dst", "left_anti"
    )
    return [materialize(links) for links in link_tables]


def _expand_frontier(frontier: DataFrame, links: DataFrame) -> DataFrame:
    return (
        links.join(frontier.toDF("src"), "src", "left_semi")
        .select(F.col("dst").alias("vertex"))
        .distinct()
    )


def degrees_of_separation(links: DataFrame, source_id: int) -> DataFrame:
    """Return the ``hops`` from ``source_id`` to each ``vertex`` of an undirected graph, or null if unreachable."""
    links = materialize(add_reverse_links(links).distinct())
    vertices = links.select(F.col("src").alias("vertex")).distinct()
    return vertices.join(
        hop_distances(vertices.filter(F.col("vertex") == source_id), [links]),
        "vertex",
        "left",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``vertex`` of an undirected graph with its component's minimum vertex id and size."""
    assignments = find_component_representatives(links)
    components = assignments.groupBy("leader").agg(
        F.min("vertex").alias("component_id"), F.count("*").alias("component_size")
    )
    return assignments.join(prepare_for_join(components, assignments), "leader").drop(
        "leader"
    )


def find_component_representatives(links: DataFrame) -> DataFrame:
    """Materialize a mapping from each ``vertex`` of an undirected graph to its component representative, ``leader``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex is merged into a nearby
    representative, and the links between representatives form the next, smaller graph. The number of iterations
    is logarithmic regardless of graph diameter.
    """
    spark = links.sparkSession
    result_path = scratch_path(spark, "components")
    with scratch_scope(spark):
        links, contractions = materialize(_to_undirected(links)), []
        while not (contractions and links.isEmpty()):
            contractions.append(
                materialize(_choose_representatives(links, seed=len(contractions)))
            )
            links = materialize(_contract_graph(links, contractions[-1]))
        assignments = contractions.pop()
        for representatives in reversed(contractions):
            merged = representatives.join(
                assignments.toDF("leader", "final"), "leader", "left"
            )
            assignments = merged.select(
                "vertex", F.coalesce("final", "leader").alias("leader")
            )
        return materialize(assignments, result_path)


def _to_undirected(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to its lowest-hash neighbor or that neighbor's lowest-hash neighbor, whichever hashes lower."""
    min_hash_neighbor = F.expr(
        f"coalesce(min_by(dst, xxhash64({seed}, dst)) FILTER (WHERE dst <> src), src)"
    )
    candidates = prepare_for_join(
        add_reverse_links(links).groupBy("src").agg(min_hash_neighbor.alias("choice")),
        links,
    )
    return (
        candidates.toDF("vertex", "near")
        .join(candidates.toDF("near", "far"), "near")
        .selectExpr(
            "vertex",
            f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far) AS leader",
        )
    )


def _contract_graph(links: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace link endpoints with their representatives, dropping self-loops and duplicates."""
    for endpoint in ("src", "dst"):
        links = (
            links.join(representatives.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _to_undirected(links.filter(F.col("src") != F.col("dst")))


def page_rank(
    vertices: DataFrame,
    links: DataFrame,
    iterations: int = PAGE_RANK_ITERATIONS,
    damping: float = PAGE_RANK_DAMPING,
    block_size: int = LINK_BLOCK_SIZE,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``vertex``. Links must be distinct, with both endpoints in ``vertices``.

    Scores of dangling vertices (no outgoing links) are redistributed uniformly. Links are partitioned once,
    into blocks that spread high-degree vertices across tasks to reduce skew; after that only scores are shuffled.
    """
    spark = vertices.sparkSession
    result_path = scratch_path(spark, "ranks")
    with (
        scratch_scope(spark),
        cached(
            build_adjacency_blocks(materialize(links), block_size).sortWithinPartitions(
                "src", "block"
            )
        ) as blocks,
    ):
        out_degrees = blocks.groupBy(F.col("src").alias("vertex")).agg(
            F.sum(F.array_size("targets")).alias("degree")
        )
        out_degrees = materialize(vertices.join(out_degrees, "vertex", "left"))
        num_vertices, num_dangling = out_degrees.selectExpr(
            "greatest(count(*), 1)", "count_if(degree IS NULL)"
        ).first()
        ranks, dangling_score = (
            out_degrees.withColumn("score", F.lit(1 / num_vertices)),
            num_dangling / num_vertices,
        )
        for _ in range(iterations):
            base_score = (1 - damping + damping * dangling_score) / num_vertices
            contributions = _rank_contributions(ranks, blocks, block_size).unionByName(
                out_degrees, allowMissingColumns=True
            )
            score = (base_score + damping * sum_or_zero("share")).alias("score")
            new_ranks, observation = (
                contributions.groupBy("vertex").agg(
                    F.max("degree").alias("degree"), score
                ),
                Observation(),
            )
            ranks = materialize(
                new_ranks.observe(
                    observation, F.expr("sum(if(degree IS NULL, score, 0)) AS unlinked")
                )
            )
            dangling_score = observation.get["unlinked"] if num_dangling else 0
        return materialize(ranks.select("vertex", "score"), result_path)


def _rank_contributions(
    ranks: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per link with the ``share`` of the source's score contributed to the target ``vertex``."""
    source_shares = ranks.selectExpr(
        "vertex AS src",
        "score / degree AS share",
        f"explode(sequence(0, (degree - 1) div {block_size})) AS block",
    )
    return blocks.join(source_shares, ["src", "block"]).selectExpr(
        "explode(targets) AS vertex", "share"
    )
