"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from broadsheet.operators import traversal
from broadsheet.operators.corpus import filter_by_year
from broadsheet.operators.messages import busy_articles, decode_valid_articles
from broadsheet.plans import (
    corpus,
    crawl,
    flights,
    graph_reads,
    ratings,
    weather,
    words,
)
from broadsheet.sources.article_store import ArticleStore
from broadsheet.sources.tables import load_table
from broadsheet.workspace import materialize
from tests.support import get_sample_tables_dir, write_tables


@pytest.fixture
def plan_of(spark, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        corpus.category_shares,
        corpus.word_count_histogram,
        corpus.section_engagement,
        words.tokenize_lines,
        words.approx_frequent_words,
        weather.station_yearly_extremes,
        ratings.fold_baseline_errors,
        flights.route_delay_rates,
        graph_reads.shared_movies,
        graph_reads.well_paid_contacts,
        graph_reads.movie_scorecard,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, plan_of, query):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop",
        plan_of(query(spark, get_sample_tables_dir())),
    )


@pytest.mark.parametrize(
    "query", [crawl.archive_links, crawl.extract_article_fields, crawl.crawl_frontier]
)
def test_pages_are_parsed_once(spark, plan_of, query):
    assert plan_of(query(spark, get_sample_tables_dir())).count("pick_values(") == 1


def test_messages_are_parsed_once(spark, plan_of):
    high_comment_df = busy_articles(
        decode_valid_articles(
            load_table(spark, get_sample_tables_dir(), "article_feed")
        )
    )
    assert plan_of(high_comment_df).count("from_json(") == 1


@pytest.mark.parametrize(
    "query", [words.top_words_per_year, ratings.ratings_by_audience]
)
def test_window_group_limit_is_applied_before_shuffle(spark, plan_of, query):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(query(spark, get_sample_tables_dir()))
    )


def test_predicate_pushdown_and_column_pruning(spark, plan_of):
    plan = plan_of(graph_reads.actor_movies(spark, get_sample_tables_dir()))
    assert "EqualTo(edge_type,ACTED_IN)" in plan and "EqualTo(full_name," in plan
    assert "tagline" not in plan and "role_names" not in plan
    filtered_df = filter_by_year(
        load_table(spark, get_sample_tables_dir(), "articles"), 2021
    )
    assert "GreaterThanOrEqual(formatted_created_date,2021-01-01" in plan_of(
        filtered_df
    )


def test_article_store_prunes_partitions_by_year(spark, plan_of, tmp_path):
    store = ArticleStore(spark, str(tmp_path))
    store.add(load_table(spark, get_sample_tables_dir("sf0.001"), "articles"))
    assert re.search(
        r"PartitionFilters: \[[^]]*pub_year#\d+ = 2022", plan_of(store.read(2022))
    )


@pytest.fixture
def hub_edges(spark, configure):
    """Return ACTED_IN edges that all start at node 1, with AQE thresholds lowered to detect skew on small data."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return spark.range(20_000, numPartitions=4).selectExpr(
        "id AS edge_id",
        "1L AS src",
        "id AS dst",
        "'ACTED_IN' AS edge_type",
        "id AS earnings",
    )


@pytest.mark.parametrize(
    "query",
    [
        graph_reads.actor_movie_counts,
        graph_reads.movie_scorecard,
        graph_reads.average_actor_earnings,
        graph_reads.shared_movies,
    ],
)
def test_joins_on_hub_node_split_skewed_partitions(
    spark, plan_of, hub_edges, tmp_path, query
):
    nodes = [
        (1, ["Person", "Movie"], "Orvik Talmesku"),
        (2, ["Person"], "Sella-Mir Vorquen"),
    ]
    tables_dir = write_tables(tmp_path, graph_nodes=nodes, ratings=[(1, 1, 1, 5)])
    hub_edges.write.parquet(f"{tables_dir}/graph_edges.parquet")
    result_df = query(spark, tables_dir)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    "step",
    [
        lambda edges, vertices: traversal._expand_frontier(vertices, edges),
        lambda edges, vertices: traversal._choose_representatives(edges, seed=0),
        lambda edges, vertices: traversal._contract_graph(
            edges, vertices.selectExpr("id", "id % 7")
        ),
    ],
    ids=["following links", "choosing leaders", "contracting"],
)
def test_traversal_steps_split_skewed_partitions(
    spark, plan_of, hub_edges, as_if_large, configure, step
):
    # AQE splits a skewed partition by map task, so materialized tables must have multiple files.
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    result_df = step(materialize(hub_edges.select("src", "dst")), spark.range(500))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
