import random
import re

import pytest

from broadsheet.operators.ratings import similar_items
from broadsheet.plans.ratings import SIMILAR_MOVIES_SQL, similar_movies
from broadsheet.sources.tables import load_table
from tests.support import assert_matches_sql, frame, rows, write_tables


def write_ratings(output_dir, ratings):
    return write_tables(
        output_dir,
        ratings=[(line_no, *rating) for line_no, rating in enumerate(ratings)],
    )


def test_item_pairs_from_heavy_users_are_not_shuffled(spark, tmp_path, capsys):
    ratings = [
        (user_id, movie_id, user_id + 1)
        for user_id in range(3)
        for movie_id in range(600)
    ]
    result_df = similar_movies(spark, write_ratings(tmp_path, ratings))

    actual = sorted(
        (row.movie_id, row.place, row.similar_movie_id) for row in result_df.collect()
    )

    expected_neighbours = {
        movie_id: [other_id for other_id in range(11) if other_id != movie_id][:10]
        for movie_id in range(600)
    }
    assert actual == [
        (movie_id, *ranked)
        for movie_id, neighbour_ids in expected_neighbours.items()
        for ranked in enumerate(neighbour_ids, 1)
    ]
    result_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 20 * len(ratings)


@pytest.mark.parametrize("block_size", [300, 1_000_000])
def test_result_is_independent_of_block_size_and_sharding(
    spark, tmp_path, monkeypatch, block_size
):
    monkeypatch.setattr("broadsheet.operators.cosines._RATINGS_PER_SHARD", 500)
    monkeypatch.setattr("broadsheet.operators.cosines._PRODUCTS_PER_STEP", 200)
    rng = random.Random(1)
    movies_by_user = [
        [0, *rng.choices(range(150), k=300 // (user_id + 1) + 2)]
        for user_id in range(120)
    ]
    ratings = [
        (user_id, movie_id, rng.randint(1, 5))
        for user_id, movie_ids in enumerate(movies_by_user)
        for movie_id in movie_ids
    ]
    tables_dir = write_ratings(tmp_path, ratings)
    result_df = similar_items(
        load_table(spark, tables_dir, "ratings"), block_size=block_size
    )
    assert_matches_sql(result_df, SIMILAR_MOVIES_SQL, tables_dir)


@pytest.mark.parametrize("rated", [[], [(1, 1, 7, 5), (2, 1, 8, 5)]])
def test_returns_no_similar_items_without_common_raters(spark, rated):
    assert rows(similar_items(frame(spark, "ratings", rated))) == []
