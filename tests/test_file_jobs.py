from decimal import Decimal

import pytest

from broadsheet.jobs import heroes, ratings, tabular, words
from tests.support import assert_same_rows, rows, write_files


def test_word_jobs(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "text", {"1.txt": "Mlo mlo, mlo\n\n", "2.txt": "čaj 7up malý\n"}
    )
    assert rows(words.top_words(spark, input_dir, k=2)) == [
        ("mlo", 1, 3),
        ("7up", 2, 1),
    ]
    assert_same_rows(
        words.count_initials(spark, input_dir), [("m", 4, 3), ("č", 1, 0), ("7", 1, 0)]
    )
    counts_df = words.count_words(spark, input_dir, str(tmp_path / "counts"))
    assert_same_rows(
        counts_df, [(word, 1) for word in ["Mlo", "mlo,", "mlo", "čaj", "7up", "malý"]]
    )
    assert "(mlo,,1)\n" in "".join(
        file.read_text("utf-8") for file in tmp_path.glob("counts/part-*")
    )


def test_station_temperatures(spark, tmp_path):
    lines = "a,1,TMAX,-20,,E\na,x, TMAX_EST,-10\na,1,tmax,90\na,1,TMIN,-50\n,1,TMAX,5\nb,1,TMAX\njunk\n"
    input_dir = write_files(tmp_path, {"readings.csv": lines})
    assert rows(tabular.station_temperatures(spark, input_dir)) == [("a", -1.0)]
    assert rows(tabular.station_temperatures(spark, input_dir, lowest=True)) == [
        ("a", -5.0)
    ]


def test_customer_totals_are_exact_and_sorted(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"orders.csv": "2,1,0.1\n2,2,0.2\n1,3,0.295\n3,4,NaN\n,5,9\n4,6,-1\n"}
    )
    totals = [
        (None, Decimal("9.00")),
        (1, Decimal("0.30")),
        (2, Decimal("0.30")),
        (4, Decimal("-1.00")),
        (3, None),
    ]
    assert rows(tabular.customer_totals(spark, input_dir)) == totals


def test_people_can_be_queried_in_sql(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"people.csv": "id,name,age,friends\n1,A,30,0\n2,A,30,3\n3,B,,5\n4,C,9,\n"},
    )
    averages = [(None, 5.0), (9, None), (30, 1.5)]
    assert rows(tabular.query_people(spark, input_dir)) == averages
    assert rows(
        tabular.query_people(spark, input_dir, "SELECT max(age) FROM people")
    ) == [(30,)]


def test_rating_reports(spark, tmp_path):
    scores = [(1, 5), (1, 5), (1, 4), (2, 10), (3, 5), (3, 5), (3, 5)]
    lines = "".join(f"7\t{movie}\t{score}\t0\n" for movie, score in scores)
    files = {"ratings": lines, "movies": "\ufeff1|One\n2|Two\n"}
    input_dir = write_files(tmp_path, files)
    assert rows(ratings.count_ratings(spark, f"{input_dir}/ratings")) == [
        (4, 1),
        (5, 5),
        (10, 1),
    ]
    assert_same_rows(
        ratings.top_movies(spark, f"{input_dir}/ratings", f"{input_dir}/movies"),
        [(1, 1, "One", 2, 14 / 3, 4)],
    )


PAIRS = [(n * 7 % 12, n * 5 % 11) for n in range(60)]


@pytest.fixture
def rating_file(tmp_path):
    return write_files(
        tmp_path / "input",
        {"ratings": "".join(f"{user}\t{movie}\t3\t0\n" for user, movie in PAIRS)},
    )


def read_split(output_dir, split, role):
    """Return (user, movie, line number) tuples for a split, reading part files in name order."""
    files = sorted(output_dir.glob(f"split={split}/role={role}/part-*"))
    records = (
        line.split("\t") for file in files for line in file.read_text().splitlines()
    )
    return [
        (int(user), int(movie), int(line_no)) for user, movie, _, _, line_no in records
    ]


def test_fold_files_are_complete_and_sorted_numerically(
    spark, tmp_path, rating_file, monkeypatch
):
    monkeypatch.setattr("broadsheet.session._MIN_ROWS_PER_PARTITION", 10)
    ratings.split_folds(spark, rating_file, str(tmp_path / "folds"), folds=3)
    all_rows = sorted((*pair, line_no) for line_no, pair in enumerate(PAIRS, 1))
    for fold in (1, 2, 3):
        test_rows = [row for row in all_rows if (row[2] - 1) // 20 + 1 == fold]
        assert read_split(tmp_path / "folds", fold, "test") == test_rows
        assert read_split(tmp_path / "folds", fold, "train") == [
            row for row in all_rows if row not in test_rows
        ]


def test_user_holdout_files(spark, tmp_path, rating_file):
    ratings.split_by_user(
        spark, rating_file, str(tmp_path / "holdout"), start=2, stop=3, limit=15
    )
    assert sorted(
        row[2] for row in read_split(tmp_path / "holdout", "2-3", "test")
    ) == list(range(13, 28))
    assert len(read_split(tmp_path / "holdout", "2-3", "train")) == 45


def test_hero_jobs(spark, tmp_path):
    files = {
        "network": "1 2 3\n1 2 \n2 1\n3\n4 1\nx 1\n",
        "names": '2 "B, THE"\n1 FIRST WORD\n1 "SECOND"\n2\n',
    }
    input_dir = write_files(tmp_path, files)
    paths = f"{input_dir}/network", f"{input_dir}/names"
    assert rows(heroes.find_most_connected(spark, *paths)) == [(1, "FIRST", 3)]
    least_connected = [
        (listing, *hero, 1)
        for listing in ("one", "fewest")
        for hero in [(1, 2, "B, THE"), (4, 2, None)]
    ]
    assert_same_rows(heroes.find_least_connected(spark, *paths), least_connected)


def test_name_with_unclosed_quote_ends_at_next_space(spark, tmp_path):
    input_dir = write_files(tmp_path, {"network": "1 2\n", "names": '1 "ABC DEF\n'})
    assert rows(
        heroes.find_most_connected(spark, f"{input_dir}/network", f"{input_dir}/names")
    ) == [(1, '"ABC', 1)]
