import math
from collections import defaultdict
from functools import partial
from statistics import fmean

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from broadsheet.jobs import models as jobs
from broadsheet.jobs.watch import watch_flights
from broadsheet.ml import classification, features
from broadsheet.ml.features import FeatureSpec
from broadsheet.ml.ratings import BiasModel
from broadsheet.ml.training import choose_partition_count
from broadsheet.plans.flights import (
    flight_delay_boosted_trees,
    flight_train_test_split,
    stream_flight_scoring,
)
from broadsheet.plans.ratings import rating_prediction
from broadsheet.sources.formats import CSV
from broadsheet.sources.tables import load_table
from tests import planted_tables
from tests.odd_tables import FLIGHTS
from tests.support import (
    assert_same_rows,
    frame,
    read_records,
    rows,
    get_sample_tables_dir,
    write_tables,
)


def assert_beats_majority_baseline(outcomes, reported_accuracy=None):
    outcomes = [
        (label, prediction)
        for label, prediction in outcomes
        if None not in (label, prediction)
    ]
    positive_rate = fmean(label for label, _ in outcomes)
    accuracy = fmean(label == prediction for label, prediction in outcomes)
    assert accuracy >= max(positive_rate, 1 - positive_rate) + 0.08
    assert reported_accuracy in (None, pytest.approx(accuracy))


@pytest.fixture(scope="module", params=["sample", "planted"])
def tables(request, session, tmp_path_factory):
    if request.param == "sample":
        return get_sample_tables_dir()
    return write_tables(tmp_path_factory.mktemp("planted"), **planted_tables.TABLES)


def test_price_tree_predicts_leaf_means_and_quarantines_invalid_sales(spark, tmp_path):
    sales_dir = str(tmp_path / "sales")
    CSV.write(
        frame(spark, "property_prices", planted_tables.TABLES["property_prices"]),
        sales_dir,
        header=True,
    )

    result = jobs.predict_prices(spark, sales_dir, str(tmp_path / "rejects")).collect()

    assert sorted(rows(spark.read.parquet(str(tmp_path / "rejects")), "sale_no")) == [
        (900,),
        (901,),
        (902,),
    ]
    assert sorted(row.sale_no for row in result) == list(range(600))
    train_rows, test_rows = (
        [row for row in result if row.is_test == flag] for flag in (False, True)
    )
    prices_by_leaf = defaultdict(list)
    for row in train_rows:
        prices_by_leaf[row.prediction].append(row.unit_price)
    assert len(prices_by_leaf) <= 32 and all(
        math.isclose(prediction, fmean(prices))
        for prediction, prices in prices_by_leaf.items()
    )
    mae = fmean(abs(row.prediction - row.unit_price) for row in test_rows)
    train_mean = fmean(r.unit_price for r in train_rows)
    assert result[0].test_mae == pytest.approx(mae)
    assert mae < 0.7 * fmean(abs(train_mean - row.unit_price) for row in test_rows)


def test_delay_classifier_trained_on_csv_beats_baseline(spark, tables, tmp_path):
    CSV.write(
        load_table(spark, tables, "flights"), str(tmp_path / "flights"), header=True
    )
    test_rows = (
        jobs.predict_delays(spark, [str(tmp_path / "flights")])
        .filter("is_test")
        .collect()
    )
    assert {row.model for row in test_rows} == {"logistic"}
    assert_beats_majority_baseline(
        [(row.label, row.prediction) for row in test_rows], test_rows[0].accuracy
    )


def test_boosted_trees_beat_baseline_on_delays(spark, tables):
    test_rows = flight_delay_boosted_trees(spark, tables).filter("is_test").collect()
    assert_beats_majority_baseline(
        [(row.label, row.prediction) for row in test_rows], test_rows[0].accuracy
    )


def test_saved_model_scores_all_flights_after_training_period(spark, tables):
    scored_rows = stream_flight_scoring(spark, tables).collect()
    expected_ids = [
        row["flight_id"]
        for row in read_records(tables, "flights")
        if (row["flight_year"] or 0) >= 2008
    ]
    assert sorted(row.flight_id for row in scored_rows) == sorted(expected_ids)
    assert all(
        row.prediction == (None if row.late_chance is None else row.late_chance > 0.5)
        for row in scored_rows
    )
    assert_beats_majority_baseline((row.label, row.prediction) for row in scored_rows)


def test_scoring_resumes_and_returns_null_probability_for_unencodable_flights(
    spark, tmp_path
):
    CSV.write(
        frame(spark, "flights", FLIGHTS[:2]), str(tmp_path / "earlier"), header=True
    )
    jobs.train_delay_model(spark, str(tmp_path / "model"), [str(tmp_path / "earlier")])
    for batch in (FLIGHTS[:4], FLIGHTS[4:]):
        frame(spark, "flights", batch).write.parquet(
            str(tmp_path / "flights.parquet"), mode="append"
        )
        scored_df = watch_flights(
            spark,
            str(tmp_path),
            str(tmp_path / "model"),
            str(tmp_path / "scores"),
            once=True,
        )
    assert sorted(rows(scored_df, "flight_id")) == [flight[:1] for flight in FLIGHTS]
    assert_same_rows(
        scored_df.dropna(subset="late_chance"), [(1, 1, 0.5, 0), (2, 0, 0.5, 0)]
    )


def test_flight_split_holds_out_ten_percent(spark, tables):
    flags = [is_test for _, is_test in rows(flight_train_test_split(spark, tables))]
    assert abs(sum(flags) - len(flags) / 10) <= 1.5 * math.sqrt(len(flags))


def test_falls_back_to_boosted_trees_when_not_linearly_separable(spark):
    examples = [
        (n, n % 2, "ab"[n // 2 % 2], (n + n // 2) % 2, n >= 360) for n in range(400)
    ]
    examples += [(500 + n, 0, "a", 0, False) for n in range(20)] + [
        (999, 0, "only held out", 0, True)
    ]
    split_df = frame(
        spark, "id bigint, x int, kind string, label int, is_test boolean", examples
    )
    fit_fallback = partial(classification.fit_boosted_trees, trees=2)
    result_df = classification.classify_with_fallback(
        split_df, FeatureSpec(("x", "kind"), ("kind",)), "id", 0.8, fit_fallback
    )
    assert rows(
        result_df.filter("id >= 399 AND is_test"),
        "id",
        "prediction",
        "model",
        "accuracy",
    ) == [
        (399, 0, "boosted", 1.0),
        (999, None, "boosted", 1.0),
    ]


def test_logistic_model_predicts_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    train_df = frame(
        spark, "x int, label int", [(0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]
    )
    model = classification.fit_logistic(train_df, FeatureSpec(("x",)))
    assert set(
        rows(classification.predict(model, train_df.repartition(2)), "x", "prediction")
    ) == {(0, 0), (1, 1)}


def test_feature_vectors_support_high_cardinality_categories(spark):
    df = spark.range(120_000).select(
        "id", F.lpad(F.col("id").cast("string"), 6, "0").alias("name")
    )
    vectors_df = features.build_feature_vectors(
        df, FeatureSpec(("name",), ("name",))
    ).filter("id IN (7, 119999)")
    actual_df = vectors_df.select(*features.sparse_vector_columns("features"))
    assert_same_rows(actual_df, [(119_999, [7], [1.0]), (119_999, [], [])])


def test_boosted_trees_support_unique_category_per_row(spark, tmp_path):
    flights = [
        (n, 2006, 1, 2, 3, 900, 1000, "AA", "60", f"O{n}", "D", 100, 0, str(n % 2))
        for n in range(30)
    ]
    predictions_df = flight_delay_boosted_trees(
        spark, write_tables(tmp_path, flights=flights)
    )
    assert sorted(rows(predictions_df, "flight_id")) == [(n,) for n in range(30)]


@pytest.mark.parametrize(
    ("size", "partitions"), [(100, 1), (70_000, 3), (7_000_000, 24), (42_000_000, 96)]
)
def test_training_partition_count_scales_with_row_count(
    spark, configure, size, partitions
):
    configure("spark.sql.shuffle.partitions", 200)
    assert choose_partition_count(spark.range(size)) == partitions


def test_bias_model_beats_movie_mean_baseline_on_first_fold(spark, tables):
    ratings = sorted(read_records(tables, "ratings"), key=lambda row: row["line_no"])
    fold_size = math.ceil(len(ratings) / 5)
    test_rows, train_rows = (
        [
            row
            for row in split
            if None not in (row["user_id"], row["movie_id"])
            and row["rating"] in range(1, 6)
        ]
        for split in (ratings[:fold_size], ratings[fold_size:])
    )
    ratings_by_movie = defaultdict(list)
    global_mean = fmean(row["rating"] for row in train_rows)
    for row in train_rows:
        ratings_by_movie[row["movie_id"]].append(row["rating"])
    movie_means = {
        movie_id: fmean(values) for movie_id, values in ratings_by_movie.items()
    }
    baseline_mse = fmean(
        (movie_means.get(row["movie_id"], global_mean) - row["rating"]) ** 2
        for row in test_rows
    )

    result = rating_prediction(spark, tables).collect()

    assert sorted(row.line_no for row in result) == [
        row["line_no"] for row in test_rows
    ]
    assert all(1 <= row.prediction <= 5 for row in result)
    assert (
        math.sqrt(
            fmean((row.prediction - row.rating) ** 2 for row in result) / baseline_mse
        )
        <= 0.97
    )


def test_predicts_global_mean_for_unseen_users_and_movies(spark):
    schema = "user_id bigint, movie_id bigint, rating int"
    model = BiasModel.fit(frame(spark, schema, [(1, 1, 5), (2, 2, 2)]))
    assert rows(model.predict(frame(spark, schema, [(9, 9)])), "prediction") == [(3.5,)]
