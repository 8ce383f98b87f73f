import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import sequence
from broadsheet.operators.ranking import sample_rows, train_test_split
from broadsheet.operators.splits import kfold_split, per_key_holdout
from tests.support import assert_same_rows, frame, rows

SCHEMA = "key string, at bigint, value int"


def generate_skewed_rows(num_rows):
    """Generate rows in widely spaced position clusters; about half share a hot key and a quarter have a null key."""
    rng = random.Random(1)
    positions = [rng.choice([-(2**40), 0, 2**50]) + 3 * n for n in range(num_rows)]
    return [
        (
            rng.choice(["hot", "hot", None, str(position % 40)]),
            position,
            rng.choice([None, *range(9)]),
        )
        for position in positions
    ]


@pytest.mark.parametrize("slice_rows", [10, 10_000])
def test_window_operators_match_python_reference(spark, configure, slice_rows):
    configure(sequence.SLICE_ROWS_SETTING, slice_rows)
    records = generate_skewed_rows(400)
    history = defaultdict(list)
    expected = []
    for key, position, value in sorted(records, key=lambda record: record[1]):
        prior_values = history[key]
        running_max = max(
            (prior for prior in prior_values if prior is not None), default=None
        )
        expected.append(
            (
                position,
                len(prior_values) + 1,
                prior_values[-1] if prior_values else None,
                running_max,
            )
        )
        prior_values.append(value)
    df = frame(spark, SCHEMA, records)
    result_dfs = [
        sequence.with_sequence_number(df, "result", "at", ["key"]),
        sequence.with_lag(df, "result", "value", "at", ["key"]),
        sequence.with_running_aggregate(
            df, "result", F.max, F.col("value"), "at", ["key"]
        ),
    ]
    for index, result_df in enumerate(result_dfs, 1):
        assert_same_rows(
            result_df.select("at", "result"), [(row[0], row[index]) for row in expected]
        )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure(sequence.SLICE_ROWS_SETTING, 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = sequence.with_sequence_number(
        frame(spark, SCHEMA, generate_skewed_rows(4000)), "number", "at", ["key"]
    )
    partition_ids = [
        partition_id
        for key, _, partition_id in rows(
            numbered_df.select("key", "number", F.spark_partition_id())
        )
        if key == "hot"
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_global_row_number_follows_composite_sort_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    records = generate_skewed_rows(500)
    sorted_records = sorted(
        records, key=lambda record: (record[0] is None, record[0] or "", record[1])
    )
    numbered_df = sequence.with_global_row_number(
        frame(spark, SCHEMA, records), [F.asc_nulls_last("key"), "at"]
    )
    assert_same_rows(
        numbered_df,
        [(*record, row_number) for row_number, record in enumerate(sorted_records, 1)],
    )


def test_out_of_order_uses_previous_row_and_late_filter_uses_running_max(spark):
    df = frame(spark, "at bigint, time int", enumerate([10, 5, 7, 7, None, 3]))
    assert rows(sequence.out_of_order(df, "time", "at")) == [(1, 5, 10)]
    assert rows(sequence.filter_late_rows(df, "time", "at"), "time") == [
        (5,),
        (7,),
        (7,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("size", "fold_sizes"), [(0, []), (3, [1, 1, 1]), (103, [21, 21, 21, 20, 20])]
)
def test_folds_are_contiguous_with_remainder_in_first_folds(
    spark, as_if_large, size, fold_sizes
):
    folds_df = kfold_split(
        frame(spark, "at bigint", [(n**3,) for n in range(size)]), "at"
    )
    folds = [fold for _, fold in sorted(rows(folds_df))]
    assert folds == [
        fold for fold, count in enumerate(fold_sizes, 1) for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("limit", "tested"), [(3, [0, 1, 2]), (0, [0, 1, 2, 4]), (9, [0, 1, 2, 4])]
)
def test_per_key_holdout_respects_global_limit(spark, limit, tested):
    split_df = per_key_holdout(
        frame(spark, "at bigint, user string", enumerate("aabab")),
        "user",
        "at",
        1,
        2,
        limit,
    )
    assert (
        sorted(position for position, _, is_test in rows(split_df) if is_test) == tested
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    ids_df = spark.range(1000)
    sample = rows(sample_rows(ids_df, "id", 25))
    assert [rank for _, rank in sample] == list(range(1, 26))
    assert rows(sample_rows(ids_df.repartition(3), "id", 25)) == sample
    assert (
        len(
            {row[0] for row in sample}
            & {row[0] for row in rows(sample_rows(ids_df, "id", 25, seed=43))}
        )
        < 5
    )
    assert sample_rows(spark.range(3), "id", 25).count() == 3


def test_split_holds_out_about_ten_percent_of_each_id_bucket(spark):
    split_df = train_test_split(spark.range(100_000), "id")
    for bucket_expr in ("id % 10", "id div 10000"):
        counts = rows(split_df.groupBy(F.expr(bucket_expr)).agg(F.count_if("is_test")))
        assert all(abs(test_count - 1000) <= 150 for _, test_count in counts)
