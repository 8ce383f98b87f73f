import pytest
from pyspark.sql import functions as F

from broadsheet.llm import skew
from tests.support import assert_same_rows, rows


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame with key 0 in a third of the rows and key 1 in a sixth."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE nullif(id, 5) END AS key"
    return spark.range(3000, numPartitions=10).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(lopsided, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    lookup_df = (
        lopsided.filter("key < 2000")
        .groupBy("key")
        .agg(F.count("*").alias("count"), F.max("id").alias("last"))
    )
    expected = rows(lopsided.join(lookup_df.drop("count"), "key", how))
    assert_same_rows(skew.skew_join(lopsided, lookup_df, ["key"], how), expected)


def test_hot_keys_are_spread_across_partitions(lopsided):
    joined_df = skew.skew_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(rows(partition_sizes_df, "count")) < (300,)
