import pickle

from pyspark.sql import functions as F

from broadsheet.console import print_rows
from tests.support import frame


def test_large_result_transfer_size_is_a_fraction_of_printed_size(
    spark, capsys, monkeypatch
):
    input_df = (
        spark.range(100_000, numPartitions=3)
        .select(F.lit("č").alias("initial"), "id")
        .orderBy(F.desc("id"))
    )
    original_to_local_iterator = type(input_df).toLocalIterator
    serialized_sizes = []

    def spy_to_local_iterator(df):
        for row in original_to_local_iterator(df):
            serialized_sizes.append(len(pickle.dumps(tuple(row))))
            yield row

    monkeypatch.setattr(type(input_df), "toLocalIterator", spy_to_local_iterator)
    print_rows(input_df)

    output = capsys.readouterr().out
    assert output.splitlines() == [
        "|initial|id|",
        *(f"|č|{row_id}|" for row_id in reversed(range(100_000))),
    ]
    assert 0 < sum(serialized_sizes) < len(output) / 4


def test_edge_case_values_print_on_one_line_each(spark, capsys):
    # The last value is deliberately invalid UTF-8.
    input_df = frame(spark, "raw binary", [(b"a\r\nb",), (None,), (b"",), (b"c\xff",)])
    print_rows(input_df.select(F.col("raw").cast("string")))
    assert capsys.readouterr().out == "|raw|\n|a\\r\\nb|\n|NULL|\n||\n|c�|\n"
