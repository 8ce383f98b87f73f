import pytest
from pyspark.errors import AnalysisException

from broadsheet.sources import text_files
from broadsheet.sources.formats import CSV
from broadsheet.sources.headed_csv import read_flights, read_sales
from broadsheet.sources.tables import table_from_columns, run_sql_with_views
from tests.odd_tables import SPECIAL_CHARS_TEXT, DST_GAP_TIMESTAMP
from tests.support import assert_same_rows, frame, rows, write_files


def test_csv_round_trip_preserves_special_chars_nulls_and_empty_strings(
    spark, tmp_path
):
    texts = [
        SPECIAL_CHARS_TEXT,
        "",
        None,
        " ",
        "a\rb",
        '""',
        "\\",
        "#x",
        "\x00",
        "NULL",
    ]
    records = [
        (n, text, DST_GAP_TIMESTAMP.replace(microsecond=n))
        for n, text in enumerate(texts)
    ]
    schema = "n int, text string, time timestamp_ntz"
    path = str(tmp_path / "csv")
    CSV.write(frame(spark, schema, records), path)
    assert_same_rows(CSV.read(spark, path, schema), records)


def test_write_fails_if_path_exists(spark, tmp_path):
    output_dir = write_files(tmp_path, {"precious.txt": "x"})
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        CSV.write(spark.range(1), output_dir)
    assert (tmp_path / "precious.txt").exists()


def test_read_delimited_tolerates_missing_extra_and_malformed_fields(spark, tmp_path):
    input_dir = write_files(tmp_path, {"items": "\ufeff1|a|surplus\r\n2\r\nx|c\r\n"})
    items_df = text_files.read_delimited(spark, input_dir, "id int, name string", "|")
    assert rows(items_df) == [(1, "a"), (2, None), (None, "c")]


def test_inferred_csv_supports_positional_column_names_and_sql(spark, tmp_path):
    prices_df = text_files.read_csv_inferred(
        spark, write_files(tmp_path, {"a": "1,2.5\n"}), ["id", "price"], header=False
    )
    assert prices_df.dtypes == [("id", "int"), ("price", "double")]
    names_df = table_from_columns(spark, id=[1], name=["x"])
    assert rows(
        run_sql_with_views(
            spark,
            "SELECT name, price FROM a JOIN b USING (id)",
            a=prices_df,
            b=names_df,
        )
    ) == [("x", 2.5)]


def test_count_lines_round_trip_preserves_special_chars(spark, tmp_path):
    counts = [("\ufeffa", 1), ("(a,1)", 2), ('"\\', 2**40)]
    text_files.write_count_lines(
        frame(spark, "word string, n bigint", counts), str(tmp_path / "counts")
    )
    assert_same_rows(
        text_files.read_count_lines(spark, str(tmp_path / "counts"), "word", "n"),
        counts,
    )


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.sql.files.openCostInBytes", 1)
    line_ranges = {"a": range(1, 5), "b": range(5, 400), "c": range(400, 410)}
    input_dir = write_files(
        tmp_path,
        {
            name: "".join(f"{n}\n" for n in line_range)
            for name, line_range in line_ranges.items()
        },
    )
    numbered_df = text_files.with_file_order_ids(
        text_files.read_lines(spark, input_dir), "number"
    )
    assert_same_rows(numbered_df, [(str(n), n) for n in range(1, 410)])


def test_file_order_ids_fill_nulls_and_preserve_existing_ids(spark, tmp_path):
    df = text_files.read_delimited(
        spark,
        write_files(tmp_path, {"a": "900,a\n,b\n500,c\n"}),
        "id long, name string",
    )
    assert_same_rows(
        text_files.with_file_order_ids(df, "id"), [(900, "a"), (902, "b"), (500, "c")]
    )


def test_read_flights_unions_files_by_column_name_and_assigns_ids(spark, tmp_path):
    common_header = "Month,DayofMonth,DayOfWeek,CRSDepTime,CRSArrTime,"
    common_header += "UniqueCarrier,CRSElapsedTime,Origin,Dest,Distance,Cancelled"
    values = "1,2,3,900,1000,AA,60,X,Y,100,0"
    files = {
        "2006.csv": f"Year,{common_header},ArrDelay,TailNum\n"
        + f"2006,{values},NA,N1\n" * 2,
        "2007.csv": f"ArrDelay,{common_header},Year\n5,{values},2007\n",
    }
    input_dir = write_files(tmp_path, files)
    flights_df = read_flights(spark, [f"{input_dir}/{name}" for name in files])
    expected = [(1, 2006, "NA"), (2, 2006, "NA"), (3, 2007, "5")]
    assert_same_rows(
        flights_df.select("flight_id", "flight_year", "arr_delay"), expected
    )


def test_read_sales_preserves_ids_and_requires_all_columns(spark, tmp_path):
    header = "\ufeffNo,TransactionDate,HouseAge,DistanceToMRT,NumberConvenienceStores,"
    header += "Latitude,Longitude,PriceOfUnitArea"
    input_dir = write_files(
        tmp_path,
        {"whole.csv": f"{header}\n7,2021.5,3,,2,1.5,2.5,40\n", "short.csv": "No\n1\n"},
    )
    assert rows(read_sales(spark, f"{input_dir}/whole.csv")) == [
        (7, 2021.5, 3.0, None, 2, 1.5, 2.5, 40.0)
    ]
    with pytest.raises(ValueError, match="transaction_date"):
        read_sales(spark, f"{input_dir}/short.csv")
