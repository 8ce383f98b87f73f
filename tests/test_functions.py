import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.functions import dates, numbers, text
from broadsheet.functions.json_text import is_json_value
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.support import frame, rows

ALPHABET = "aAzZ09_ \t\n\r\x0b\x1c\x85  \u200b\u3000\u0301÷²'-,ŽčßİΣ𝒜🙂紙"


def evaluate_expression(spark, expression, values, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in rows(df.select(expression(F.col("value"))))]


def assert_expression_results(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


@pytest.mark.parametrize(
    ("expression", "in_python"),
    [
        (text.tokens_whitespace, str.split),
        (text.tokens_word, lambda line: re.findall(r"\w+", line.lower())),
        (text.tokens_initial, lambda line: re.findall(r"\w+(?:÷+\w+)*", line.lower())),
        (
            text.tokens_ascii,
            lambda line: re.split(
                "[ \t-\r]+", re.sub("[^a-zA-Z0-9 \t-\r]", "", line).lower()
            ),
        ),
        (
            lambda line: text.term_count(line, "aa"),
            lambda line: line.lower().count("aa"),
        ),
    ],
    ids=["whitespace", "word", "initial", "ascii", "term"],
)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(st.text(ALPHABET, max_size=25), min_size=60, max_size=60))
def test_text_functions_match_python_reference(session, expression, in_python, lines):
    assert evaluate_expression(session, expression, lines) == [
        in_python(line) for line in lines
    ]


def test_ascii_tokenizer_keeps_or_drops_empty_tokens(spark):
    assert_expression_results(
        spark, text.tokens_ascii, {"Kůň, OK ": ["k", "ok", ""], "": [""], None: None}
    )
    assert_expression_results(
        spark,
        lambda line: text.tokens_ascii(line, keep_empty=False),
        {" Kůň, OK ": ["k", "ok"]},
    )


def test_very_long_word_is_single_token(spark):
    assert evaluate_expression(
        spark, lambda line: F.size(text.tokens_initial(line)), ["a÷" * 200_000]
    ) == [1]


def test_term_count_treats_regex_metacharacters_as_literals(spark):
    assert_expression_results(
        spark,
        lambda line: text.term_count(line, "C++ (a.b)"),
        {"c++ (A.B) c+ (axb)": 1, "": 0, None: None},
    )


def test_parse_written_date(spark):
    expected = {
        "4. října 2024 6:55, aktualizováno 8:00": datetime(2024, 10, 4, 6, 55),
        "04. ŘÍJEN 2024 , x": datetime(2024, 10, 4),
        "31. března 2024 2:30": DST_GAP_TIMESTAMP,
        "29. února 2024 23:5": datetime(2024, 2, 29, 23, 5),
        "1. září 2020": datetime(2020, 9, 1),
    }
    out_of_range = [
        "30. února 2024",
        "1. ledna 2024 24:10",
        "1. ledna 2024 1:60",
        "0. ledna 2024",
        "1. ledna 0000",
    ]
    malformed = [
        "4. rijna 2024",
        "4.října 2024",
        "4. října 24",
        "4. října 2024 6",
        "včera",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        dates.parse_written_date,
        expected | dict.fromkeys(out_of_range + malformed),
    )


def test_parse_written_date_with_custom_month_names(spark):
    months = "jan feb mar apr may jun jul aug sep oct nov dec".split()
    assert_expression_results(
        spark,
        lambda value: dates.parse_written_date(value, months),
        {"2. Dec 2020": datetime(2020, 12, 2)},
    )


def test_iso_timestamp_and_compact_date_parsing_is_strict(spark):
    malformed = ["2024-01-01", "2024-01-01 00:00:00", "2024-01-01T00:00:00Z"]
    out_of_range = ["2023-02-29T00:00:00", "2024-01-01T00:00:60"]
    valid = {"2024-01-01T00:00:00.1234569": datetime(2024, 1, 1, microsecond=123456)}
    assert_expression_results(
        spark, dates.parse_iso_time, valid | dict.fromkeys(malformed + out_of_range)
    )
    assert_expression_results(
        spark,
        dates.parse_compact_day,
        {"20240229": date(2024, 2, 29), "20230229": None, "20240229\n": None},
    )


def test_timestamp_ntz_round_trips_through_utc_instant(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
        None,
    ]
    assert (
        evaluate_expression(
            spark,
            lambda ts: dates.instant_to_utc_ntz(dates.ntz_to_utc_instant(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_strict_number_parsing(spark):
    assert_expression_results(spark, numbers.strict_integer, {"+5": 5, "-007": -7})
    assert_expression_results(
        spark,
        numbers.strict_integer,
        dict.fromkeys([" 5", "5\n", "5.0", "1234567890", "NA"]),
    )
    assert_expression_results(
        spark,
        numbers.strict_id,
        {"007": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "-1": None},
    )
    assert_expression_results(
        spark,
        numbers.first_number,
        {"(1 234)": 1, "none": 0, "": 0, "2147483648": None, None: None},
    )


def test_rounding_to_cents_uses_shortest_decimal_representation(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e16: None,
        float("inf"): None,
        float("nan"): None,
    }
    assert_expression_results(spark, numbers.whole_cents, expected, "double")


def test_is_json_value_requires_single_complete_value(spark):
    valid = ['{"a":1,"a":2}', " [1, {}] ", "null", '"]"', json.dumps("\\")]
    # Synthetic, intentionally malformed JSON.
    invalid = [
        "",
        None,
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        '1,"a":2',
        "[1,]",
        "{'a':1}",
        "NaN",
        '"a\nb"',
        "01",
        "[1",
    ]
    assert_expression_results(
        spark, is_json_value, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )
