import re

from broadsheet.llm import queries
from broadsheet.llm.line_dedup import drop_common_lines
from tests.llm.corpus import TEXT_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    rows,
    get_sample_tables_dir,
)


def test_query_matches_sql(spark):
    assert_matches_sql(
        queries.line_dedup(spark, get_sample_tables_dir()),
        queries.CLEANED_LINES_SQL,
        get_sample_tables_dir(),
    )


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_ascii_whitespace(spark):
    docs = [
        (1, " Menu\r\nČAJ\n\nown\nown"),
        (2, "keep \n\x0bMENU\t\nčaj\n\n\u00a0menu"),
        (3, "Čaj\nmenu\n"),
    ]
    cleaned = drop_common_lines(frame(spark, TEXT_SCHEMA, docs), min_documents=2)
    assert_same_rows(
        cleaned,
        [(1, "\nown\nown", 5, 2), (2, "keep \nčaj\n\n\u00a0menu", 5, 1), (3, "", 3, 2)],
    )


def test_threshold_counts_distinct_documents_not_rows_or_lines(spark):
    docs = [
        (1, "a\na\nb"),
        (1, "a\na\nb"),
        (1, "b\nc"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (3, ""),
    ]
    expected = (
        [(1, "a\na", 3, 1)] * 2
        + [(1, "c", 2, 1)]
        + [(None, "", 1, 1)] * 2
        + [(2, "", 1, 0), (3, "", 1, 0)]
    )
    assert_same_rows(
        drop_common_lines(frame(spark, TEXT_SCHEMA, docs), min_documents=2), expected
    )
    assert set(
        rows(
            drop_common_lines(frame(spark, TEXT_SCHEMA, docs), min_documents=3),
            "n_dropped",
        )
    ) == {(0,)}


def test_preserves_line_order_in_long_documents(spark):
    lines = [str(i) for i in range(100_000)]
    docs = frame(
        spark, TEXT_SCHEMA, [(1, "\n".join(lines)), (2, "\n".join(lines[::2]))]
    )
    assert dict(rows(drop_common_lines(docs, 2), "doc_id", "text")) == {
        1: "\n".join(lines[1::2]),
        2: "",
    }


def test_preserves_extra_columns_and_handles_empty_input(spark):
    schema = f"{TEXT_SCHEMA}, row int, document int, positions int, lines int, n_lines string"
    docs = frame(spark, schema, [(1, "a\nb", 1, 2, 3, 4, "old")])
    assert rows(drop_common_lines(docs)) == [(1, "a\nb", 1, 2, 3, 4, 2, 0)]
    assert rows(drop_common_lines(docs.limit(0))) == []


def test_query_plan_has_no_python_udfs(spark, capsys):
    drop_common_lines(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
