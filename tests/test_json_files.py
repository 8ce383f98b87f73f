"""Test that JSON reads return the same rows, or fail, regardless of how files are split across tasks."""

import json
import random

import pytest
from pyspark.errors import AnalysisException

from broadsheet.jobs import corpus as jobs
from broadsheet.schemas import ARTICLE_FIELDS, ARTICLE_RECORD_SCHEMA, TABLE_SCHEMAS
from broadsheet.sources import json_segments
from broadsheet.sources.article_store import ArticleStore
from broadsheet.sources.json_audit import audit_json_files
from broadsheet.sources.json_files import read_json_records, write_json_arrays
from tests.odd_tables import ARTICLES, SPECIAL_CHARS_TEXT
from tests.support import assert_same_rows, frame, rows, write_files

JSON_SPECIAL_CHARS_TEXT = SPECIAL_CHARS_TEXT + '}{"\\"}\\\\}],[\n}'
RECORDS = [
    {
        "title": JSON_SPECIAL_CHARS_TEXT * (n % 4),
        "img_count": n,
        "extra": [{"nested": {}}, {}],
    }
    for n in range(1, 31)
]


@pytest.fixture(params=[2**27, 211], ids=["whole files", "tiny splits"])
def split_size(request, configure):
    configure("spark.sql.files.maxPartitionBytes", request.param)
    configure("spark.sql.files.maxPartitionNum", 6)


def serialize_article(article, **json_options):
    record = dict(zip(ARTICLE_FIELDS, article[1:]))
    return json.dumps(
        record, ensure_ascii=False, default=lambda ts: ts.isoformat(), **json_options
    )


def article_count(spark, path):
    return (
        jobs.report_corpus(spark, str(path))
        .filter("metric = 'articles'")
        .first()
        .amount
    )


def test_json_array_files_are_valid_and_round_trip(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    export_dir = tmp_path / "export"
    write_json_arrays(
        frame(spark, "articles", ARTICLES).repartition(8, "img_count"), str(export_dir)
    )
    assert sum(
        len(json.loads(file.read_bytes())) for file in export_dir.glob("part-*")
    ) == len(ARTICLES)
    assert_same_rows(
        read_json_records(spark, str(export_dir), TABLE_SCHEMAS["articles"]), ARTICLES
    )


def test_reads_all_records_in_order_for_every_layout(spark, tmp_path, split_size):
    lines = [json.dumps(record, ensure_ascii=False) for record in RECORDS]
    files = {
        "a compact.json": json.dumps(RECORDS, separators=(",", ":")),
        "a!indented.json": "\ufeff" + json.dumps(RECORDS, indent=4) + "\n",
        "b-tabs.json": json.dumps(RECORDS, indent="\t").replace("\n", "\r\n"),
        "c-mixed.json": f"[\n{json.dumps(RECORDS[0], indent=4)},\n"
        + ",\n".join(lines[1:])
        + "]",
        "d/lines.json": "\n".join(lines) + "\n",
        "empty.json": " [ ]\n",
        "č-dump.json": "\ufeff" + "".join(lines),
    }
    (tmp_path / "d").mkdir()
    records_df = read_json_records(
        spark, write_files(tmp_path, files), "title string, img_count int", "number"
    )
    expected = [
        (record["title"], record["img_count"], n)
        for n, record in enumerate(RECORDS * 6, 1)
    ]
    assert_same_rows(records_df, expected)


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("[", ""),
        ("[", ","),
        ("[", ',{"title":"x"'),
        ("[", "]{}"),
        ("[", "][]"),
        ("[", ",5]"),
        ("[", "{}]"),
        ("", ""),
    ],
)
def test_malformed_export_raises(spark, tmp_path, split_size, start, end):
    # Intentionally malformed.
    input_dir = write_files(
        tmp_path, {"cut.json": start + json.dumps(RECORDS)[1:-1] + end}
    )
    with pytest.raises(Exception, match="not a whole JSON array"):
        read_json_records(spark, input_dir, ARTICLE_RECORD_SCHEMA).count()


def test_dump_missing_final_brace_raises(spark, tmp_path, split_size):
    # Intentionally truncated.
    input_dir = write_files(
        tmp_path, {"cut.json": "".join(map(json.dumps, RECORDS))[:-1]}
    )
    with pytest.raises(Exception, match="not a whole JSON array"):
        read_json_records(spark, input_dir, ARTICLE_RECORD_SCHEMA).count()


def test_single_dump_file_is_split_across_partitions_and_loaded_for_reports(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 211)
    text = "".join(serialize_article(article, indent=4) for article in ARTICLES * 3)
    dump_dir = write_files(tmp_path / "dump", {"articles.json": text + "\n"})
    assert (
        read_json_records(spark, dump_dir, ARTICLE_RECORD_SCHEMA).rdd.getNumPartitions()
        > 20
    )
    assert_same_rows(
        jobs.load_dump(spark, dump_dir, str(tmp_path / "table")),
        [article[1:] for article in ARTICLES * 3],
    )
    configure("spark.sql.files.maxPartitionBytes", 2**27)
    assert article_count(spark, tmp_path / "table") == 3 * len(ARTICLES)


def test_store_articles_is_idempotent(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    store_dir = str(tmp_path / "store")
    write_json_arrays(frame(spark, "articles", ARTICLES), export_dir)
    for _ in range(2):
        jobs.store_articles(spark, export_dir, store_dir)
    assert_same_rows(ArticleStore(spark, store_dir).read(), ARTICLES)
    assert sorted(rows(ArticleStore(spark, store_dir).read(2022), "article_id")) == [
        (1,),
        (9,),
        (2**40,),
    ]
    assert article_count(spark, store_dir) == len(ARTICLES)


def test_export_without_ids_is_numbered_stored_and_published_in_order(spark, tmp_path):
    dated_record = '{"title": "b", "formatted_created_date": "2021-05-01T00:00:00"}'
    export_dir = write_files(
        tmp_path / "export",
        {"1.json": f'[{{"title": "c"}}, {dated_record}]', "2.json": '[{"title": "c"}]'},
    )
    for attempt in ("first", "second"):
        published_df = jobs.store_and_publish(
            spark, export_dir, str(tmp_path / "store"), str(tmp_path / attempt)
        )
        assert sorted(rows(published_df, "record_no", "pub_year")) == [
            (1, None),
            (2, 2021),
            (3, None),
        ]
        lines = "".join(
            file.read_text() for file in sorted(tmp_path.glob(f"{attempt}/part-*"))
        ).splitlines()
        assert [json.loads(line)["title"] for line in lines] == ["c", "b", "c"]
    conflicting_export_dir = write_files(
        tmp_path / "other", {"1.json": '[{"title": "new"}]'}
    )
    with pytest.raises(Exception, match="another article is stored under the id 1"):
        jobs.store_articles(spark, conflicting_export_dir, str(tmp_path / "store"))


def test_reports_reject_non_article_input(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "version=0"))
    with pytest.raises(ValueError, match="does not hold articles"):
        article_count(spark, tmp_path)
    with pytest.raises(AnalysisException, match="title"):
        article_count(spark, tmp_path / "version=0")


def test_audit(spark, tmp_path, split_size):
    # Synthetic files; most are intentionally malformed.
    cases = {
        "a b+č.json": (' [{"a":"]"}, [{},{}], "{", null, {}]\n', "ok", 5),
        "long.json": (json.dumps(RECORDS), "ok", 30),
        "none.json": ("[ ]", "ok", 0),
        "object.json": (json.dumps({"all": RECORDS}), "not_a_list", None),
        "dump.json": ("".join(map(json.dumps, RECORDS)), "malformed", None),
        "joined.json": ("[1][2]", "malformed", None),
        "cut.json": ("[1,", "malformed", None),
        "nan.json": ("[NaN]", "malformed", None),
        "too deep.json": ("[" * 1100 + "]" * 1100, "malformed", None),
        "empty.json": ("", "malformed", None),
    }
    input_dir = write_files(
        tmp_path, {name: case[0] for name, case in cases.items()} | {"_SUCCESS": ""}
    )
    assert_same_rows(
        audit_json_files(spark, input_dir),
        [(name, *case[1:]) for name, case in cases.items()],
    )


def test_oversized_unclosed_object_is_not_reassembled(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 999)
    monkeypatch.setattr(json_segments, "MAX_SEGMENT_BYTES", 2000)
    # The unmatched opening brace is intentional.
    input_dir = write_files(tmp_path, {"open.json": "{" + json.dumps(RECORDS)})
    assert rows(json_segments.read_json_segments(spark, input_dir), "text") == [(None,)]
    assert rows(audit_json_files(spark, input_dir)) == [
        ("open.json", "malformed", None)
    ]


def test_audit_of_missing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        audit_json_files(spark, str(tmp_path / "missing"))


def test_audit_across_splits_matches_whole_file_parsing(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 7)
    configure("spark.sql.files.maxPartitionNum", 6)
    rng = random.Random(0)

    def generate_json_value(depth):
        children = (
            [generate_json_value(depth - 1) for _ in range(rng.randrange(4))]
            if depth
            else []
        )
        return rng.choice(
            [
                children,
                children,
                dict(zip('a}"', children)),
                {},
                rng.choice([None, -1.5, 'č"}\\', "{["]),
            ]
        )

    files, expected = {}, []
    for file_no in range(300):
        text = json.dumps(generate_json_value(3), ensure_ascii=False)
        offset = rng.randrange(len(text) + 1)
        # Intentionally corrupt about half of the files.
        files[str(file_no)] = (
            text[:offset]
            + rng.choice([*',]x"{}', *[""] * 9])
            + text[offset + (file_no % 5 == 0) :]
        )
        try:
            parsed = json.loads(files[str(file_no)])
            expected.append(
                ("ok", len(parsed))
                if isinstance(parsed, list)
                else ("not_a_list", None)
            )
        except ValueError:
            expected.append(("malformed", None))
    audit_df = audit_json_files(spark, write_files(tmp_path, files))
    assert_same_rows(
        audit_df, [(name, *result) for name, result in zip(files, expected)]
    )
