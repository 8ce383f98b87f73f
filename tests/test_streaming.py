"""Streaming jobs must match the batch result regardless of micro-batch boundaries and restarts."""

import json
import os
import random
from datetime import datetime, timedelta, timezone
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from broadsheet.console import print_batch
from broadsheet.jobs import watch
from broadsheet.operators.messages import decode_articles
from broadsheet.plans import graph_writes, streams
from broadsheet.sources.graph_store import load_graph
from broadsheet.sources.tables import stream_table
from broadsheet.streaming import feed, sources, words
from broadsheet.streaming.graph import GraphUpdates
from broadsheet.streaming.monitor import ArticleMonitor
from tests import odd_tables
from tests.odd_tables import DST_GAP_TIMESTAMP, make_message
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    frame,
    rows,
    write_files,
    write_tables,
)


@pytest.fixture(autouse=True)
def two_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 2)


def append_records(tables_dir, table, records):
    table_dir = tables_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def uncommit_last_batch(job_dir):
    """Delete the last checkpoint commit to simulate a crash after the output was written, forcing a batch replay."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_incrementally(job, tmp_path, table, cuts):
    """Split an edge-case table at `cuts` and restart the job for each chunk, replaying the second one."""
    records = odd_tables.TABLES[table]
    for chunk_index, (start, end) in enumerate(zip([0, *cuts], [*cuts, None])):
        append_records(tmp_path / "tables", table, records[start:end])
        result = job.run(stream_table(job.spark, str(tmp_path / "tables"), table))
        if chunk_index == 1:
            uncommit_last_batch(tmp_path / "job")
    return result


CASES = [
    (words.SlidingWordCounts, "text_lines", streams.SLIDING_WORD_COUNTS_SQL),
    (words.ClosedWindowTopWords, "text_lines", streams.CLOSED_WINDOW_TOP_WORDS_SQL),
    (feed.DecodeFeed, "article_feed", streams.DECODED_FEED_SQL),
    (feed.BusyArticles, "article_feed", streams.HIGH_COMMENT_ARTICLES_SQL),
    (feed.OutOfOrderArticles, "article_feed", streams.OUT_OF_ORDER_MESSAGES_SQL),
    (feed.LateArticles, "article_feed", streams.LATE_MESSAGES_SQL),
    (feed.KeywordWindows, "article_feed", streams.KEYWORD_WINDOWS_SQL),
    (feed.LatestArticles, "article_feed", streams.LATEST_ARTICLES_SQL),
    (ArticleMonitor, "article_feed", streams.MONITOR_SUMMARY_SQL),
]


@pytest.mark.parametrize(
    ("job", "table", "sql"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_matches_batch_sql_across_restarts_and_replays(
    spark, tmp_path, job, table, sql
):
    result = run_incrementally(
        job(spark, str(tmp_path / "job")), tmp_path, table, cuts=[1, 6]
    )
    assert_matches_sql(
        result.withColumnRenamed("mentions", "war_mentions"),
        sql,
        str(tmp_path / "tables"),
    )


def test_graph_requests_apply_exactly_once_across_batches_and_replays(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        graph_nodes=odd_tables.GRAPH_NODES,
        graph_edges=odd_tables.GRAPH_EDGES,
    )
    job = GraphUpdates(spark, str(tmp_path / "job"), load_graph(spark, tables_dir))
    result = run_incrementally(job, tmp_path, "graph_requests", cuts=[2, 8])
    assert_matches_sql(result, graph_writes.COUNTED_VIEWS_SQL, tables_dir)
    edge_ids = rows(job.current().graph.edges, "edge_id")
    assert len(set(edge_ids)) == len(edge_ids)


def test_bulk_graph_updates_match_sequential_updates(spark, tmp_path):
    rng = random.Random(1)
    node_ids = [None, *range(1, 25)]
    kinds = rng.choices(["create", "view", "set"], [1, 8, 1], k=400)
    requests = [
        (i, DST_GAP_TIMESTAMP, kind, rng.choice(node_ids[:9]), rng.choice(node_ids))
        for i, kind in enumerate(kinds)
    ]
    tables_dir = write_tables(
        tmp_path, graph_nodes=odd_tables.GRAPH_NODES, graph_edges=odd_tables.GRAPH_EDGES
    )
    job = GraphUpdates(spark, str(tmp_path / "job"), load_graph(spark, tables_dir))
    labels = dict(rows(job.base.nodes, "node_id", "labels"))
    expected_edges = [
        list(edge)
        for edge in rows(job.base.edges_of("Viewed"), "src", "dst", "view_count")
    ]
    for _, _, kind, person_id, movie_id in requests:
        if kind == "create" and movie_id is not None:
            labels.setdefault(movie_id, ["Movie"])
        elif (
            kind == "view"
            and "Person" in labels.get(person_id, [])
            and "Movie" in labels.get(movie_id, [])
        ):
            if not any(edge[:2] == [person_id, movie_id] for edge in expected_edges):
                expected_edges.append([person_id, movie_id, 0])
            for edge in expected_edges:
                if edge[:2] == [person_id, movie_id] and edge[2] is not None:
                    edge[2] += 1

    for chunk in (requests[:150], requests[100:]):
        append_records(tmp_path, "graph_requests", chunk)
        watch.watch_graph_requests(spark, tables_dir, job.folder, once=True)

    assert_same_rows(
        job.current().graph.edges_of("Viewed").select("src", "dst", "view_count"),
        expected_edges,
    )


def test_out_of_order_offsets_fail_order_dependent_job(spark, tmp_path):
    append_records(
        tmp_path, "article_feed", [(0, 5, DST_GAP_TIMESTAMP, make_message(1))]
    )
    watch.watch_feed(spark, str(tmp_path), str(tmp_path / "job"), job="late", once=True)
    append_records(
        tmp_path, "article_feed", [(0, 4, DST_GAP_TIMESTAMP, make_message(2))]
    )
    with pytest.raises(StreamingQueryException, match="out of offset order"):
        watch.watch_feed(
            spark, str(tmp_path), str(tmp_path / "job"), job="late", once=True
        )


def test_files_per_batch_splits_backlog_into_micro_batches(spark, tmp_path):
    for line in odd_tables.TEXT_LINES[:3]:
        append_records(tmp_path, "text_lines", [line])
    counts = watch.watch_word_windows(
        spark, str(tmp_path), str(tmp_path / "job"), files_per_batch=2, once=True
    )
    assert_matches_sql(counts, streams.SLIDING_WORD_COUNTS_SQL, str(tmp_path))
    assert len(list(tmp_path.glob("job/counts/version=*"))) == 2


def test_running_word_counts_are_printed_after_each_file(spark, tmp_path, capsys):
    long_word = "x" * 40
    text_dir = write_files(
        tmp_path / "text", {"1.txt": f"b A {long_word}\n", "2.txt": "Ať, ok \n"}
    )
    watch.watch_words(spark, text_dir, str(tmp_path / "job"), once=True)
    assert capsys.readouterr().out.count("occurrences") == 2
    uncommit_last_batch(tmp_path / "job")
    write_files(tmp_path / "text", {"3.txt": "b a\n"})
    counts = watch.watch_words(spark, text_dir, str(tmp_path / "job"), once=True)
    expected = [("a", 3), ("b", 2), ("", 1), ("ok", 1), (long_word, 1)]
    assert_same_rows(counts, expected)
    printed = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert printed[-5:] == [word for word, _ in expected]


def test_running_initials_emits_one_count_per_word(spark, tmp_path):
    job = words.RunningInitials(spark, str(tmp_path / "job"), run_length=2)
    for i, line in enumerate(["a b a", "a c Aa ab ac", "b"]):
        emitted = job.run(
            sources.stream_lines(
                spark, write_files(tmp_path / "text", {f"{i}.txt": line})
            )
        )
        uncommit_last_batch(tmp_path / "job")
    assert_same_rows(
        emitted, [("a", n) for n in range(1, 7)] + [("b", 1), ("b", 2), ("c", 1)]
    )


def test_closed_windows_are_evicted_from_state(spark, tmp_path):
    append_records(
        tmp_path,
        "text_lines",
        [
            (1, "f", DST_GAP_TIMESTAMP, "a b c"),
            (2, "f", DST_GAP_TIMESTAMP + timedelta(hours=1), "d"),
        ],
    )
    job = words.ClosedWindowTopWords(spark, str(tmp_path / "job"))
    query = job.start(stream_table(spark, str(tmp_path), "text_lines"))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_articles_for_closed_keyword_windows_are_dropped(spark, tmp_path):
    job = feed.EvictingKeywordWindows(spark, str(tmp_path / "job"))
    for minutes in ([0, 20], [0, 15, 30]):
        payloads = [make_message(minute, content="válka") for minute in minutes]
        append_records(
            tmp_path,
            "article_feed",
            [(0, 0, DST_GAP_TIMESTAMP, payload) for payload in payloads],
        )
        windows = job.run(stream_table(spark, str(tmp_path), "article_feed"))
    window_starts = [
        DST_GAP_TIMESTAMP + timedelta(minutes=minute, seconds=-10 * n)
        for minute in (0, 15)
        for n in range(6)
    ]
    assert_same_rows(
        windows,
        [(start, start + timedelta(minutes=1), 1, 1) for start in window_starts],
    )


def test_invalid_messages_are_quarantined_with_their_payload(spark, tmp_path):
    append_records(
        tmp_path,
        "article_feed",
        [(0, 1, DST_GAP_TIMESTAMP, "{}"), (0, 2, DST_GAP_TIMESTAMP, "not json")],
    )
    job = feed.DecodeFeed(spark, str(tmp_path / "job"))
    job.run(stream_table(spark, str(tmp_path), "article_feed"))
    assert rows(job.quarantine()) == [(0, 2, "not json")]
    assert rows(job.articles()) == [(0, 1, *[None] * 7)]


def test_only_json_objects_matching_schema_are_valid(spark):
    # Synthetic payloads; the second and third lists are intentionally invalid.
    valid = [
        {},
        {"Title": 5},
        {"category": []},
        {"category": [None]},
        {"img_count": -(2**31)},
        {"x": {"title": 1}},
    ]
    type_mismatches = [
        *({"title": value} for value in (5, True, ["a"], {})),
        *({"category": value} for value in ("a", ["a", 1], [["a"]])),
        *({"img_count": value} for value in ("5", 1.5, 1.0, 2**31, 10**40, True)),
        *(
            {"formatted_created_date": value}
            for value in ("2024-02-30T00:00:00", "2024-01-01", "", 5)
        ),
    ]
    non_objects = [None, "", "null", "[{}]", "{}{}", "{} x", "{'title':'x'}"]
    expected = dict.fromkeys(map(json.dumps, valid), True)
    expected |= dict.fromkeys([*map(json.dumps, type_mismatches), *non_objects], False)
    decoded = decode_articles(
        frame(spark, "payload string", [(payload,) for payload in expected])
    )
    assert dict(rows(decoded, "payload", "is_valid")) == expected


def test_lines_without_event_time_are_windowed_by_processing_time(spark, tmp_path):
    lines = sources.with_processing_time(
        sources.stream_lines(spark, write_files(tmp_path / "text", {"1.txt": "a a"}))
    )
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    first, second = sorted(
        rows(words.SlidingWordCounts(spark, str(tmp_path / "job")).run(lines))
    )
    assert first[3] == second[3] == 2 and second[0] - first[0] == timedelta(seconds=15)
    assert start_time < first[2] and second[0] <= datetime.now(timezone.utc).replace(
        tzinfo=None
    )


def test_window_plan_builds_on_socket_source_without_connecting(spark):
    lines = sources.with_processing_time(
        sources.stream_socket(spark, "localhost", 9999)
    )
    windows = words.SlidingWordCounts(spark, "unused").transform(lines)
    assert windows.isStreaming and windows.columns == [
        "window_start",
        "word",
        "window_end",
        "occurrences",
    ]


def test_kafka_source_starts_at_latest_offsets():
    mock_spark = MagicMock()
    sources.stream_kafka(mock_spark, "broker.example:9092", "articles")
    mock_spark.readStream.format.assert_called_once_with("kafka")
    options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "articles",
        "startingOffsets": "latest",
    }
    mock_spark.readStream.format.return_value.options.assert_called_once_with(**options)


def test_watch_topic_runs_feed_job_on_kafka_records(spark, tmp_path, monkeypatch):
    lines = sources.stream_lines(
        spark,
        write_files(
            tmp_path / "topic", {"1.txt": make_message(0, discussion_count=101)}
        ),
    )
    records = lines.selectExpr(
        "binary(line) AS value", "3 AS partition", "9L AS offset", "now() AS timestamp"
    )
    monkeypatch.setattr(watch, "stream_kafka", lambda *_: records)
    result = watch.watch_topic(
        spark,
        "broker.example:9092",
        "articles",
        str(tmp_path / "job"),
        job="busy",
        once=True,
    )
    assert rows(result) == [(3, 9, "t0", 101)]


def test_kafka_records_are_converted_to_feed_messages(spark):
    arrival_time = DST_GAP_TIMESTAMP.replace(tzinfo=timezone.utc)
    records = [(1, 7, arrival_time, "č".encode()), (1, 8, arrival_time, b"\xff")]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages = sources.to_feed_messages(frame(spark, schema, records))
    assert rows(messages) == [
        (1, 7, DST_GAP_TIMESTAMP, "č"),
        (1, 8, DST_GAP_TIMESTAMP, None),
    ]


def test_print_batch_prints_stream_without_truncation(spark, tmp_path, capsys):
    lines = sources.stream_lines(
        spark, write_files(tmp_path, {"1.txt": f"a\n{'b' * 99}\n"})
    )
    lines.writeStream.foreachBatch(print_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert capsys.readouterr().out == f"Batch 1\n|line|\n|a|\n|{'b' * 99}|\n"


def test_initials_are_printed_per_batch(spark, tmp_path, capsys):
    for batch_number, (line, counts) in enumerate(
        [("a " * 30, range(1, 31)), ("!", []), ("Ano", [31])], 1
    ):
        text_dir = write_files(tmp_path / "text", {f"{batch_number}.txt": line})
        watch.watch_initials(spark, text_dir, str(tmp_path / "job"), once=True)
        printed = capsys.readouterr().out.splitlines()
        assert printed == [
            f"Batch {batch_number}",
            "|initial|running_count|",
            *(f"|a|{count}|" for count in counts),
        ]


def test_each_batch_prints_all_rows_of_updated_windows(spark, tmp_path, capsys):
    later_time = DST_GAP_TIMESTAMP + timedelta(hours=1)
    for event_time, line in [
        (DST_GAP_TIMESTAMP, " ".join(map(str, range(40)))),
        (later_time, "x y"),
        (later_time, "y"),
    ]:
        append_records(tmp_path, "text_lines", [(1, "f", event_time, line)])
        watch.watch_word_windows(spark, str(tmp_path), str(tmp_path / "job"), once=True)
    first_batch, _, third_batch = (
        batch.splitlines()[2:] for batch in capsys.readouterr().out.split("Batch")[1:]
    )
    assert len(first_batch) == 2 * 40
    window_starts = [str(later_time - timedelta(seconds=15)), str(later_time)]
    expected = [
        (start, word, count)
        for start in window_starts
        for word, count in [("y", "2"), ("x", "1")]
    ]
    assert [
        (cells[1], cells[2], cells[4])
        for cells in (line.split("|") for line in third_batch)
    ] == expected


def test_shown_rows_limits_output_to_current_top_words(spark, tmp_path, capsys):
    for i, line in enumerate(["a a a b b c", "c c c"]):
        text_dir = write_files(tmp_path / "text", {f"{i}.txt": line})
        watch.watch_words(
            spark, text_dir, str(tmp_path / "job"), shown_rows=2, once=True
        )
    assert capsys.readouterr().out.splitlines()[-3:] == [
        "|word|occurrences|",
        "|c|4|",
        "|a|3|",
    ]


def test_files_with_old_mtime_are_processed_exactly_once(spark, tmp_path):
    text_dir = write_files(tmp_path / "text", {"new.txt": "a"})
    append_records(
        tmp_path, "article_feed", [(0, 1, DST_GAP_TIMESTAMP, make_message(1))]
    )

    def run_jobs():
        counts = watch.watch_words(spark, text_dir, str(tmp_path / "words"), once=True)
        return counts, watch.watch_feed(
            spark, str(tmp_path), str(tmp_path / "titles"), job="titles", once=True
        )

    run_jobs()
    write_files(tmp_path / "text", {"old.txt": "a b"})
    append_records(
        tmp_path, "article_feed", [(0, 2, DST_GAP_TIMESTAMP, make_message(2))]
    )
    old_mtime = (datetime.now() - timedelta(days=365)).timestamp()
    for name in ("text/old.txt", "article_feed.parquet/1.parquet"):
        os.utime(tmp_path / name, (old_mtime, old_mtime))
    run_jobs()
    counts, titles = run_jobs()
    assert_same_rows(counts, [("a", 2), ("b", 1)])
    assert_same_rows(titles, [(0, 1, "t1"), (0, 2, "t2")])


def test_monitor_batch_reads_only_affected_month_partitions(spark, tmp_path):
    monitor = ArticleMonitor(spark, str(tmp_path / "job"))
    append_records(
        tmp_path,
        "article_feed",
        [
            (0, 1, DST_GAP_TIMESTAMP, make_message(-100_000)),
            (0, 2, DST_GAP_TIMESTAMP, make_message(0)),
        ],
    )
    monitor.run(stream_table(spark, str(tmp_path), "article_feed"))
    # Corrupt the older month's partition so that reading it would fail with a checksum mismatch.
    min(tmp_path.glob("job/windows/version=0/part=*/*.csv")).write_text("damaged")
    append_records(
        tmp_path, "article_feed", [(0, 3, DST_GAP_TIMESTAMP, make_message(0))]
    )
    monitor.run(stream_table(spark, str(tmp_path), "article_feed"))
    updated_windows = monitor.windows.read(
        matching=frame(spark, "window_start timestamp_ntz", [(DST_GAP_TIMESTAMP,)])
    )
    assert rows(updated_windows, "article_count") == [(2,)]


def test_csv_sink_supports_custom_separator(spark, tmp_path):
    append_records(
        tmp_path,
        "article_feed",
        [(0, 1, DST_GAP_TIMESTAMP, make_message(1, title="a;b", discussion_count=101))],
    )
    feed.BusyArticles(spark, str(tmp_path / "job"), sep=";").run(
        stream_table(spark, str(tmp_path), "article_feed")
    )
    assert [file.read_text() for file in tmp_path.glob("job/output/*.csv")] == [
        '0;1;"a;b";101\n'
    ]
