import pytest

from broadsheet.cli import main
from tests.odd_tables import GRAPH_EDGES, GRAPH_NODES
from tests.support import rows, write_files, write_tables


@pytest.mark.parametrize("command", ["count-initials", "watch-initials"])
def test_missing_input_argument_prints_usage(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main(["job", command])
    assert (
        exc_info.value.code == 2
        and f"usage: broadsheet job {command}" in capsys.readouterr().err
    )


def test_count_words_defaults_to_sample_input_and_stdout(spark, capsys):
    main(["job", "count-words"])
    assert "|edition|2|" in capsys.readouterr().out


def test_parses_typed_options_and_saves_results(spark, tmp_path):
    input_dir = write_files(tmp_path / "text", {"1.txt": "a bb bb ccc"})
    main(
        [
            "job",
            "top-words",
            input_dir,
            "--k",
            "1",
            "--min-length",
            "2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == [("bb", 1, 2)]


def test_queries_accept_parameters_as_options(spark, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path, graph_nodes=GRAPH_NODES, graph_edges=GRAPH_EDGES
    )
    main(["query", "actor-movies", tables_dir, "--actor", "Sella-Mir Vorquen"])
    assert capsys.readouterr().out.count("The Velmorax") == 2


def test_nonexistent_path_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["job", "audit-exports", str(tmp_path / "missing")])
    assert exc_info.value.code == 1 and "Path does not exist" in capsys.readouterr().err


def test_prints_all_rows_unless_limit_is_set(spark, tmp_path, capsys):
    input_dir = write_files(
        tmp_path, {"1.txt": " ".join(f"w{index}" for index in range(500))}
    )
    main(["job", "count-words", "--text", input_dir])
    assert sorted(capsys.readouterr().out.splitlines()[1:]) == sorted(
        f"|w{index}|1|" for index in range(500)
    )
    main(["job", "count-words", "--text", input_dir, "--show", "3"])
    assert len(capsys.readouterr().out.splitlines()) == 1 + 3
