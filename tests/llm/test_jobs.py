import pytest

from broadsheet.cli import main
from broadsheet.llm.__main__ import build_parser
from tests.support import frame, get_sample_tables_dir


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("clean-lines {tables}/documents.parquet --min-documents 3", "n_dropped"),
        ("format-chats {tables}/conversations.parquet", "assistant_spans"),
        ("filter-toxic {tables}/documents.parquet {tables}/labels.parquet", "score"),
        (
            "search {tables}/embeddings.parquet {tables}/embeddings.parquet --k 2",
            "rank",
        ),
        ("dedup-texts {tables}/documents.parquet --max-distance 1", "text"),
        ("filter-urls {tables}/pages.parquet {labelled}", "verdict"),
        ("extract-text {tables}/pages.parquet --labelled {labelled}", "text"),
        (
            "pack {tables}/documents.parquet {tokenizers}/byte_bpe_50k.json --length 512",
            "ids",
        ),
        ("mix {tables}/documents.parquet src0=2 src1=1 --scale 0.1", "shard"),
        ("dedup-embeddings {tables}/embeddings.parquet --within label", "kept"),
    ],
)
def test_each_job_saves_its_output(spark, tmp_path, tokenizer_dir, command, column):
    labelled_path = str(tmp_path / "labelled")
    output_path = str(tmp_path / "output")
    example = ("http://a.example/", True, "<nav>a</nav><p>b", "b")
    frame(
        spark, "url string, blocked boolean, html string, text string", [example]
    ).write.parquet(labelled_path)
    args = command.format(
        tables=get_sample_tables_dir("sf0.001"),
        labelled=labelled_path,
        tokenizers=tokenizer_dir,
    ).split()
    main(["job", *args, "--save", output_path], build_parser())
    assert not spark.read.parquet(output_path).select(column).isEmpty()
