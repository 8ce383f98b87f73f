import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from broadsheet.workspace import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, prose
from tests.support import make_arrow_table, rows


def write_corpus(output_dir, documents, labels, schema=DOCUMENT_SCHEMA):
    pq.write_table(
        make_arrow_table(schema, documents), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    rng = random.Random(0)
    clean_texts = {doc_id: prose(rng, 80) for doc_id in range(300)}
    # "grubnik" is a made-up toxic term.
    toxic_texts = {
        doc_id: " grubnik ".join(prose(rng, 25) for _ in range(3))
        for doc_id in range(300, 350)
    }
    texts_with_footers = {
        doc_id: text + "\nAll rights reserved"
        for doc_id, text in clean_texts.items()
        if doc_id < 10
    }
    texts = (
        clean_texts
        | texts_with_footers
        | toxic_texts
        | {400: clean_texts[0].upper(), 401: clean_texts[50].replace(" ", "\t")}
    )
    documents = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in texts.items()
    ]
    tables_dir = write_corpus(
        tmp_path,
        documents,
        [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(100, 340)],
    )

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == [
            tuple(column.split()) for column in DOCUMENT_SCHEMA.split(", ")
        ]
        assert docs.filter("n_chars <> length(text)").isEmpty()
        docs = materialize(stage(spark, docs, tables_dir))
        stage_outputs.append(docs.collect())

    non_toxic, cleaned, deduplicated, mixed, packed = stage_outputs
    assert {row.doc_id for row in non_toxic} == texts.keys() - toxic_texts.keys()
    assert len(cleaned) == len(non_toxic) and not any(
        "rights" in row.text for row in cleaned
    )
    assert {row.doc_id: row.text for row in deduplicated} == clean_texts
    assert Counter(row.source for row in mixed) == {"a": 300, "b": 150}
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in packed
    )


def test_handles_nulls_duplicates_and_column_name_collisions(
    spark, tmp_path, tokenizer_dir
):
    long_text = prose(random.Random(1), 30_000)
    documents = [
        (1, None),
        (2, ""),
        (3, long_text, None, "a"),
        (3, long_text, None, "a"),
        (None, "no id"),
        (),
    ]
    schema = f"{DOCUMENT_SCHEMA}, score string, shard string, length string"
    packed = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents, [(1, None), (None, 1)], schema)
    )
    assert Counter(rows(packed.filter("piece = 0"), "doc_id")) == {(3,): 2, (None,): 2}


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
