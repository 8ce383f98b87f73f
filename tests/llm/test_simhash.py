import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from broadsheet.llm import queries
from broadsheet.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash,
    find_simhash_components,
)
from tests.llm.corpus import TEXT_SCHEMA, prose, reference_connected_components
from tests.support import (
    assert_same_rows,
    frame,
    read_records,
    rows,
    get_sample_tables_dir,
)


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within(fingerprints, max_hamming_distance):
    values = np.array(fingerprints).astype(np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_hamming_distance


def test_text_duplicates_matches_all_pairs_comparison(spark):
    docs = read_records(get_sample_tables_dir(), "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    components = reference_connected_components(
        ids, within(np.array(fingerprints, np.uint64), 2)
    )
    assert components != ids
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), components)
    assert_same_rows(queries.text_duplicates(spark, get_sample_tables_dir()), expected)


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "a  B",
        "a b c d",
        "Č č\u00a0x\x1cy\x0bz 🙂",
        prose(random.Random(0), 70_000),
    ]
    result_df = frame(spark, TEXT_SCHEMA, enumerate(texts)).select(
        "doc_id", simhash("text")
    )
    assert [value % 2**64 for _, value in sorted(rows(result_df))] == [
        reference_simhash(text) for text in texts
    ]


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    assert rows(
        spark.range(1).select(simhash(F.lit(" Ab\nč ")) == F.xxhash64(F.lit("ab č")))
    ) == [(True,)]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    bits = [0, 1, 31, 32, 62, 63, *range(10, 12 + 5 * distance)]
    fingerprints = sorted(
        {sum(1 << bit for bit in bits if rng.random() < 0.5) for _ in range(300)}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    adjacency = np.zeros((len(signed), len(signed)), bool)
    for src, dst in rows(
        find_fingerprint_edges(
            frame(spark, "fingerprint bigint", zip(signed)), distance
        )
    ):
        adjacency[signed.index(src), signed.index(dst)] = True
    assert (
        adjacency.any() == (distance > 0)
        and not (adjacency & ~within(signed, distance)).any()
    )
    assert reference_connected_components(
        signed, adjacency | adjacency.T
    ) == reference_connected_components(signed, within(signed, distance))


def test_handles_nulls_duplicates_and_column_collisions(spark):
    records = [
        (5, "a b c", 0),
        (5, "a b c", 0),
        (7, "A  b c", 0),
        (None, "a b c", 0),
        (9, None, 0),
        (8, " ", 0),
    ]
    docs_df = frame(
        spark, f"{TEXT_SCHEMA}, component_id int", [*records, (None, "x y z", 0)]
    )
    expected = [(5, 5), (5, 5), (7, 5), (None, 5), (9, 8), (8, 8), (None, None)]
    assert_same_rows(find_simhash_components(docs_df).drop("fingerprint"), expected)
    assert_same_rows(
        drop_near_duplicates(docs_df.dropna(subset="doc_id")),
        [records[0], records[1], records[5]],
    )
    assert rows(find_simhash_components(docs_df.limit(0))) == []
