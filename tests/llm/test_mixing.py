import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.mixing import (
    apply_mix_plan,
    permute_ranks,
    plan_mix,
    allocate_shard_quotas,
    allocate_source_targets,
)
from tests.llm.corpus import prose
from tests.support import (
    assert_same_rows,
    frame,
    read_records,
    rows,
    get_sample_tables_dir,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def reference_source_targets(sizes, weights, budget):
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        remaining_budget = budget - sum(2 * sizes[source] for source in capped)
        targets = [
            (
                2 * size
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                source
                for source, size in enumerate(sizes)
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= over_cap


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert allocate_source_targets([10, 1000, 200, 0], [3, 1, 2, 3], 1815, 2) == [
        20,
        1395,
        400,
        0,
    ]
    assert allocate_source_targets([10, 10], [1, 0], 100, 2) == [20, 0]


@pytest.mark.parametrize("shards", [1, 7, 64, 500])
def test_shard_quotas_are_exact_disjoint_and_balanced(shards):
    quotas = np.array([200, 0, 3, 97])
    allocated = np.zeros(4, int)
    for shard in range(shards):
        offsets, shard_quotas = allocate_shard_quotas(quotas, shards, shard, seed=1)
        assert (offsets == allocated).all() and shard_quotas.sum() in (
            300 // shards,
            300 // shards + 1,
        )
        allocated += shard_quotas
    assert (allocated == quotas).all()


def test_shard_quotas_match_hypergeometric_mean_and_variance():
    counts = [
        allocate_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_blocks_are_permuted(size):
    permuted = permute_ranks(np.arange(size), size, [0, 1]).tolist()
    assert sorted(permuted) == list(range(size)) and (
        size < 64 or permuted != sorted(permuted)
    )


def test_query_meets_source_targets_within_one_word(spark):
    docs = {
        doc["doc_id"]: doc for doc in read_records(get_sample_tables_dir(), "documents")
    }
    source_sizes, sampled_words = Counter(), Counter()
    for doc in docs.values():
        source_sizes[doc["source"]] += len(doc["text"].encode().split())
    source_names = sorted(source_sizes)
    weights = [(3, 1, 2)[i % 3] for i in range(len(source_names))]
    targets = dict(
        zip(
            source_names,
            reference_source_targets(
                [source_sizes[name] for name in source_names],
                weights,
                1.5 * source_sizes.total(),
            ),
        )
    )
    result = queries.source_mix(spark, get_sample_tables_dir()).collect()
    assert sorted(row.doc_id for row in result) == sorted(docs)
    for row in result:
        source = docs[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.taken
            <= 2 * row.size
            == 2 * len(docs[row.doc_id]["text"].encode().split())
        )
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=1)


def test_shards_are_mixed_numbered_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    records = [(doc_id, "aab"[doc_id % 3], prose(rng, 10)) for doc_id in range(600)]
    docs = frame(spark, SOURCE_DOCS_SCHEMA, records)

    def run_mix(df, seed=0):
        plan = plan_mix(df, {"a": 1, "b": 1}, shards=5, block_words=20, seed=seed)
        return sorted(
            rows(
                apply_mix_plan(df, plan),
                "shard",
                "position",
                "doc_id",
                "source",
                "text",
                "epoch",
            )
        )

    mixed = run_mix(docs)
    sources_by_shard = defaultdict(list)
    for shard, position, *record, _ in mixed:
        assert (
            position == len(sources_by_shard[shard])
            and tuple(record) == records[record[0]]
        )
        sources_by_shard[shard].append(record[1])
    assert [len(sources) for sources in sources_by_shard.values()] == [120] * 5
    assert all(36 <= sources.count("b") <= 84 for sources in sources_by_shard.values())
    assert Counter((row[3], row[5]) for row in mixed) == {
        ("a", 0): 300,
        ("b", 0): 200,
        ("b", 1): 100,
    }
    assert run_mix(docs.repartition(3, "text")) == mixed != run_mix(docs, seed=1)


def test_handles_nulls_duplicates_column_name_collisions_and_truncation(spark):
    text = " one\ttwo\u00a0half \n three four"
    records = [(None, None, text, "x", "old")] * 2 + [
        (1, "blank", None, "x", ""),
        (2, "unweighted", "a b", "x", ""),
    ]
    docs = frame(spark, f"{SOURCE_DOCS_SCHEMA}, size string, shard string", records)
    plan = plan_mix(docs, {None: 1, "blank": 5})
    assert_same_rows(
        plan.documents.select("document.id", "size", "target"),
        [(None, 4, 6.0), (1, 0, 0.0), (2, 2, 0.0)],
    )
    mixed = apply_mix_plan(docs, plan).select("doc_id", "epoch", "text", "size")
    assert_same_rows(
        mixed, [(None, 0, text, "x"), (None, 1, " one\ttwo\u00a0half", "x")]
    )
    assert rows(apply_mix_plan(docs.limit(0), plan_mix(docs.limit(0), {}))) == []


def test_document_can_span_multiple_blocks(spark):
    docs = frame(
        spark, SOURCE_DOCS_SCHEMA, [(1, "a", "word " * 300_000), (2, "a", "word")]
    )
    assert (
        sum(
            sampled_words
            for (sampled_words,) in rows(
                plan_mix(docs, {"a": 1}, scale=2).draws, "taken"
            )
        )
        == 600_002
    )
