import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from broadsheet.llm import queries, tokens
from broadsheet.llm.packing import assemble_sequences, pack_pieces, sum_of_squares_pack
from tests.llm.corpus import TEXT_SCHEMA, prose
from tests.support import (
    assert_same_rows,
    frame,
    read_records,
    rows,
    get_sample_tables_dir,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's 2024, ISN'T it?!  'll\x0bx\x0cy\x1cz",
    "e \u0301 e\u0301 J\u030c ΣΑΣ İ 🙂\u00a0a\u2028b\x00",
    "a<|endoftext|>b <|endoftext|>",
    prose(random.Random(0), 20_000),
]


def reference_token_chunks(tokenizer_path, docs, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def count_gapless_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.mark.parametrize("thrifty", [False, True])
def test_each_bin_assignment_minimizes_sum_of_squares(thrifty):
    rng, capacity, gaps = random.Random(0), 12, []
    lengths = [rng.randint(1, capacity) for _ in range(400)]

    def compute_placement_cost(bin_index, length):
        remaining = [*gaps, capacity]
        remaining[bin_index] -= length
        return (
            sum(
                count**2
                for gap, count in Counter(remaining).items()
                if 0 < gap < capacity
            ),
            remaining[bin_index],
        )

    for length, assigned_bin, offset in zip(
        lengths, *sum_of_squares_pack(lengths, capacity, thrifty)
    ):
        candidate_bins = [
            bin_index
            for bin_index, gap in enumerate([*gaps, capacity])
            if gap >= length
        ]
        candidate_bins = (
            candidate_bins[:-1]
            if thrifty and len(candidate_bins) > 1
            else candidate_bins
        )
        assert compute_placement_cost(assigned_bin, length) == min(
            compute_placement_cost(bin_index, length) for bin_index in candidate_bins
        )
        gaps += [capacity] * int(assigned_bin == len(gaps))
        assert offset == capacity - gaps[assigned_bin]
        gaps[assigned_bin] -= length


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_chunks_match_full_text_tokenization(
    spark, tokenizer_dir, monkeypatch, name, word_by_word
):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 30)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300)
    docs = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "x")]
    path = os.path.join(tokenizer_dir, name)
    docs_df = frame(spark, f"{TEXT_SCHEMA}, ids int", docs).coalesce(1)
    assert_same_rows(
        tokens.tokenize_documents(docs_df, path, 999, 0, word_by_word),
        reference_token_chunks(path, docs, 999),
    )
    assert rows(tokens.tokenize_documents(docs_df.limit(0), path)) == []


def test_packed_pieces_preserves_all_tokens_with_minimal_padding(spark, tokenizer_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_records(get_sample_tables_dir(), "documents")
    ]
    chunks = list(
        reference_token_chunks(
            os.path.join(tokenizer_dir, queries.TOKENIZER_FILE), docs, 2048
        )
    )
    packed_df = queries.packed_pieces(spark, get_sample_tables_dir())
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert count_gapless_sequences(packed_df, 2048) <= 1.005 * ceil(
        sum(chunk[3] for chunk in chunks) / 2048
    )


def test_chunks_round_trip_through_assembled_sequences(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 16) for _ in range(300)]
    chunks = [
        (doc_id, 0, length, rng.randbytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    chunks_df = frame(
        spark, "doc_id bigint, piece int, length bigint, ids binary", chunks
    )
    packed_df = pack_pieces(chunks_df, 16, group_pieces=50)
    unpacked = []
    for _, length, ids, offsets in rows(assemble_sequences(packed_df)):
        unpacked += [
            ids[4 * start : 4 * end]
            for start, end in zip(offsets, [*offsets[1:], length])
        ]
    assert sorted(unpacked) == sorted(chunk[3] for chunk in chunks)


def test_handles_duplicates_invalid_lengths_column_collisions_and_empty_input(spark):
    records = [(None, 0, 4, "k", "old")] * 40 + [
        (1, 0, length, "k", "old") for length in (None, 0, 9)
    ]
    chunks_df = frame(
        spark,
        "doc_id bigint, piece int, length bigint, key string, offset string",
        records,
    )
    packed_df = pack_pieces(chunks_df, 8, group_pieces=10)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id"]
    assert 20 <= count_gapless_sequences(packed_df.filter("length = 4"), 8) <= 22
    assert_same_rows(
        packed_df.filter("sequence_id IS NULL AND offset IS NULL").select("length"),
        [(None,), (0,), (9,)],
    )
    assert rows(pack_pieces(chunks_df.limit(0))) == []
