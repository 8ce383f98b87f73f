"""Tokenize documents and split their token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from broadsheet.llm.arrays import sizes_to_offsets, slice_batches
from broadsheet.llm.columns import sanitize_utf8

_SLICE_BYTES = 6 << 20
_TEXTS_PER_BATCH = 256
_REMEMBERED_BYTES = 80 << 20
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.large_list(pa.uint32())}
)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    token_ids, token_counts = [], []
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch = (
            texts.slice(start, _TEXTS_PER_BATCH).to_numpy(zero_copy_only=False).tolist()
        )
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            token_ids += encoding.ids
            token_counts.append(len(encoding))
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(token_counts), np.array(token_ids, np.uint32)
    )


def _encode_words(
    tokenizer: Tokenizer, texts: pa.Array, known: pa.RecordBatch
) -> tuple[pa.Array, pa.RecordBatch]:
    """Tokenize only the words missing from the ``known`` cache. Return each text's token ids and the updated cache."""
    if known.nbytes > _REMEMBERED_BYTES:
        # Evict the newer half of the cache, since frequent words tend to be cached first.
        known = known.slice(0, len(known) // 2)
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    dict_encoded = words.flatten().dictionary_encode()
    dict_indices = pc.index_in(known["word"], value_set=dict_encoded.dictionary)
    cache_indices = np.full(len(dict_encoded.dictionary), -1)
    cache_indices[dict_indices.drop_null()] = np.flatnonzero(dict_indices.is_valid())
    new_words = dict_encoded.dictionary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(known) + np.arange(len(new_words))
    known = pa.concat_batches(
        [
            known,
            pa.record_batch(
                [new_words, _encode_texts(tokenizer, new_words)], known.schema
            ),
        ]
    )
    token_ids = known["ids"].take(cache_indices).take(dict_encoded.indices)
    return (
        pa.LargeListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        ),
        known,
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_length``; only the last may be shorter.

    Each output row has the document id, the 0-based ``piece`` index, the ``start`` offset in the document, the
    ``length`` and the token ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_path`` points to a
    ``tokenizers`` JSON file on the driver.

    Set ``word_by_word`` if the tokenizer discards whitespace and no token can span it. The output is the same,
    but each Python worker caches token ids by word instead of tokenizing every occurrence.

    Null or empty text produces a single piece containing ``end_id``. Every row is tokenized without truncation,
    even if its id is duplicated or null. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each Python worker loads a broadcast variable once, so its word cache is reused across its tasks.
    empty_cache = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(tokenizer=tokenizer, known=empty_cache)
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so disable the tokenizer's own multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state = broadcast_state.value
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            if word_by_word:
                encoded, worker_state.known = _encode_words(
                    worker_state.tokenizer, batch["text"], worker_state.known
                )
            else:
                encoded = _encode_texts(worker_state.tokenizer, batch["text"])
            yield _split_into_pieces(batch["id"], encoded, max_length, end_id)
            pa.default_memory_pool().release_unused()

    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    pieces = texts.mapInArrow(
        tokenize, f"id {id_type}, piece int, start long, length long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_column)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.LargeListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    starts = piece_indices * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths * token_ids.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    columns = {
        "id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": lengths,
    }
    return pa.record_batch(
        columns | {"ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)}
    )
