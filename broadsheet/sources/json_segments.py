"""Segment JSON files of any layout after each top-level object, distributing each file across tasks.

Spark splits the files at closing braces. Whether a brace ends a record depends on all preceding text, so a first
pass computes each split's net change in nesting state. This gives every split its starting state, so it can be
segmented independently. Only the few segments that cross split boundaries are shuffled. Parsing is left to Spark.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A corrupt file may never close an object. Segments that span splits and exceed this size get null text.
MAX_SEGMENT_BYTES = 256 * 1024 * 1024
FILE_START = -1

_FRAGMENT_SCHEMA = "file string, split long, serial long, brackets long, closed boolean, whole boolean, text binary"
_SPLIT_SUMMARY_SCHEMA = "file string, split long, size long, change array<array<long>>"
_BOM_LENGTH = 3

# Lookup table from byte value to the change in (quote count, brace depth, bracket depth).
_NESTING_DELTAS = np.zeros((256, 3), np.int64)
_NESTING_DELTAS[list(b'"{}[]')] = [
    (1, 0, 0),
    (0, 1, 0),
    (0, -1, 0),
    (0, 0, 1),
    (0, 0, -1),
]

# A split's initial nesting state (quotes, braces, brackets), its byte offset, and whether it is the file's last split.
SplitStartState = tuple[np.ndarray, int, bool]


def read_json_segments(
    spark: SparkSession, path: str, recursive: bool = False
) -> DataFrame:
    """Read each ``file`` as segments whose ``text``, ordered by ``split`` and ``serial``, reconstructs the file.

    A ``closed`` segment contains one top-level object and any text preceding it. Each file ends with one unclosed
    segment, which may be empty. ``brackets`` is the array depth before a segment, or ``FILE_START``. ``text`` is
    null if it is not valid UTF-8. Empty files produce no rows.
    """
    pieces = spark.read.text(path, lineSep="}", recursiveFileLookup=recursive).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"),
        F.expr("_metadata.file_block_length < _metadata.file_size").alias("shared"),
        F.concat("value", F.lit("}")).cast("binary").alias("piece"),
    )
    starts = _compute_split_start_states(pieces.filter("shared"))
    extract = partial(_extract_fragments, starts=starts)
    segments = (
        pieces.mapInArrow(extract, _FRAGMENT_SCHEMA).filter("whole").drop("whole")
    )
    if starts:
        segments = segments.unionByName(
            _merge_fragments(
                pieces.filter("shared")
                .mapInArrow(extract, _FRAGMENT_SCHEMA)
                .filter("NOT whole")
            )
        )
    return segments.withColumn(
        "text", F.try_validate_utf8(F.col("text").cast("string"))
    )


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield each split's (file, start offset, file size) key and an iterator over its byte chunks."""

    def iter_chunks() -> Iterator[tuple[tuple, bytes]]:
        for batch in batches:
            run_ends = {
                end
                for name in ("file", "split")
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                key = tuple(
                    batch[name][start].as_py()
                    for name in ("file", "split", "file_size")
                )
                yield key, b"".join(
                    batch["piece"][start:end].to_numpy(zero_copy_only=False)
                )

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_nesting_states(
    chunk: bytes, initial_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and nesting states at the chunk's start and after each unescaped quote, brace and bracket."""
    data = np.frombuffer(chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    token_offsets = np.flatnonzero(_NESTING_DELTAS.any(axis=1)[data])
    deltas = _NESTING_DELTAS[data[token_offsets]]
    deltas[(initial_state[0] + np.cumsum(deltas[:, 0])) % 2 == 1, 1:] = 0
    return np.append(0, token_offsets + 1), np.cumsum(
        np.vstack([initial_state, deltas]), axis=0
    )


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's size and its nesting deltas for both cases: starting outside and inside a string."""
    initial_states = np.array([(0, 0, 0), (1, 0, 0)])
    for (file, split, _), chunks in _iter_splits(batches):
        size, states = 0, initial_states
        for chunk in chunks:
            size, states = size + len(chunk), [
                _compute_nesting_states(chunk, state)[1][-1] for state in states
            ]
        deltas = (states - initial_states).tolist()
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "split": split, "size": size, "change": deltas}]
        )


def _compute_split_start_states(
    pieces: DataFrame,
) -> dict[tuple[str, int], SplitStartState]:
    """Compute each split's start state by accumulating the split summaries on the driver.

    There is one summary per split, so the collected data is no larger than Spark's own list of splits.
    """
    starts = {}
    for file, group in groupby(
        sorted(pieces.mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA).collect()),
        itemgetter("file"),
    ):
        summaries = list(group)
        state = np.zeros(3, np.int64)
        offset = 0
        for summary in summaries:
            starts[file, summary["split"]] = (state, offset, summary is summaries[-1])
            state = state + summary["change"][state[0] % 2]
            offset = offset + summary["size"]
    return starts


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], starts: Mapping[tuple[str, int], SplitStartState]
) -> Iterator[pa.RecordBatch]:
    for (file, split, file_size), chunks in _iter_splits(batches):
        state, offset, is_last = starts.get(
            (file, split), (np.zeros(3, np.int64), 0, True)
        )
        is_first, count = not offset, 0
        chunks = _truncate_at_eof(chunks, file_size - offset) if is_last else chunks
        for texts, brackets, is_closed in _segment_split(
            chunks, state, FILE_START if is_first else int(state[2])
        ):
            sequence_numbers = count + np.arange(len(texts))
            count = count + len(texts)
            is_complete = ((sequence_numbers > 0) | is_first) & (is_closed or is_last)
            position = {
                "file": [unquote(file)] * len(texts),
                "split": [split] * len(texts),
                "serial": sequence_numbers,
            }
            content = {
                "brackets": brackets,
                "closed": [is_closed] * len(texts),
                "whole": is_complete,
                "text": texts,
            }
            yield pa.record_batch(position | content)


def _truncate_at_eof(chunks: Iterable[bytes], remaining_bytes: int) -> Iterator[bytes]:
    """Drop the closing brace appended to the last piece, unless the file size shows it was in the source."""
    for chunk, next_chunk in pairwise(chain(chunks, [None])):
        remaining_bytes -= len(chunk)
        yield chunk if next_chunk or remaining_bytes in (0, _BOM_LENGTH) else chunk[:-1]


def _segment_split(
    chunks: Iterable[bytes], state: np.ndarray, brackets: int
) -> Iterator[tuple[list, list, bool]]:
    """Yield the texts and starting array depths of the segments closed in each chunk, then of the unclosed remainder."""
    remainder = b""
    for chunk in chunks:
        offsets, states = _compute_nesting_states(chunk, state)
        end_indices = 1 + np.flatnonzero(
            (np.diff(states[:, 1]) < 0) & (states[1:, 1] <= 0)
        )
        texts = [
            chunk[start:end]
            for start, end in pairwise([0, *offsets[end_indices].tolist(), None])
        ]
        texts[0] = remainder + texts[0]
        depths = [brackets, *states[end_indices, 2].tolist()]
        remainder = texts.pop()
        brackets = depths.pop()
        state = states[-1]
        if texts:
            yield texts, depths, True
    yield [remainder], [brackets], False


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble segments that span splits, giving each the position of its last fragment."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split", "serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = fragments.withColumn(
        "segment", F.count_if("closed").over(preceding_window)
    )
    within_size_limit = (
        F.sum(F.length("text")).over(Window.partitionBy("file", "segment"))
        <= MAX_SEGMENT_BYTES
    )
    bounded_df = numbered_df.withColumn(
        "text", F.when(within_size_limit, F.col("text").cast("string"))
    )
    texts = F.sort_array(F.collect_list(F.struct("split", "text")))["text"]
    segments = bounded_df.groupBy("file", "segment").agg(
        *(
            F.max_by(name, "split").alias(name)
            for name in ("split", "serial", "closed")
        ),
        F.min_by("brackets", "split").alias("brackets"),
        F.when(F.count("text") > 0, F.array_join(texts, "").cast("binary")).alias(
            "text"
        ),
    )
    return segments.drop("segment")


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
