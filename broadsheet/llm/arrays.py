"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15
# Bitmap of alphanumeric code points in the Basic Multilingual Plane. The last entry covers all higher planes.
_WORD_CHAR_BITMAP = np.packbits(
    [chr(code_point).isalnum() for code_point in range(0xFFFF)] + [True]
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` per slice, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for start, end in find_run_bounds(sizes_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for each run of consecutive rows that are equal in all columns."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    boundaries = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(columns[0])]
    return list(pairwise(boundaries)) if boundaries[-1] else []


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``code_points[start:end]``."""
    powers = np.cumprod(np.full(len(code_points) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros_like(powers)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    mod_inverse = np.uint64(pow(_HASH_BASE, -len(code_points), 2**64))
    return splitmix64_finalize(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(code_points) - starts]
        * mod_inverse
    )


def hash_words(
    texts: Sequence[str], stem_length: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased alphanumeric words, in input order, and the word count of each text.

    If ``stem_length`` is set, a second row holds the hash of each word's prefix of that length.
    """
    lowercased = [text.lower() for text in texts]
    code_points = to_code_points(" ".join(["", *lowercased, ""]))
    is_word_char = np.unpackbits(_WORD_CHAR_BITMAP).take(code_points, mode="clip")
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_offsets = sizes_to_offsets([len(text) + 1 for text in lowercased])
    ends = (
        np.stack([ends, np.minimum(ends, starts + stem_length)])
        if stem_length
        else ends
    )
    return hash_spans(code_points, starts, ends), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given ``lengths`` along the first axis; empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    if len(values):
        sums[lengths > 0] = np.add.reduceat(
            values, sizes_to_offsets(lengths)[:-1][lengths > 0]
        )
    return sums


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
