"""Synthetic documents and vectors for tests."""

import random

import numpy as np

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(3000 ** rng.random())}" for _ in range(num_words))


def normalize_rows(vectors: list[list[float]]) -> np.ndarray:
    matrix = np.array(vectors, np.float32).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def reference_connected_components(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Label connected components by propagating the minimum ID over a boolean adjacency matrix until convergence."""
    labels = np.array(ids)
    while (
        (propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, propagated)
    return labels.tolist()
