"""Allow or block URLs using explicit rules, falling back to logistic regression on hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import (
    to_code_points,
    sizes_to_offsets,
    sigmoid,
    slice_batches,
    hash_spans,
)
from broadsheet.llm.columns import ascii_lower, bounded_sample, sanitize_utf8

NGRAM_SIZES = (3, 4, 5)
FEATURES_PER_PART = 2**17

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SLICE_BYTES = 1 << 18
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lower-case ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters. ``weights`` has one row for host n-grams and one for path n-grams."""

    weights: np.ndarray
    bias: float


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (from the first ``://`` up to ``/``, ``?`` or ``#``) and the path (up to ``?`` or ``#``).

    ASCII letters in the host are lower-cased. Both are empty if the URL is null or has no ``://``.
    """
    return ascii_lower(
        F.regexp_extract(sanitize_utf8(url), _URL_PATTERN, 1)
    ), F.regexp_extract(sanitize_utf8(url), _URL_PATTERN, 2)


def _hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash n-grams of the space-padded texts into a COO matrix (rows, features, values) with roughly unit-norm rows."""
    lengths = [len(text) + 2 for text in texts]
    code_points = to_code_points("".join(f" {text} " for text in texts))
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    starts = np.tile(np.arange(len(code_points)), len(NGRAM_SIZES))
    ends = starts + np.repeat(NGRAM_SIZES, len(code_points))
    in_bounds = ends <= sizes_to_offsets(lengths)[text_indices[starts] + 1]
    rows = text_indices[starts[in_bounds]]
    features = (
        hash_spans(code_points, starts[in_bounds], ends[in_bounds]) % FEATURES_PER_PART
    )
    return rows, features.view(np.int64), np.bincount(rows)[rows] ** -0.5


def fit_url_model(
    labelled_urls: DataFrame,
    max_training_rows: int = 20_000,
    penalty: float = 1e-4,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlModel:
    """Fit the model with an L2 ``penalty`` on at most ``max_training_rows`` rows, sampled by a hash of the URL.

    Rows with a null label are ignored. If no rows remain, the model blocks nothing.
    """
    host, path = parse_host_and_path(url_column)
    examples = labelled_urls.select(
        host.alias("host"),
        path.alias("path"),
        F.col(label_column).cast("boolean").alias("label"),
    )
    sample = bounded_sample(
        examples.dropna(), F.struct(*examples.columns), max_training_rows
    ).toArrow()
    weights = np.zeros((2, FEATURES_PER_PART))
    if not len(sample):
        return UrlModel(weights, -np.inf)
    host_coo, path_coo = (
        _hash_ngrams(sample[part].to_pylist()) for part in ("host", "path")
    )
    active_features, features = np.unique(
        np.concatenate([host_coo[1], path_coo[1] + FEATURES_PER_PART]),
        return_inverse=True,
    )
    rows = np.concatenate([host_coo[0], path_coo[0]])
    values = np.concatenate([host_coo[2], path_coo[2]])
    params = _fit_logistic_regression(
        rows,
        features,
        values,
        sample["label"].to_numpy(),
        len(active_features),
        penalty,
    )
    weights.flat[active_features] = params[:-1]
    return UrlModel(weights, float(params[-1]))


def _fit_logistic_regression(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    width: int,
    penalty: float,
) -> np.ndarray:
    """Minimize mean log loss by Nesterov accelerated gradient descent; return the weights followed by the bias."""
    params = lookahead = np.zeros(width + 1)
    for step in range(_TRAINING_STEPS):
        logits = (
            np.bincount(rows, lookahead[features] * values, len(labels)) + lookahead[-1]
        )
        errors = (sigmoid(logits) - labels) / len(labels)
        gradient = np.append(
            np.bincount(features, errors[rows] * values, width)
            + penalty * lookahead[:-1],
            errors.sum(),
        )
        params, prev_params = lookahead - gradient, params
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params


def predict_block_probability(host: Column, path: Column, model: UrlModel) -> Column:
    """Return the predicted probability that a URL with this host and path should be blocked."""

    def compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        margins = [np.zeros(0)]
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        ):
            rows, features, values = _hash_ngrams(batch["text"].to_pylist())
            margins.append(np.bincount(rows, weights[features] * values, len(batch)))
        return np.concatenate(margins)

    def predict_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                compute_margins(hosts, model.weights[0])
                + compute_margins(paths, model.weights[1])
                + model.bias
            )
        )

    return F.arrow_udf(predict_batch, "double")(host, path)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matched ``rule``, the ``verdict`` and the model's ``score``.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, ``rule`` is null and
    the URL is blocked if its score exceeds ``threshold``. No shuffle is needed.

    A null or schemeless URL has an empty host and path, and is classified by the model. Duplicate rows are
    preserved. Existing columns with the five output names are overwritten; other columns pass through. Long URLs are
    not truncated, and empty input gives empty output.
    """
    host, path = parse_host_and_path(url_column)
    parsed = pages.withColumns({"host": host, "path": path})
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    matched_rule = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    score = predict_block_probability(host, path, model)
    verdict = F.coalesce(
        matched_rule[1], F.when(score > threshold, "block").otherwise("allow")
    )
    return parsed.withColumns(
        {"rule": matched_rule[0], "verdict": verdict, "score": score}
    )
