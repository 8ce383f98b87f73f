"""Score toxicity by comparing a toxic and an ordinary (non-toxic) Kneser-Ney language model.

Each class ``c`` has an interpolated bigram model over hashed words, with the absolute discount ``D``::

    P_c(w | v) = t(v w) max(count_c(v w) - D, 0) / count_c(v)  +  backoff_c(v) P_c(w)
    P_c(w)     = t(w) max(contexts_c(w) - D, 0) / contexts_c   +  backoff_c P_shared(w)

``contexts(w)`` is the continuation count, the number of distinct words preceding ``w``, and ``P_shared`` comes
from the pooled continuation counts of both classes. The trust weight ``t`` is the posterior probability that an
n-gram is discriminative. Probability mass removed by discounting or weighting goes to the backoff weights, so each
model sums to one, and both back off to the shared counts for n-grams that are rare or common to both classes.

Trust weights also use continuation counts, so duplicates of a toxic text add no evidence.
A rare word form gets a higher prior if other words with its prefix are discriminative, which matters in inflected
languages.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import (
    sizes_to_offsets,
    sigmoid,
    slice_batches,
    segment_sum,
    hash_words,
)
from broadsheet.llm.columns import bounded_sample, sanitize_utf8
from broadsheet.workspace import cached, materialize, scratch_scope

THRESHOLD = 0.3
CLASSES = ("ordinary", "toxic")

_BOUNDARY_ID = 0
_NUM_WORD_IDS = 2**32
# A word id is a hash of the stem followed by a few bits that distinguish the forms of that stem.
_STEM_LENGTH, _FORM_BITS = 4, 12
_CONTEXT_SLOTS = 64
# If the training set is too small to give any word a trust weight, assume about this many words are informative.
_MIN_INFORMATIVE_WORDS = 3
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters that control when an n-gram gets class-specific probabilities.

    A ``prior`` fraction of all n-grams is assumed to be ``lift`` times as frequent in one class as in the other.
    Trust weights below ``min_trust`` are set to zero. To bound the model size, only the top ``max_expressions``
    unigrams and as many bigrams are kept, ranked by weighted count; the rest back off to the shared counts.
    """

    discount: float = 0.75
    lift: float = 100.0
    prior: float = 1e-4
    min_trust: float = 0.02
    max_expressions: int = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models. Each table has one column per class and a final row for out-of-vocabulary n-grams."""

    words: np.ndarray
    word_probability: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_probability: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def log_ratios(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's toxic minus ordinary log-likelihood per token, including the end-of-text token."""
        word_ids, lengths = _encode_word_sequence(texts)
        indices = _lookup_indices(self.words, word_ids)
        bigram_probs = self.pair_probability[
            _lookup_indices(self.pairs, _bigram_keys(word_ids))
        ]
        probs = (
            bigram_probs
            + self.backoff[indices[:-1]] * self.word_probability[indices[1:]]
        )
        return segment_sum(np.log(probs[:, 1] / probs[:, 0]), lengths) / lengths


def _encode_word_sequence(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word ids, with a boundary token before and after each text, and the bigram count per text."""
    (form_hashes, stem_hashes), word_counts = hash_words(texts, _STEM_LENGTH)
    word_ids = (
        stem_hashes >> 32 + _FORM_BITS << _FORM_BITS | form_hashes >> 64 - _FORM_BITS
    )
    return (
        np.insert(word_ids.view(np.int64), sizes_to_offsets(word_counts), _BOUNDARY_ID),
        word_counts + 1,
    )


def _bigram_keys(word_ids: np.ndarray) -> np.ndarray:
    return word_ids[:-1] << 32 | word_ids[1:]


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(
        np.append(sorted_keys, 0)[indices] == keys, indices, len(sorted_keys)
    )


def log_likelihood_ratio(text: Column | str, model: ToxicityModel) -> Column:
    """Return the length-normalised difference between the toxic and ordinary log-likelihoods of the whole text."""

    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(model.log_ratios(batch["text"].to_pylist()) for batch in batches),
                ]
            )
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for the result.
    return F.arrow_udf(compute_log_ratios, "double").asNondeterministic()(
        sanitize_utf8(text)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 if the score is at least ``threshold``.

    Reads only the text column and needs no shuffle. Null text is scored as an empty string, and identical texts get
    the same score. Existing ``score`` and ``predicted`` columns are overwritten; other columns pass through. Long
    texts are not truncated, and empty input gives empty output.
    """
    logit = model.slope * log_likelihood_ratio(text_column, model) + model.intercept
    scored = docs.withColumn("score", (1 + F.tanh(logit / 2)) / 2)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 1_000_000,
    smoothing: SmoothingConfig = SmoothingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the bigram models on the labelled documents and calibrate the likelihood ratio as a probability.

    At most ``max_training_rows`` labels are sampled by a hash of the id, and only that sample is broadcast.
    Labels other than 0 and 1, or with no matching document, are ignored; conflicting labels for an id resolve to 1.
    If either class has no examples, the model is constant: it scores 1 if only toxic examples exist, otherwise 0.
    """
    label = F.col(label_column).cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label == 1).alias("toxic"))
    )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    training = texts.join(
        F.broadcast(bounded_sample(valid_labels, "id", max_training_rows)), "id"
    ).drop("id")
    with scratch_scope(docs.sparkSession), cached(training) as examples:
        class_bytes = dict(
            examples.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
        )
        if len(class_bytes) < 2:
            return _build_constant_model(np.inf if True in class_bytes else -np.inf)
        toxic_odds = class_bytes[True] / class_bytes[False]
        model = _estimate_model(
            materialize(_count_ngrams(examples, toxic_odds, smoothing)),
            toxic_odds,
            smoothing,
        )
        ratios = examples.select(
            F.round(log_likelihood_ratio("text", model), 5).alias("ratio"), "toxic"
        )
        return _calibrate_model(
            model, ratios.groupBy("ratio", "toxic").count().toArrow().to_pandas()
        )


def _build_constant_model(logit: float) -> ToxicityModel:
    empty_keys = np.zeros(0, np.int64)
    return ToxicityModel(
        empty_keys,
        np.ones((1, 2)),
        np.ones((1, 2)),
        empty_keys,
        np.zeros((1, 2)),
        intercept=logit,
    )


def _extract_bigram_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        word_ids, lengths = _encode_word_sequence(batch["text"].to_pylist())
        context_ids = np.where(
            word_ids[:-1] == _BOUNDARY_ID, _BOUNDARY_ID, np.roll(word_ids, 1)[:-1]
        )
        is_toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), lengths)
        slot = (context_ids % _CONTEXT_SLOTS).astype(np.int8)
        yield pa.record_batch(
            {"pair": _bigram_keys(word_ids), "slot": slot, "toxic": is_toxic}
        )


def _posterior(
    measure: str, name: str, prior: Column, toxic_odds: float, lift: float
) -> Column:
    """Return the posterior that class ``name`` has ``lift`` times its base odds, given the per-class ``measure``."""
    odds = toxic_odds if name == "toxic" else 1 / toxic_odds
    total = F.col(f"{measure}_ordinary") + F.col(f"{measure}_toxic")
    log_bayes_factor = F.col(f"{measure}_{name}") * log(lift) + total * log(
        (1 + odds) / (1 + lift * odds)
    )
    return (1 + F.tanh((F.log(prior) + log_bayes_factor) / 2)) / 2


def _weighted_counts(
    measure: str, trust: Column, smoothing: SmoothingConfig
) -> dict[str, Column]:
    """Return each class's discounted ``measure`` count multiplied by the trust weight."""
    weight = F.when(trust >= smoothing.min_trust, trust).otherwise(0.0)
    discounted = (
        F.greatest(F.col(column) - smoothing.discount, F.lit(0.0))
        for column in _class_column_names(measure)
    )
    return {
        name: weight * count
        for name, count in zip(_class_column_names("own"), discounted)
    }


def _with_weighted_word_counts(
    vocabulary: DataFrame, toxic_odds: float, smoothing: SmoothingConfig
) -> DataFrame:
    """Add weighted continuation counts, raising each word's prior odds by the posterior of its stem's other forms.

    The informative stems are broadcast; their 20-bit ids bound the size of that table.
    """
    posterior = partial(_posterior, toxic_odds=toxic_odds, lift=smoothing.lift)
    prior = F.lit(smoothing.prior)
    words = vocabulary.withColumn("stem", F.shiftright("word", _FORM_BITS))
    stems = words.groupBy("stem").agg(
        *(F.sum(f"contexts_{name}").alias(f"kin_{name}") for name in CLASSES)
    )
    informative_stems = stems.where(
        F.greatest(*(posterior("kin", name, prior) for name in CLASSES))
        >= smoothing.min_trust
    )
    other_form_counts = {
        f"kin_{name}": F.expr(f"coalesce(kin_{name} - contexts_{name}, 0)")
        for name in CLASSES
    }
    trust = F.greatest(
        *(
            posterior("contexts", name, prior + posterior("kin", name, prior))
            for name in CLASSES
        )
    )
    joined = words.join(F.broadcast(informative_stems), "stem", "left").withColumns(
        other_form_counts
    )
    return joined.withColumns(_weighted_counts("contexts", trust, smoothing)).drop(
        "stem", *other_form_counts
    )


def _count_ngrams(
    examples: DataFrame, toxic_odds: float, smoothing: SmoothingConfig
) -> DataFrame:
    """Aggregate bigram counts by final ``word``: one row per ``pair`` with non-zero weight, and one for the rest.

    The number of distinct words preceding a bigram is estimated from a 64-bit bitmap of their hashes (linear counting).
    """
    occurrences = examples.mapInArrow(
        _extract_bigram_occurrences, "pair long, slot tinyint, toxic boolean"
    )
    class_filters = dict(zip(CLASSES, (~F.col("toxic"), F.col("toxic"))))
    slot_bit = F.expr("shiftleft(1L, slot)")
    bigrams = occurrences.groupBy("pair").agg(
        *(
            F.count_if(in_class).alias(f"count_{name}")
            for name, in_class in class_filters.items()
        ),
        *(
            F.bit_or(F.when(in_class, slot_bit).otherwise(0)).alias(f"slots_{name}")
            for name, in_class in class_filters.items()
        ),
    )
    for name in CLASSES:
        approx_distinct = -_CONTEXT_SLOTS * F.log1p(
            -F.bit_count(f"slots_{name}") / _CONTEXT_SLOTS
        )
        bigrams = bigrams.withColumn(
            f"before_{name}", F.least(f"count_{name}", approx_distinct)
        )
    posterior = partial(
        _posterior,
        prior=F.lit(smoothing.prior),
        toxic_odds=toxic_odds,
        lift=smoothing.lift,
    )
    trust = F.greatest(
        *(
            F.least(posterior("count", name), posterior("before", name))
            for name in CLASSES
        )
    )
    bigrams = bigrams.withColumns(_weighted_counts("count", trust, smoothing))
    word = F.col("pair").bitwiseAND(_NUM_WORD_IDS - 1)
    return bigrams.groupBy(
        word.alias("word"), F.when(_weighted_total() > 0, F.col("pair")).alias("pair")
    ).agg(
        *(
            F.sum(column).alias(column)
            for column in [*_class_column_names("count"), *_class_column_names("own")]
        ),
        *(
            F.count_if(F.col(f"count_{name}") > 0).alias(f"contexts_{name}")
            for name in CLASSES
        ),
        F.count("*").alias("contexts"),
    )


def _class_column_names(measure: str) -> list[str]:
    return [f"{measure}_{name}" for name in CLASSES]


def _weighted_total() -> Column:
    return F.col("own_ordinary") + F.col("own_toxic")


def _estimate_model(
    counts: DataFrame, toxic_odds: float, smoothing: SmoothingConfig
) -> ToxicityModel:
    """Collect the top unigrams and bigrams, at most ``max_expressions`` each, and convert counts to probabilities."""

    def select_top(ngrams: DataFrame, key: str) -> DataFrame:
        return (
            ngrams.where(_weighted_total() > 0)
            .orderBy(_weighted_total().desc(), key)
            .limit(smoothing.max_expressions)
        )

    sum_exprs = [
        F.sum(column).alias(column)
        for column in [
            *_class_column_names("count"),
            *_class_column_names("contexts"),
            "contexts",
        ]
    ]
    word_counts = counts.groupBy("word").agg(*sum_exprs)
    vocabulary = materialize(
        _with_weighted_word_counts(word_counts, toxic_odds, smoothing)
    )
    if vocabulary.where(_weighted_total() > 0).isEmpty():
        fallback_smoothing = replace(
            smoothing, prior=_MIN_INFORMATIVE_WORDS / vocabulary.count()
        )
        vocabulary = materialize(
            _with_weighted_word_counts(word_counts, toxic_odds, fallback_smoothing)
        )
    totals = (
        vocabulary.agg(F.count("*").alias("words"), *sum_exprs)
        .toArrow()
        .to_pandas()
        .iloc[0]
    )
    bigrams = select_top(counts, "pair").withColumn(
        "first", F.shiftrightunsigned("pair", 32)
    )
    selected_ids = (
        select_top(vocabulary, "word")
        .select("word")
        .union(bigrams.select(F.explode(F.array("first", "word"))))
    )
    words = (
        vocabulary.join(F.broadcast(selected_ids), "word", "left_semi")
        .toArrow()
        .sort_by("word")
        .to_pandas()
    )
    return _build_model_from_counts(
        words, bigrams.toArrow().sort_by("pair").to_pandas(), totals, smoothing.discount
    )


def _build_model_from_counts(
    words: pd.DataFrame, bigrams: pd.DataFrame, totals: pd.Series, discount: float
) -> ToxicityModel:
    shared_probs = (
        words["contexts"].to_numpy()
        - discount
        + discount * totals["words"] / _NUM_WORD_IDS
    ) / totals["contexts"]
    unigram_probs = (
        words[_class_column_names("own")].to_numpy()
        / totals[_class_column_names("contexts")].to_numpy()
    )
    word_probability = np.outer(
        np.append(shared_probs, 1 - shared_probs.sum()), 1 - unigram_probs.sum(axis=0)
    )
    word_probability[:-1] += unigram_probs

    first_indices = np.searchsorted(words["word"], bigrams["first"])
    bigram_probs = (
        bigrams[_class_column_names("own")].to_numpy()
        / words[_class_column_names("count")].to_numpy().clip(min=1)[first_indices]
    )
    backoff = np.ones_like(word_probability)
    np.subtract.at(backoff, first_indices, bigram_probs)
    bigram_probs = np.vstack([bigram_probs, [0.0, 0.0]])
    return ToxicityModel(
        words["word"].to_numpy(),
        word_probability,
        backoff,
        bigrams["pair"].to_numpy(),
        bigram_probs,
    )


def _calibrate_model(model: ToxicityModel, histogram: pd.DataFrame) -> ToxicityModel:
    """Apply Platt scaling: fit a logistic curve from ratio to probability by Newton's method on smoothed labels."""
    histogram = histogram.sort_values(["ratio", "toxic"])
    weight = histogram["count"].to_numpy(float)
    is_toxic = histogram["toxic"].to_numpy(bool)
    target = np.where(
        is_toxic,
        1 - 1 / (weight[is_toxic].sum() + 2),
        1 / (weight[~is_toxic].sum() + 2),
    )
    inputs = np.column_stack([histogram["ratio"], np.ones(len(histogram))])

    def log_loss(params: np.ndarray) -> float:
        return weight @ (np.logaddexp(0, inputs @ params) - target * (inputs @ params))

    params = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(inputs @ params)
        hessian = inputs.T * (
            weight * predicted * (1 - predicted)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weight * (predicted - target)))
        params = min(
            (params - step / 4**num_backtracks for num_backtracks in range(5)),
            key=log_loss,
        )
    return replace(model, slope=float(params[0]), intercept=float(params[1]))
