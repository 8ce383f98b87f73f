"""Mix sources to target weights and shard the result using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in random order, once per epoch, and split into blocks with a fixed word
count. The source's target determines an exact block quota. The tree recursively splits all quotas between the two
halves of the shard range, giving the same distribution as a global shuffle. Each shard then takes its own range
from a permutation of the source's blocks and shuffles locally. No step sorts the whole corpus or a whole source.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from broadsheet.llm.arrays import sizes_to_offsets, splitmix64_finalize
from broadsheet.llm.columns import ascii_word_count, restore_columns
from broadsheet.workspace import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Iterable[float]]

# Limit the number of sources because weights and quotas are in-memory vectors with one entry per source.
MAX_SOURCES = 1_000_000

_MIN_SHARDS = 16
_SHARD_BLOCKS = 512
# NumPy's hypergeometric sampler requires fewer than a billion items.
_MAX_BLOCKS = 900_000_000
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text. ``document.id`` holds the document id.

    ``documents`` has one row per ``document``, with its ``size`` and its source's ``source_size`` and ``target``.
    ``draws`` has one row per sampled occurrence of a ``document``, with its ``size``, ``epoch``, number of words
    ``taken``, ``shard`` and ``position``.
    """

    documents: DataFrame
    draws: DataFrame
    key: Column
    text_column: str


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    source_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(source_weights.values())
    for source in sorted(
        source_weights, key=lambda source: caps[source] / source_weights[source]
    ):
        targets[source] = min(
            caps[source], remaining_budget * source_weights[source] / remaining_weight
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - source_weights[source]
    return [float(target) for target in targets]


def allocate_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to this shard.

    Each split is seeded by its tree node, so shards can compute their quotas independently and consistently.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1 and quotas.any():
        middle = (low + high) // 2
        left_capacity = total * middle // shards - total * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def permute_ranks(ranks: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """Map ``ranks`` through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    half_bits = np.uint64((size.bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.random.SeedSequence(key).generate_state(4, np.uint64)
    values = ranks.astype(np.uint64)
    pending = np.ones(len(ranks), bool)
    while pending.any():
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64_finalize(right ^ round_key) & mask)
        values[pending] = left << half_bits | right
        pending = values >= size
    return values.astype(np.int64)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Plan a mix of ``scale`` times the corpus word count, with sources sampled according to ``weights``.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a callable that
    returns the weights given all sources sorted by code point, nulls last. Each source meets its target word count
    exactly: documents are sampled whole, once per epoch, and only the last one may be truncated. The plan is
    deterministic for the same rows and ``seed``.

    Null sources and null ids are treated as ordinary values. Texts without words have size 0 and are never sampled.
    Rows are deduplicated by id, source and text. Other columns are ignored, and empty input produces an empty plan.
    A document that spans multiple blocks is assigned whole to the shard of the block in which it starts.
    """
    spark = docs.sparkSession
    source = F.col(source_column).cast("string").alias("source")
    document_key = F.struct(
        F.col(id_column).alias("id"), source, F.xxhash64(text_column).alias("content")
    )
    doc_sizes = materialize(
        docs.select(
            document_key.alias("document"), ascii_word_count(text_column).alias("size")
        ).distinct()
    )
    sources = _build_source_table(doc_sizes, weights, scale, max_epochs)
    documents = doc_sizes.join(
        F.broadcast(spark.createDataFrame(sources)),
        F.expr("document.source <=> source"),
    )

    word_quotas = sources["quota"].to_numpy()
    block_words = max(block_words, ceil(word_quotas.sum() / _MAX_BLOCKS))
    block_quotas = -(-word_quotas // block_words)
    blocks = _assign_blocks_to_shards(
        spark,
        block_quotas,
        shards or max(_MIN_SHARDS, ceil(block_quotas.sum() / _SHARD_BLOCKS)),
        seed,
    )
    sampled = _select_documents_within_quota(documents, seed).withColumn(
        "block", F.expr(f"begin div {block_words}")
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("epoch", F.lit(seed), "document"), "document"
    )
    draws = sampled.join(blocks, ["source_no", "block"]).select(
        "document",
        "size",
        "epoch",
        "taken",
        "shard",
        (F.row_number().over(shuffle_window) - 1).alias("position"),
    )
    return MixPlan(
        documents.select("document", "size", "source_size", "target"),
        draws,
        document_key,
        text_column,
    )


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, scale: float, max_epochs: float
) -> pa.Table:
    totals = doc_sizes.groupBy("document.source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before giving each a weight"
        )
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_pylist()
    source_weights = (
        list(weights(names))
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_source_targets(
        sizes, source_weights, scale * sum(sizes), max_epochs
    )
    return (
        sources.append_column("source_no", pa.array(range(len(names)), pa.int32()))
        .append_column("target", pa.array(targets, pa.float64()))
        .append_column("quota", pa.array(map(floor, targets), pa.int64()))
        .append_column(
            "stripes", pa.array(map(isqrt, sources["rows"].to_pylist()), pa.int64())
        )
    )


def _select_documents_within_quota(documents: DataFrame, seed: int) -> DataFrame:
    """Return each document occurrence that starts within its source's quota, with its word offset as ``begin``.

    The running total for a source of n documents is computed in about sqrt(n) hash buckets (stripes), so no window
    partition holds more than about sqrt(n) rows.
    """

    def sum_preceding_words(*keys: str, order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    shuffle_key = F.xxhash64(F.lit(seed), "document")
    bucketed = documents.filter("size > 0 AND quota > 0").withColumns(
        {"lot": shuffle_key, "stripe": F.pmod(shuffle_key, "stripes")}
    )
    buckets = bucketed.groupBy("source_no", "stripe").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "source_no",
        "stripe",
        sum_preceding_words("source_no", order_by=["stripe"]).alias("stripe_start"),
    )
    start = F.col("stripe_start") + sum_preceding_words(
        "source_no", "stripe", order_by=["lot", "document"]
    )
    return (
        bucketed.join(buckets, ["source_no", "stripe"])
        .withColumn("start", start)
        .filter("start < quota")
        .selectExpr(
            "*", "posexplode(sequence(start, quota - 1, source_size)) AS (epoch, begin)"
        )
        .withColumn("taken", F.least("size", F.col("quota") - F.col("begin")))
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``source_no, block`` pair.

    The result is materialized. Otherwise the planner would estimate its size from the small shard range and
    broadcast it.
    """

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            rank_offsets, shard_quotas = allocate_shard_quotas(
                quotas, shards, shard, seed
            )
            blocks = np.zeros(shard_quotas.sum(), np.int64)
            starts = sizes_to_offsets(shard_quotas)
            for source in np.flatnonzero(shard_quotas):
                ranks = rank_offsets[source] + np.arange(shard_quotas[source])
                blocks[starts[source] : starts[source + 1]] = permute_ranks(
                    ranks, int(quotas[source]), [seed, source]
                )
            sources = np.repeat(
                np.arange(len(shard_quotas), dtype=np.int32), shard_quotas
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(blocks), shard),
                    "source_no": sources,
                    "block": blocks,
                }
            )

    return materialize(
        spark.range(shards).mapInArrow(
            assign_blocks, "shard long, source_no int, block long"
        )
    )


def apply_mix_plan(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Apply ``plan`` to ``docs``, returning one row per sampled occurrence, sorted by position within each shard.

    The last document sampled from a source may be truncated at a word boundary. The ``epoch``, ``shard`` and
    ``position`` columns are added or overwritten, and all other columns pass through.
    """
    # Match the join key types exactly so the window and the join reuse a single shuffle of the text.
    join_key = plan.key.cast(plan.draws.schema["document"].dataType)
    keyed_docs = docs.select(join_key.alias("document"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    sampled = (
        keyed_docs.withColumn("repetition", row_number)
        .filter("repetition = 1")
        .join(plan.draws, "document")
    )
    text = F.col("row")[plan.text_column]
    truncated_text = F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, F.col("taken").cast("int")), ""
    )
    output_columns = {name: F.col(name) for name in ("epoch", "shard", "position")}
    output_columns[plan.text_column] = F.when(
        F.expr("taken < size"), truncated_text
    ).otherwise(text)
    return (
        sampled.select(restore_columns(docs.columns, output_columns))
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )
