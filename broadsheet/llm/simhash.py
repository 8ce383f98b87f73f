"""Near-duplicate text detection using SimHash fingerprints and a meet-in-the-middle Hamming distance search."""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from broadsheet.llm.columns import null_to_empty
from broadsheet.llm.components import assign_component_ids
from broadsheet.llm.skew import skew_join
from broadsheet.session import get_shuffle_partitions
from broadsheet.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a ``bigint``: the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time they occur.
    A text with fewer than ``shingle_words`` words is a single shingle; null or blank text hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(null_to_empty(text).cast("binary"))


def _iter_shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    return map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(size, len(words))))),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(
        xxh64_intdigest,
        _iter_shingles(text.lower().split(), shingle_words),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``src, dst`` edges that give the same connected components as all pairs within ``max_distance`` bits.

    Each distinct ``fingerprint`` is exploded into all variants within half the distance, rounded up, so any matching
    pair shares a variant. Fingerprints that share a variant are paired only with the one nearest to it, which is
    within range of both ends of any matching pair with that midpoint. There are no hot keys, because the rows per
    variant are bounded by the variants per fingerprint: 65 for a distance of two and 2,081 for four.
    """
    flip_counts = range((max_distance + 1) // 2 + 1)
    masks = [
        sum(1 << bit for bit in bits)
        for count in flip_counts
        for bits in combinations(range(64), count)
    ]
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    with_masks = repartitioned.withColumn(
        "mask", F.explode(F.lit(np.array(masks, np.uint64).view(np.int64)))
    )
    variants = with_masks.selectExpr("fingerprint ^ mask AS variant", "mask")
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    fingerprint = F.expr("variant ^ mask")
    centre = F.first(fingerprint).over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidate_pairs = variants.select(
        centre.alias("centre"), fingerprint.alias("other")
    )
    verified_pairs = candidate_pairs.filter(
        F.expr("bit_count(centre ^ other)").between(1, max_distance)
    )
    return verified_pairs.selectExpr(
        "least(centre, other) AS src", "greatest(centre, other) AS dst"
    ).distinct()


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Fingerprints are
    deduplicated before the search, so a large group of exact duplicates is searched only once.

    Null and blank texts have fingerprint 0 and are grouped like any others. Every row is returned and fingerprinted
    on its own text, even if its id is duplicated or null; a component with only null ids has a null ``component_id``.
    Long texts are not truncated, and a tie in the per-bit majority vote gives 0. Other columns are ignored, and empty
    input returns no rows.
    """
    fingerprint = simhash(text_column, shingle_words)
    fingerprints = materialize(
        docs.select(F.col(id_column).alias("id"), fingerprint.alias("vertex"))
    )
    vertices = materialize(
        fingerprints.groupBy("vertex").agg(
            F.min("id").alias("id"), F.count("*").alias("count")
        )
    )
    edges = find_fingerprint_edges(
        vertices.selectExpr("vertex AS fingerprint"), max_distance
    )
    components = vertices.join(assign_component_ids(vertices, edges), "vertex", "left")
    components = materialize(
        components.select(
            "vertex", "count", F.coalesce("component_id", "id").alias("component_id")
        )
    )
    labelled = skew_join(fingerprints, components, ["vertex"])
    return labelled.select(
        F.col("id").alias(id_column),
        F.col("vertex").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose id is a ``component_id`` from :func:`find_simhash_components`."""
    components = find_simhash_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    representatives = components.filter(
        F.col(id_column).eqNullSafe(F.col("component_id"))
    )
    return docs.join(
        representatives,
        docs[id_column].eqNullSafe(representatives["component_id"]),
        "left_semi",
    )
