"""Queries that run each operator on a full table from a directory of Parquet tables, using production settings.

Each query returns its operator's results as a few compact columns that are cheap to store and compare across
runs. The SQL constants are the equivalent DuckDB queries.
"""

import os
from collections.abc import Iterable, Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.chat_format import format_conversations
from broadsheet.llm.embedding_dedup import find_embedding_components
from broadsheet.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    generate_synthetic_pages,
)
from broadsheet.llm.line_dedup import drop_common_lines
from broadsheet.llm.mixing import MixPlan, Source, plan_mix
from broadsheet.llm.neighbours import find_nearest_neighbours
from broadsheet.llm.packing import pack_pieces
from broadsheet.llm.simhash import find_simhash_components
from broadsheet.llm.tokens import tokenize_documents
from broadsheet.llm.toxicity import fit_toxicity_model, score_toxicity
from broadsheet.sources.tables import repartition_small_table, table_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)

CLEANED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
), judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def load_corpus_table(name: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a Parquet table with its stored schema, repartitioning it across cores if it is small."""
    path = table_path(tables_dir, name)
    return repartition_small_table(spark.read.parquet(path), path)


def is_held_out() -> Column:
    """Return a predicate matching the 25% of ``doc_id`` values whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_toxicity_scores(docs: DataFrame, tables_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled ``docs`` that are not held out, then score all ``docs``."""
    train_labels = load_corpus_table("labels", docs.sparkSession, tables_dir).filter(
        ~is_held_out()
    )
    return score_toxicity(docs, fit_toxicity_model(docs, train_labels), threshold=0.3)


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, cycling through source weights 3, 1, 2 with at most two epochs each."""

    def get_source_weights(sources: Sequence[Source]) -> Iterable[float]:
        return islice(cycle(SOURCE_WEIGHTS), len(sources))

    return plan_mix(docs, get_source_weights, scale=1.5, max_epochs=2)


def tokenize_production_docs(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, word_by_word=True
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return each document's line counts and cleaned-text checksum."""
    cleaned = drop_common_lines(
        load_corpus_table("documents", spark, tables_dir).select("doc_id", "text"),
        min_documents=10,
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts, comments and markup."""
    pages = load_corpus_table("pages", spark, tables_dir)
    labeller = fit_block_labeller(generate_synthetic_pages(pages))
    return extract_main_text(pages, labeller).select(
        "page_id", "url", "text", "n_chars"
    )


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each conversation as ChatML with a valid role order and report the repairs applied."""
    return format_conversations(load_corpus_table("conversations", spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = with_toxicity_scores(
        load_corpus_table("documents", spark, tables_dir).select("doc_id", "text"),
        tables_dir,
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(
    spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each embedding whose id is divisible by ``every``."""
    embeddings = load_corpus_table("embeddings", spark, tables_dir)
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % every == 0), k
    )


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = find_simhash_components(
        load_corpus_table("documents", spark, tables_dir),
        shingle_words=3,
        max_distance=2,
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = tokenize_production_docs(
        load_corpus_table("documents", spark, tables_dir), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document, with its source's size and target."""
    plan = plan_production_mix(load_corpus_table("documents", spark, tables_dir))
    doc_usage = plan.draws.groupBy("document").agg(
        F.sum("taken").alias("taken"), F.min("shard").alias("first_shard")
    )
    return plan.documents.join(doc_usage, "document", "left").selectExpr(
        "document.id AS doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "first_shard",
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each embedding's same-label matches at a cosine threshold of 0.93, its component and its keep flag."""
    return find_embedding_components(
        load_corpus_table("embeddings", spark, tables_dir),
        threshold=0.93,
        group_column="label",
    )
