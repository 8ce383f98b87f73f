"""Jobs that run each operator on Parquet inputs and return its final output, such as cleaned text or shards."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm import html_extraction, packing, simhash, toxicity, url_filter
from broadsheet.llm.chat_format import format_conversations
from broadsheet.llm.embedding_dedup import find_embedding_components
from broadsheet.llm.line_dedup import drop_common_lines
from broadsheet.llm.mixing import apply_mix_plan, plan_mix
from broadsheet.llm.neighbours import find_nearest_neighbours
from broadsheet.llm.tokens import tokenize_documents


def clean_lines(
    spark: SparkSession, documents: str, min_documents: int = 10
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents."""
    return drop_common_lines(spark.read.parquet(documents), min_documents)


def extract_text(
    spark: SparkSession, pages: str, labelled: str | None = None
) -> DataFrame:
    """Replace each page's HTML with its main text. ``labelled`` is an optional training table of ``html, text``."""
    pages_df = spark.read.parquet(pages)
    training_df = (
        spark.read.parquet(labelled)
        if labelled
        else html_extraction.generate_synthetic_pages(pages_df)
    )
    return html_extraction.extract_main_text(
        pages_df, html_extraction.fit_block_labeller(training_df)
    ).drop("html")


def format_chats(spark: SparkSession, turns: str) -> DataFrame:
    """Repair the roles of each conversation and render it as ChatML."""
    return format_conversations(spark.read.parquet(turns))


def filter_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Train a toxicity model on the labelled documents and keep documents that score below ``threshold``."""
    docs = spark.read.parquet(documents)
    model = toxicity.fit_toxicity_model(docs, spark.read.parquet(labels))
    return (
        toxicity.score_toxicity(docs, model, threshold)
        .filter("predicted = 0")
        .drop("predicted")
    )


def search(
    spark: SparkSession,
    embeddings: str,
    queries: str,
    k: int = 5,
    target_recall: float = 0.98,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query embedding."""
    return find_nearest_neighbours(
        *map(spark.read.parquet, (embeddings, queries)), k, target_recall=target_recall
    )


def dedup_texts(
    spark: SparkSession, documents: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(documents), max_distance=max_distance
    )


def filter_urls(
    spark: SparkSession, pages: str, labelled: str, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's URL with a model trained on the ``labelled`` table of ``url, blocked``."""
    model = url_filter.fit_url_model(spark.read.parquet(labelled))
    return url_filter.classify_urls(
        spark.read.parquet(pages), model, threshold=threshold
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    length: int = packing.DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of at most ``length`` tokens."""
    chunks = tokenize_documents(
        spark.read.parquet(documents), tokenizer, length, end_id, word_by_word
    )
    return packing.assemble_sequences(packing.pack_pieces(chunks, length))


def mix(
    spark: SparkSession,
    documents: str,
    weights: list[str],
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources into shuffled shards. Each entry in ``weights`` has the form ``source=weight``."""
    docs = spark.read.parquet(documents)
    source_weights = {
        source: float(weight)
        for source, _, weight in (entry.rpartition("=") for entry in weights)
    }
    return apply_mix_plan(
        docs, plan_mix(docs, source_weights, scale, max_epochs, seed=seed)
    )


def dedup_embeddings(
    spark: SparkSession,
    embeddings: str,
    threshold: float = 0.93,
    within: str | None = None,
) -> DataFrame:
    """Group embeddings into connected components at a cosine similarity threshold.

    If ``within`` is set, only rows with the same value in that column are linked.
    """
    return find_embedding_components(spark.read.parquet(embeddings), threshold, within)
