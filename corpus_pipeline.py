"""Five-stage ``broadsheet.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the input table directory. All but the last stage return the ``documents`` schema and drop any extra columns. Empty
input produces empty output. See the operators' docstrings for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import queries
from broadsheet.llm.line_dedup import drop_common_lines
from broadsheet.llm.mixing import apply_mix_plan
from broadsheet.llm.packing import pack_pieces
from broadsheet.llm.simhash import drop_near_duplicates
from broadsheet.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a toxicity score below 0.3, using a model trained on the ``labels`` table."""
    scored_docs = queries.with_toxicity_scores(docs.select(*DOCUMENT_COLUMNS), sf_dir)
    return scored_docs.filter(F.col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents with no lines left are kept with empty text."""
    return _recompute_char_counts(
        drop_common_lines(docs.select(*DOCUMENT_COLUMNS), min_documents=10)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of SimHash near-duplicates (three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per draw, always with its original ID."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_char_counts(
        apply_mix_plan(docs, queries.plan_production_mix(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each piece with its token ``ids``, sequence and offset in the sequence."""
    return pack_pieces(queries.tokenize_production_docs(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = queries.load_corpus_table("documents", spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
