"""Remove boilerplate lines repeated across many documents, such as menus, licence notices and signatures.

Uses only built-in Spark expressions, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.columns import (
    ASCII_WHITESPACE,
    ascii_lower,
    hash128,
    null_to_empty,
    restore_columns,
)
from broadsheet.llm.skew import skew_join
from broadsheet.workspace import materialize


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove common lines from each row of ``docs`` and add the counts ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A
    normalized line is common if it has at least ``min_length`` code points and appears in at least
    ``min_documents`` documents. Every occurrence is removed; other lines keep their content and order.

    Null or empty text counts as one empty line and produces an empty string, as does text whose lines are all
    removed. Rows with the same id, including null, count as one document, but each is cleaned and returned.
    Existing ``n_lines`` and ``n_dropped`` columns are overwritten and all other columns pass through. There is no
    limit on text length. Empty input produces empty output.

    Lines are counted by hash, so the text is shuffled only once, for the join with the line positions to drop.
    """
    document_key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content")
    ).alias("document")
    line_hashes = _hash_lines(
        docs.select(document_key, _split_lines(F.col(text_column))), min_length
    )
    common_positions = _find_common_line_positions(line_hashes, min_documents).hint(
        "shuffle_hash"
    )
    joined = docs.select(document_key, F.struct("*").alias("row")).join(
        common_positions, "document", "left"
    )
    dropped_positions = F.coalesce("positions", F.array()).alias("dropped")
    joined = joined.select(
        "row", _split_lines(F.col("row")[text_column]), dropped_positions
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    output_columns = {
        text_column: F.array_join(
            F.transform(retained_positions, lambda position: F.get("lines", position)),
            "\n",
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.size("dropped").cast("long"),
    }
    return joined.select(restore_columns(docs.columns, output_columns))


def _split_lines(text: Column) -> Column:
    return F.split(null_to_empty(text), "\n").alias("lines")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Materialize ``document, position, hash`` for each line whose trimmed length is at least ``min_length``."""
    trimmed = F.transform("lines", lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE)))
    exploded = docs.select("document", F.posexplode(trimmed).alias("position", "line"))
    candidates = exploded.filter(F.length("line") >= min_length)
    return materialize(
        candidates.select(
            "document", "position", hash128(ascii_lower(F.col("line"))).alias("hash")
        )
    )


def _find_common_line_positions(
    line_hashes: DataFrame, min_documents: int
) -> DataFrame:
    """Return the ``positions`` of common lines per ``document``, omitting documents that have none."""
    counts_per_document = line_hashes.groupBy("hash", "document.id").count()
    hash_counts = counts_per_document.groupBy("hash").agg(
        F.count("*").alias("documents"), F.sum("count").alias("count")
    )
    common_hashes = materialize(
        hash_counts.filter(F.col("documents") >= min_documents).drop("documents")
    )
    common_lines = skew_join(line_hashes, common_hashes, ["hash"], "left_semi")
    return common_lines.groupBy("document").agg(
        F.collect_set("position").alias("positions")
    )
