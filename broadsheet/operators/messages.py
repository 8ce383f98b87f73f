"""Decode article messages and derive the monitor's views. All operators also support streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import parse_iso_time, parse_timestamp_ignoring_offset
from broadsheet.functions.json_text import parse_json_object
from broadsheet.operators.corpus import (
    BUSY_COMMENT_THRESHOLD,
    PUBLISHED_COLUMN,
    is_busy,
)
from broadsheet.schemas import ARTICLE_FIELDS

# The monitored keyword (Czech for "war") and the sliding window used to count its mentions.
KEYWORD = "válka"
WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "10 seconds"

MESSAGE_KEY = ["partition_id", "msg_offset"]
ARTICLE_KEY = ["title", PUBLISHED_COLUMN]

# Allowed non-null JSON types for each declared field type, as reported by schema_of_variant.
_JSON_TYPES = {
    "string": ["STRING"],
    "timestamp_ntz": ["STRING"],
    "int": ["BIGINT"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}

# Schema used by another crawler: paragraphs, tags, a single category and a timestamp with a UTC offset.
TAGGED_FIELDS = {
    "url": "string",
    "tags": "array<string>",
    "title": "string",
    "content": "array<string>",
    "category": "string",
    "photo_count": "int",
    "time": "string",
    "comment_count": "int",
}


def decode_articles(
    messages: DataFrame, fields: Mapping[str, str] = ARTICLE_FIELDS
) -> DataFrame:
    """Parse ``payload`` into the ``fields`` columns and add ``is_valid``. Invalid payloads yield all-null fields.

    A payload is valid if it is a single JSON object whose fields are each missing, null or of the expected type.
    Fields are first read as variants, because ``from_json`` would accept any value as a string.
    """
    variant_schema = ", ".join(f"{name} variant" for name in fields)
    # Exploding a single-element array stops the optimizer from inlining the parse into every downstream filter.
    parsed = messages.withColumn(
        "_raw", F.explode(F.array(parse_json_object(F.col("payload"), variant_schema)))
    )
    typed_fields = [
        _typed(F.col("_raw")[name], data_type).alias(name)
        for name, data_type in fields.items()
    ]
    typed = parsed.withColumn("_typed", F.explode(F.array(F.struct(*typed_fields))))
    is_valid = F.col("_raw").isNotNull()
    for name in fields:
        is_valid &= F.expr(
            f"_typed.{name} IS NOT NULL OR _raw.{name} IS NULL OR is_variant_null(_raw.{name})"
        )
    validated = typed.withColumn("is_valid", is_valid)
    return validated.withColumn(
        "_typed", F.when(F.col("is_valid"), F.col("_typed"))
    ).select(*messages.columns, "is_valid", "_typed.*")


def _typed(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch."""
    converted = (
        parse_iso_time(value.try_cast("string"))
        if data_type == "timestamp_ntz"
        else value.try_cast(data_type)
    )
    return F.when(F.schema_of_variant(value).isin(_JSON_TYPES[data_type]), converted)


def decode_valid_articles(messages: DataFrame) -> DataFrame:
    """Return the valid messages, replacing the payload with the decoded article fields."""
    return decode_articles(messages).filter("is_valid").drop("is_valid", "payload")


def normalize_tagged_articles(messages: DataFrame) -> DataFrame:
    """Convert ``TAGGED_FIELDS`` messages to the standard article schema, keeping ``url`` and ``tags``.

    Messages are dropped unless they have a URL and a paragraph array without nulls. Timestamps keep their
    local time and discard the UTC offset.
    """
    has_valid_paragraphs = F.forall("content", lambda paragraph: paragraph.isNotNull())
    tagged = decode_articles(messages, TAGGED_FIELDS).filter(
        F.col("url").isNotNull() & has_valid_paragraphs
    )
    return tagged.select(
        *MESSAGE_KEY,
        "url",
        "tags",
        "title",
        F.array_join(F.array_append("content", ""), "\n").alias("content"),
        F.array_compact(F.array("category")).alias("category"),
        F.col("photo_count").alias("img_count"),
        F.col("time").alias("original_created_date"),
        parse_timestamp_ignoring_offset(F.col("time")).alias(PUBLISHED_COLUMN),
        F.col("comment_count").alias("discussion_count"),
    )


def busy_articles(
    articles: DataFrame, threshold: int = BUSY_COMMENT_THRESHOLD
) -> DataFrame:
    """Return the partition, offset, title and comment count of articles with more than ``threshold`` comments."""
    return articles.filter(is_busy(threshold)).select(
        *MESSAGE_KEY, "title", "discussion_count"
    )


def with_mention_flag(articles: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Replace ``content`` with a ``mentioned`` flag for whether it contains ``keyword`` (case-sensitive)."""
    return articles.withColumn("mentioned", F.col("content").contains(keyword)).drop(
        "content"
    )


def count_mentions_by_window(
    mentions: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Count articles with a title and articles flagged ``mentioned`` per sliding window of publication time."""
    counts = mentions.groupBy(F.window(PUBLISHED_COLUMN, length, slide)).agg(
        F.count("title").alias("article_count"),
        F.count_if("mentioned").alias("mentions"),
    )
    window_bounds = F.col("window.start").alias("window_start"), F.col(
        "window.end"
    ).alias("window_end")
    return counts.select(*window_bounds, "article_count", "mentions")


def article_deliveries(articles: DataFrame) -> DataFrame:
    """Return one row per message with a non-null title and publication date, with ``deliveries`` set to 1."""
    return articles.dropna(subset=ARTICLE_KEY).select(
        *ARTICLE_KEY,
        "content",
        "img_count",
        "discussion_count",
        F.col("arrived_at").alias("last_arrived_at"),
        *MESSAGE_KEY,
        F.lit(1).cast("bigint").alias("deliveries"),
    )


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Keep the latest record for each article and sum its ``deliveries``.

    Partial results can be merged by applying this function to their union.
    """
    value_cols = [
        name for name in deliveries.columns if name not in (*ARTICLE_KEY, "deliveries")
    ]
    latest = deliveries.groupBy(*ARTICLE_KEY).agg(
        F.max_by(
            F.struct(*value_cols), F.struct("last_arrived_at", *MESSAGE_KEY)
        ).alias("latest"),
        F.sum("deliveries").alias("deliveries"),
    )
    return latest.select(*ARTICLE_KEY, "latest.*", "deliveries")
