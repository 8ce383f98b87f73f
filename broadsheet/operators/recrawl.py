"""Detect changes to a site's markup and content from recrawled articles.

Both operators take the output of ``operators.crawl.extract_articles`` with a ``fetched_at`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import truncate_to_hour
from broadsheet.operators.sequence import with_global_row_number, with_lag
from broadsheet.schemas import ARTICLE_FIELDS
from broadsheet.workspace import materialize


def field_coverage(articles: DataFrame) -> DataFrame:
    """Count ``pages`` per ``fetch_hour`` and ``field_name``, and the number and fraction with the field populated."""
    presence_checks = {name: F.col(name).isNotNull() for name in ARTICLE_FIELDS} | {
        "content": F.col("content") != "",
        "category": F.array_size("category") > 0,
        "img_count": F.col("img_count") > 0,
    }
    hourly_counts = articles.groupBy(
        truncate_to_hour(F.col("fetched_at")).alias("fetch_hour")
    ).agg(
        F.count("*").alias("pages"),
        *(F.count_if(check).alias(name) for name, check in presence_checks.items()),
    )
    return hourly_counts.unpivot(
        ["fetch_hour", "pages"], list(presence_checks), "field_name", "found_pages"
    ).selectExpr(
        "fetch_hour",
        "field_name",
        "pages",
        "found_pages",
        "found_pages / pages AS found_share",
    )


def detect_changed_articles(
    articles: DataFrame, order_cols: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Return URLs whose title, content or comment count changed, with change counts and the last change time.

    Null and empty values are ignored because they indicate a malformed page. Content is compared by SHA-256 hash
    to avoid shuffling the full text, and frequently fetched URLs are split across tasks to avoid skew.
    """
    title, content = (F.nullif(name, F.lit("")) for name in ("title", "content"))
    values = (
        title.alias("title"),
        F.sha2(content, 256).alias("content"),
        F.col("discussion_count").alias("comment"),
    )
    fetches = with_global_row_number(
        materialize(articles.select("url", "fetched_at", *order_cols, *values)),
        order_cols,
    )
    fields = ("title", "content", "comment")
    as_strings = fetches.withColumn("comment", F.col("comment").cast("string"))
    unpivoted = as_strings.unpivot(
        ["url", "position", "fetched_at"], list(fields), "field", "value"
    ).dropna(subset="value")
    changes = with_lag(
        unpivoted, "before", "value", "position", ["url", "field"]
    ).filter("value <> before")
    change_counts = changes.groupBy("url").agg(
        *(
            F.count_if(F.col("field") == field).alias(f"{field}_changes")
            for field in fields
        ),
        F.max_by("fetched_at", "position").alias("last_changed_at"),
    )
    first_last_aggs = [
        *_first_and_last("title", "title"),
        *_first_and_last("comment", "comments"),
    ]
    summary = fetches.groupBy("url").agg(
        F.count("*").alias("fetches"), *first_last_aggs
    )
    return summary.join(change_counts, "url").select(
        "url",
        "fetches",
        *(f"{field}_changes" for field in fields),
        *summary.columns[2:],
        "last_changed_at",
    )


def _first_and_last(column: str, suffix: str) -> tuple[Column, Column]:
    position = F.when(F.col(column).isNotNull(), F.col("position"))
    return F.min_by(column, position).alias(f"first_{suffix}"), F.max_by(
        column, position
    ).alias(f"last_{suffix}")
