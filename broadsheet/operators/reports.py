"""Corpus reports, each combining multiple metrics into one long-format table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import format_timestamp_seconds
from broadsheet.functions.numbers import sum_or_zero
from broadsheet.functions.text import tokens_word, word_count
from broadsheet.operators import corpus
from broadsheet.operators.ranking import DEFAULT_SEED, sample_rows
from broadsheet.operators.stacking import union_all
from broadsheet.operators.words import top_words


class _ReportSchema:
    """Schema for report rows: a metric name column followed by value columns that default to null."""

    def __init__(self, name_column: str, **column_types: str):
        self._name_column = name_column
        self._types = column_types

    def row(self, name: str, **values: Column | str) -> Column:
        fields = [F.lit(name).alias(self._name_column)]
        for column, data_type in self._types.items():
            value = values.get(column, F.lit(None))
            fields.append(
                (F.col(value) if isinstance(value, str) else value)
                .cast(data_type)
                .alias(column)
            )
        return F.struct(*fields)


def _explode_report_rows(df: DataFrame, *rows: Column) -> DataFrame:
    """Explode each row of ``df`` into the given report rows, dropping any that are null."""
    return df.select(F.inline(F.array_compact(F.array(*rows))))


def _when_not_null(column: str, row: Column) -> Column:
    return F.when(F.col(column).isNotNull(), row)


def corpus_report(articles: DataFrame, word_year: int = 2021) -> DataFrame:
    """Report corpus size, duplicates, dates, categories, comments and words as ``metric, item, detail, amount``."""
    row = _ReportSchema("metric", item="string", detail="string", amount="bigint").row
    category_counts = corpus.category_counts(articles)
    comment_count = F.col("discussion_count")
    ranking_key = F.when(
        comment_count.isNotNull(),
        F.struct(comment_count, F.bitwise_not("article_id"), "title"),
    )
    extra_aggs = sum_or_zero(word_count("content")).alias("total_words"), F.max(
        ranking_key
    ).alias("busiest")
    report = union_all(
        _explode_report_rows(
            corpus.corpus_totals(articles, further=extra_aggs),
            row("articles", amount="article_count"),
            row("total_comments", amount="total_comments"),
            _when_not_null(
                "oldest_date",
                row(
                    "oldest_date", detail=format_timestamp_seconds(F.col("oldest_date"))
                ),
            ),
            _when_not_null(
                "max_image_count", row("max_images", amount="max_image_count")
            ),
            row("total_words", amount="total_words"),
            _when_not_null(
                "busiest",
                row(
                    "most_commented",
                    detail="busiest.title",
                    amount="busiest.discussion_count",
                ),
            ),
        ),
        _explode_report_rows(
            corpus.duplicate_title_count(articles),
            row("duplicate_titles", amount="duplicate_titles"),
        ),
        _explode_report_rows(
            corpus.count_by_year(articles),
            row("year", item="pub_year", amount="articles"),
        ),
        _explode_report_rows(
            category_counts, row("category", item="category_name", amount="occurrences")
        ),
        _explode_report_rows(
            category_counts.groupBy().count(),
            row("distinct_categories", amount="count"),
        ),
        _explode_report_rows(
            corpus.top_words_in_year(articles, word_year),
            row(f"top_word_{word_year}", item="word", amount="occurrences"),
        ),
    )
    return report.fillna("", "item")


def word_report(
    articles: DataFrame, term: str = "covid-19", term_metric: str = "covid_article"
) -> DataFrame:
    """Report the top long words, the top articles for ``term``, and extremes of article length and monthly volume.

    The output columns are ``metric, place, label, article_id, amount``.
    """
    row = _ReportSchema(
        "metric", place="int", label="string", article_id="bigint", amount="double"
    ).row

    def build_article_row(extreme: str) -> Column:
        article = F.col(extreme)
        values = {
            "label": article["title"],
            "article_id": article["article_id"],
            "amount": article["words"],
        }
        return _when_not_null(extreme, row(f"{extreme}_article", **values))

    def build_month_row(extreme: str) -> Column:
        month_start = F.col(extreme)["month_start"]
        label = F.concat_ws("-", F.year(month_start), F.month(month_start))
        return _when_not_null(
            extreme, row(f"{extreme}_month", label=label, amount=f"{extreme}.articles")
        )

    report = union_all(
        _explode_report_rows(
            corpus.top_long_words(articles),
            row("long_word", place="place", label="word", amount="occurrences"),
        ),
        _explode_report_rows(
            corpus.top_by_term(articles, term),
            row(
                term_metric,
                place="place",
                label="title",
                article_id="article_id",
                amount="mentions",
            ),
        ),
        _explode_report_rows(
            corpus.text_totals(articles),
            build_article_row("shortest"),
            build_article_row("longest"),
            _when_not_null(
                "avg_word_length", row("mean_word_length", amount="avg_word_length")
            ),
        ),
        _explode_report_rows(
            corpus.month_extremes(articles),
            build_month_row("busiest"),
            build_month_row("quietest"),
        ),
    )
    return report.fillna(1, "place")


def chart_series(articles: DataFrame) -> DataFrame:
    """Return chart data for cumulative article count, articles per year, and article length vs. comment count."""
    row = _ReportSchema(
        "series",
        point_id="bigint",
        x_time="timestamp_ntz",
        x_value="bigint",
        y_value="bigint",
    ).row
    return union_all(
        _explode_report_rows(
            corpus.cumulative_count(articles),
            row(
                "growth",
                point_id="article_id",
                x_time=corpus.PUBLISHED_COLUMN,
                y_value="position",
            ),
        ),
        _explode_report_rows(
            corpus.count_by_year(articles),
            row(
                "per_year", point_id="pub_year", x_value="pub_year", y_value="articles"
            ),
        ),
        _explode_report_rows(
            corpus.length_vs_comments(articles),
            row(
                "length_vs_comments",
                point_id="article_id",
                x_value="words",
                y_value="discussion_count",
            ),
        ),
    )


def build_combined_report(articles: DataFrame) -> DataFrame:
    """Union the corpus report, word report, chart series and top long words under a common schema."""
    row = _ReportSchema(
        "report",
        metric="string",
        item="string",
        position="bigint",
        detail="string",
        article_id="bigint",
        x_time="timestamp_ntz",
        x_value="bigint",
        amount="double",
    ).row

    def align_schema(name: str, report: DataFrame, **column_mapping: str) -> DataFrame:
        return _explode_report_rows(
            report,
            row(name, **dict(zip(report.columns, report.columns)), **column_mapping),
        )

    top_long_words = top_words(
        articles, "content", 20, tokens_word, corpus.LONG_WORD_LENGTH
    )
    return union_all(
        align_schema("corpus_report", corpus_report(articles)),
        align_schema(
            "corpus_word_report",
            word_report(articles),
            position="place",
            detail="label",
        ),
        align_schema(
            "article_chart_series",
            chart_series(articles),
            metric="series",
            position="point_id",
            amount="y_value",
        ),
        align_schema(
            "top_long_article_words",
            top_long_words,
            position="place",
            detail="word",
            amount="occurrences",
        ),
    )


def collection_report(
    articles: DataFrame,
    path_year: int = 2022,
    comment_threshold: int = corpus.BUSY_COMMENT_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report summary metrics for the article collection.

    Includes the article count, mean image count, number of articles with more than ``comment_threshold`` comments,
    a random article, and category path counts for ``path_year``.
    """
    row = _ReportSchema(
        "metric",
        category="array<string>",
        amount="double",
        article_id="bigint",
        title="string",
    ).row
    return union_all(
        _explode_report_rows(
            corpus.corpus_totals(articles, comment_threshold),
            row("articles", amount="article_count"),
            row("mean_images", amount="avg_image_count"),
            row(f"over_{comment_threshold}_comments", amount="busy_articles"),
        ),
        _explode_report_rows(
            sample_rows(articles, "article_id", 1, seed),
            row("random_article", article_id="article_id", title="title"),
        ),
        _explode_report_rows(
            corpus.category_path_counts(articles, path_year),
            row(f"path_{path_year}", category="category", amount="articles"),
        ),
    )
