"""Article corpus statistics. Articles are not deduplicated, and text is tokenized on whitespace."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.dates import in_year
from broadsheet.functions.numbers import sum_or_zero
from broadsheet.functions.text import term_count, tokens_whitespace, word_count
from broadsheet.operators.ranking import top_k
from broadsheet.operators.sequence import with_global_row_number
from broadsheet.operators.words import top_words

PUBLISHED_COLUMN = "formatted_created_date"
BUSY_COMMENT_THRESHOLD = 100
LONG_WORD_LENGTH = 6


def section() -> Column:
    """Return the first element of the category path, or null if there is none."""
    return F.get("category", 0).alias("section")


def publication_year(time_col: str = PUBLISHED_COLUMN) -> Column:
    """Extract the year from ``time_col`` as ``pub_year``."""
    return F.year(time_col).alias("pub_year")


def is_busy(threshold: int = BUSY_COMMENT_THRESHOLD) -> Column:
    """Return whether an article has strictly more comments than ``threshold``."""
    return F.col("discussion_count") > threshold


def drop_undated(df: DataFrame, time_col: str = PUBLISHED_COLUMN) -> DataFrame:
    """Drop rows where ``time_col`` is null."""
    return df.filter(F.col(time_col).isNotNull())


def filter_by_year(
    df: DataFrame, year: int, time_col: str = PUBLISHED_COLUMN
) -> DataFrame:
    """Filter rows to the given calendar year."""
    return df.filter(in_year(F.col(time_col), year))


def corpus_totals(
    articles: DataFrame,
    busy_threshold: int = BUSY_COMMENT_THRESHOLD,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Compute one row of metadata statistics and any ``further`` aggregates in a single pass, ignoring nulls."""
    return articles.agg(
        F.count("*").alias("article_count"),
        F.min(PUBLISHED_COLUMN).alias("oldest_date"),
        F.max("img_count").alias("max_image_count"),
        F.avg("img_count").alias("avg_image_count"),
        sum_or_zero("discussion_count").alias("total_comments"),
        F.count_if(is_busy(busy_threshold)).alias("busy_articles"),
        *further,
    )


def text_totals(articles: DataFrame) -> DataFrame:
    """Compute one row with total words, mean word length and the shortest and longest articles in a single pass.

    ``shortest`` and ``longest`` are structs of ``words``, ``article_id`` and ``title``. Null content counts as
    zero words. Ties go to the lowest ``article_id`` for ``shortest`` and the highest for ``longest``.
    """
    tokenized = articles.withColumn(
        "tokens", tokens_whitespace(F.coalesce("content", F.lit("")))
    )
    article_lengths = tokenized.select(
        F.struct(F.array_size("tokens").alias("words"), "article_id", "title").alias(
            "article"
        ),
        F.length(F.array_join("tokens", "")).alias("characters"),
    )
    return article_lengths.agg(
        sum_or_zero("article.words").alias("total_words"),
        F.try_divide(F.sum("characters"), F.sum("article.words")).alias(
            "avg_word_length"
        ),
        F.min("article").alias("shortest"),
        F.max("article").alias("longest"),
    )


def duplicate_title_count(articles: DataFrame) -> DataFrame:
    """Return one row with the number of distinct titles that occur more than once."""
    title_counts = articles.filter(F.col("title").isNotNull()).groupBy("title").count()
    return title_counts.agg(F.count_if(F.col("count") > 1).alias("duplicate_titles"))


def duplicate_title_groups(articles: DataFrame) -> DataFrame:
    """Summarize duplicate titles. One distinct content indicates duplicate articles; several indicate a reused title.

    Contents are compared by SHA-256 hash to avoid shuffling the full text.
    """
    title_groups = (
        articles.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.count("*").alias("articles"),
            F.min("article_id").alias("first_article_id"),
            F.count_distinct(F.unhex(F.sha2("content", 256))).alias(
                "distinct_contents"
            ),
            F.min(PUBLISHED_COLUMN).alias("first_date"),
            F.max(PUBLISHED_COLUMN).alias("last_date"),
        )
    )
    return title_groups.filter(F.col("articles") > 1)


def count_by_year(df: DataFrame, time_col: str = PUBLISHED_COLUMN) -> DataFrame:
    """Count articles per ``pub_year``, excluding undated articles."""
    return (
        drop_undated(df, time_col)
        .groupBy(publication_year(time_col))
        .agg(F.count("*").alias("articles"))
    )


def count_by_weekday(df: DataFrame, time_col: str = PUBLISHED_COLUMN) -> DataFrame:
    """Count articles per ``weekday_no``, from 0 for Monday to 6 for Sunday."""
    return (
        drop_undated(df, time_col)
        .groupBy(F.weekday(time_col).alias("weekday_no"))
        .agg(F.count("*").alias("articles"))
    )


def _month_start() -> Column:
    return F.trunc(PUBLISHED_COLUMN, "month").alias("month_start")


def month_extremes(articles: DataFrame) -> DataFrame:
    """Return one row with the ``busiest`` and ``quietest`` non-empty months as structs. Ties go to the earliest."""
    monthly_counts = (
        drop_undated(articles)
        .groupBy(_month_start())
        .agg(F.count("*").alias("articles"))
    )
    month_struct = F.struct("month_start", "articles")
    return monthly_counts.agg(
        F.min_by(month_struct, F.struct(-F.col("articles"), "month_start")).alias(
            "busiest"
        ),
        F.min_by(month_struct, F.struct("articles", "month_start")).alias("quietest"),
    )


def cumulative_count(articles: DataFrame) -> DataFrame:
    """Return the running count of dated articles as a 1-based ``position``, ordered by date and then ID."""
    return with_global_row_number(
        drop_undated(articles).select("article_id", PUBLISHED_COLUMN),
        [PUBLISHED_COLUMN, "article_id"],
    )


def category_counts(articles: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each non-null category at any depth of the category path."""
    categories = articles.select(F.explode("category").alias("category_name")).dropna()
    return categories.groupBy("category_name").agg(F.count("*").alias("occurrences"))


def category_shares(articles: DataFrame) -> DataFrame:
    """Compute each category's percentage of all category occurrences."""
    counts = category_counts(articles)
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.withColumn("share_percent", F.col("occurrences") * 100 / total)


def category_path_counts(articles: DataFrame, year: int) -> DataFrame:
    """Count articles in ``year`` per full category path. Empty and null paths each form their own group."""
    return (
        filter_by_year(articles, year)
        .groupBy("category")
        .agg(F.count("*").alias("articles"))
    )


def length_vs_comments(articles: DataFrame) -> DataFrame:
    """Drop articles with null content or a null comment count, and add the word count as ``words``."""
    return articles.dropna(subset=["content", "discussion_count"]).withColumn(
        "words", word_count("content")
    )


def word_count_histogram(articles: DataFrame, num_bins: int = 10) -> DataFrame:
    """Count articles by word count in ``num_bins`` equal-width bins from min to max. The last bin includes the max.

    If all word counts are equal, the range is padded by 0.5 on each side. Content is scanned once. The
    unpartitioned window has one row per distinct word count, so its size is bounded by the longest article.
    """
    articles_with_content = articles.filter(F.col("content").isNotNull())
    length_counts = articles_with_content.groupBy(
        word_count("content").cast("bigint").alias("words")
    ).count()
    min_words, max_words = (
        agg_func("words").over(Window.partitionBy()) for agg_func in (F.min, F.max)
    )
    # Use half-word units to keep all comparisons in integer arithmetic.
    padding = (min_words == max_words).cast("bigint")
    scaled_counts = length_counts.select(
        "count",
        (2 * F.col("words")).alias("halves"),
        (2 * min_words - padding).alias("low"),
        (2 * (max_words - min_words + padding)).alias("span"),
    )
    assigned_bin = F.expr(
        f"least((halves - low) * {num_bins} div span + 1, {num_bins})"
    )
    candidate_bins = scaled_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    )
    bin_counts = candidate_bins.groupBy("bin", "low", "span").agg(
        sum_or_zero(F.when(F.col("bin") == assigned_bin, F.col("count"))).alias(
            "articles"
        )
    )
    start, end = (
        (F.col("low") + (F.col("bin") - offset) * F.col("span") / num_bins) / 2
        for offset in (1, 0)
    )
    return bin_counts.select(
        "bin", start.alias("bin_start"), end.alias("bin_end"), "articles"
    )


def term_trend(
    articles: DataFrame, terms: Mapping[str, str], text_col: str = "title"
) -> DataFrame:
    """Count each term in ``text_col`` per month with articles. ``terms`` maps output column names to terms."""
    term_totals = [
        F.sum(term_count(text_col, term)).alias(name) for name, term in terms.items()
    ]
    return (
        articles.dropna(subset=[text_col, PUBLISHED_COLUMN])
        .groupBy(_month_start())
        .agg(*term_totals)
    )


def top_long_words(
    articles: DataFrame, k: int = 8, min_length: int = LONG_WORD_LENGTH
) -> DataFrame:
    """Return the ``k`` most frequent long words, preserving case and punctuation."""
    return top_words(articles, "content", k, tokens_whitespace, min_length)


def top_words_in_year(articles: DataFrame, year: int, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent words in ``year``, preserving case and punctuation."""
    return top_words(filter_by_year(articles, year), "content", k, tokens_whitespace)


def top_by_term(articles: DataFrame, term: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` articles by ``mentions`` of ``term``. May include articles with zero mentions."""
    mentions = F.coalesce(term_count("content", term), F.lit(0)).alias("mentions")
    return top_k(
        articles.select("article_id", "title", mentions),
        k,
        [F.desc("mentions"), "article_id"],
    )


def most_commented(articles: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` articles by comment count, breaking ties by lowest ``article_id``."""
    comment_counts = articles.select("article_id", "title", "discussion_count").dropna(
        subset="discussion_count"
    )
    return top_k(comment_counts, k, [F.desc("discussion_count"), "article_id"])


def section_statistics(articles: DataFrame) -> DataFrame:
    """Count articles, words, images and comments per section and year. Null keys form their own groups."""
    return articles.groupBy(section(), publication_year()).agg(
        F.count("*").alias("articles"),
        sum_or_zero(word_count("content")).alias("words"),
        sum_or_zero("img_count").alias("images"),
        sum_or_zero("discussion_count").alias("comments"),
    )


def section_engagement(
    articles: DataFrame, busy_threshold: int = BUSY_COMMENT_THRESHOLD
) -> DataFrame:
    """Compute mean word and comment counts per section, and their correlation (null if either is constant)."""
    words = F.col("words")
    comments = F.col("discussion_count")
    stddev_product = F.stddev_pop(words) * F.stddev_pop(comments)
    both_vary = (F.min(words) < F.max(words)) & (F.min(comments) < F.max(comments))
    return (
        length_vs_comments(articles)
        .groupBy(section())
        .agg(
            F.count("*").alias("articles"),
            F.count_if(is_busy(busy_threshold)).alias("busy_articles"),
            F.avg(words).alias("mean_words"),
            F.avg(comments).alias("mean_comments"),
            F.when(
                both_vary, F.try_divide(F.covar_pop(words, comments), stddev_product)
            ).alias("correlation"),
        )
    )
