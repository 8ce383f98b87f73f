"""A Parquet table of articles, partitioned by publication year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.filesystem import Location
from broadsheet.functions.json_text import compact_json
from broadsheet.operators.corpus import publication_year
from broadsheet.schemas import ARTICLE_FIELDS, TABLE_SCHEMAS
from broadsheet.sources.formats import PARQUET
from broadsheet.sources.versions import AppendTable


class ArticleStore:
    """Article table with one version per load, partitioned by year. Undated articles go to the null partition."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendTable(
            spark, root, f"{TABLE_SCHEMAS['articles']}, pub_year int"
        )

    def add(self, articles: DataFrame) -> None:
        """Append only articles with a new ``article_id``, so that reloading an export is idempotent.

        Fails if an ID already exists with different values, e.g. when two exports were each numbered from 1.
        """
        version = self._table.next_version()
        row_hash = F.xxhash64(compact_json(list(ARTICLE_FIELDS)))
        joined_df = articles.join(
            self._table.read().select("article_id", row_hash.alias("stored")),
            "article_id",
            "left",
        )
        conflict_error = F.raise_error(
            F.concat(F.lit("another article is stored under the id "), "article_id")
        )
        is_new = (
            F.when(F.col("stored").isNull(), True)
            .when(F.col("stored") == row_hash, False)
            .otherwise(conflict_error)
        )
        required_id = F.coalesce(
            "article_id", F.raise_error("an article needs an article_id to be stored")
        )
        new_articles = joined_df.filter(is_new).select(
            required_id.alias("article_id"), *ARTICLE_FIELDS
        )
        # Rebalance to write fewer files per year and split any year that is too large for one task.
        rebalanced_df = new_articles.select("*", publication_year()).hint(
            "rebalance", "pub_year"
        )
        with self._table.publish(version) as staging_path:
            PARQUET.write(rebalanced_df, staging_path, partition_by=["pub_year"])

    def read(self, year: int | None = None) -> DataFrame:
        """Read all articles, or only those from ``year`` using partition pruning."""
        articles = self._table.read()
        return (
            articles if year is None else articles.filter(F.col("pub_year") == year)
        ).drop("pub_year")

    def read_checked(self) -> DataFrame:
        """Validate the directory layout and read all articles. Raises ``ValueError`` for other versioned outputs."""
        names = Location(
            self._table.spark, self._table.path(self._table.next_version() - 1)
        ).names()
        if not all(name.startswith(("pub_year=", "_", ".")) for name in names):
            raise ValueError(f"{self._table.root} does not hold articles")
        return self.read()
