"""Storage for crawled articles, with one version appended per run."""

from pyspark.sql import DataFrame

from broadsheet.filesystem import Location
from broadsheet.schemas import ARTICLE_RECORD_SCHEMA
from broadsheet.sources.formats import JSON_LINES, PARQUET, FileFormat
from broadsheet.sources.tables import empty_table
from broadsheet.sources.versions import VersionedFolder


class CrawledCorpus(VersionedFolder):
    """Each version contains one run's ``articles`` as JSON Lines, their URLs in ``seen``, and fetch ``outcomes``."""

    def articles(self) -> DataFrame:
        return self._read(
            "articles",
            f"url string, fetch_id bigint, {ARTICLE_RECORD_SCHEMA}",
            JSON_LINES,
        )

    def seen(self) -> DataFrame:
        """Return the ``url`` of every stored article."""
        return self._read("seen", "url string", PARQUET)

    def outcomes(self) -> DataFrame:
        """Return the outcome of each processed fetch, as computed by ``operators.crawl.extract_fetch_outcomes``."""
        return self._read(
            "outcomes", "fetch_id bigint, fetched string, listed array<string>", PARQUET
        )

    def _read(self, dataset: str, schema: str, file_format: FileFormat) -> DataFrame:
        paths = [f"{self.path(version)}/{dataset}" for version in self.versions()]
        existing_paths = [path for path in paths if Location(self.spark, path).exists()]
        return (
            file_format.read(self.spark, existing_paths, schema)
            if existing_paths
            else empty_table(self.spark, schema)
        )
