"""File formats with matching read and write options for lossless round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

Options = Mapping[str, str | bool | int]


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its write and read options."""

    name: str
    write_options: Options = field(default_factory=dict)
    read_options: Options = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: str | None = None,
        **options: str | bool
    ) -> DataFrame:
        return spark.read.load(paths, self.name, schema, **self.read_options, **options)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        **options: str | int
    ) -> None:
        """Write ``df`` to a new directory. Fails if ``path`` already exists."""
        df.write.save(
            path,
            self.name,
            "errorifexists",
            list(partition_by),
            **self.write_options,
            **options
        )


def delimited_format(sep: str = ",", multiline: bool = False) -> FileFormat:
    """Build a delimited text format that escapes quotes by doubling them.

    Leading and trailing whitespace is preserved. An unquoted empty field is null; ``""`` is an empty string.
    ``multiline`` allows line breaks inside quoted fields, but makes files non-splittable (one task per file).
    """
    dialect = {"sep": sep, "escape": '"'}
    write_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    # Spark also reads "" as null unless nullValue is overridden, so use the noncharacter U+FFFF as a sentinel.
    read_options = {"nullValue": "\uffff"} | (
        {"multiLine": True, "lineSep": "\n"} if multiline else {}
    )
    return FileFormat("csv", dialect | write_options, dialect | read_options)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", {"ignoreNullFields": False}, {"mode": "FAILFAST"})
CSV = delimited_format(multiline=True)
TSV = delimited_format("\t")
