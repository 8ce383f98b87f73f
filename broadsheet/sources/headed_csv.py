"""Read CSV files with headers and conform them to this library's schemas."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from broadsheet.operators.stacking import union_all
from broadsheet.schemas import TABLE_SCHEMAS
from broadsheet.sources.formats import delimited_format
from broadsheet.sources.text_files import read_csv_inferred, with_file_order_ids

# Aliases for common headers that differ from the column names by more than case and underscores.
FLIGHT_HEADERS = {"flight_year": "Year", "flight_month": "Month"}
SALE_HEADERS = {
    "sale_no": "No",
    "convenience_stores": "NumberConvenienceStores",
    "unit_price": "PriceOfUnitArea",
}


def read_flights(
    spark: SparkSession, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read and union flight files, resolving headers per path. Generates ``flight_id`` if the column is missing."""
    dfs = [
        delimited_format(multiline=multiline).read(
            spark, path, header=True, enforceSchema=False
        )
        for path in paths
    ]
    return _union_with_schema(dfs, TABLE_SCHEMAS["flights"], FLIGHT_HEADERS)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read home sales with schema inference. Generates ``sale_no`` if the column is missing."""
    return _union_with_schema(
        [read_csv_inferred(spark, path)], TABLE_SCHEMAS["property_prices"], SALE_HEADERS
    )


def _union_with_schema(
    dfs: Sequence[DataFrame], schema: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Conform the DataFrames to ``schema`` and union them. Only the first field, the row ID, may be missing."""
    id_field, *fields = StructType.fromDDL(schema)
    if all(_find_header(id_field.name, df, aliases) for df in dfs):
        return union_all(
            *(
                df.select(*_resolve_columns(df, [id_field, *fields], aliases))
                for df in dfs
            )
        )
    unioned_df = union_all(
        *(df.select(*_resolve_columns(df, fields, aliases), "_metadata") for df in dfs)
    )
    return with_file_order_ids(unioned_df, id_field.name)


def _resolve_columns(
    df: DataFrame, fields: Sequence[StructField], aliases: Mapping[str, str]
) -> Iterator[Column]:
    for field in fields:
        header = _find_header(field.name, df, aliases)
        if header is None:
            raise ValueError(
                f"no column for {field.name} among {', '.join(df.columns)}"
            )
        yield df[header].try_cast(field.dataType).alias(field.name)


def _find_header(name: str, df: DataFrame, aliases: Mapping[str, str]) -> str | None:
    candidates = {_normalize_header(name), _normalize_header(aliases.get(name, name))}
    return next(
        (header for header in df.columns if _normalize_header(header) in candidates),
        None,
    )


def _normalize_header(name: str) -> str:
    return name.replace("_", "").lower()
