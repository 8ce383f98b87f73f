"""Check which files in a directory are valid JSON array exports."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.filesystem import Location
from broadsheet.functions.json_text import JSON_WHITESPACE, is_json_value
from broadsheet.sources.json_segments import FILE_START, read_json_segments
from broadsheet.sources.tables import table_from_columns

# Matches everything before the first opening brace outside a string literal.
_OBJECT_PREFIX_PATTERN = r'\A(?:[^"{]++|"(?:[^"\\]++|\\.)*+")*+'


def audit_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with ``file_name``, ``status`` and, for valid arrays, the number of ``items``.

    The status is ``ok`` for a single array, ``not_a_list`` for any other single JSON value, and otherwise
    ``malformed``. Fails if ``path`` does not exist.

    Each outermost object is validated before the shuffle. Each file is then reduced to a skeleton: the text
    around the objects, with a 0 placeholder for each run of consecutive objects. For an export or dump of any
    size, the skeleton is only a few characters long.
    """
    segments = read_json_segments(spark, path)
    is_closed = F.col("closed")
    array_depth = F.col("brackets")
    with_prefix_df = segments.withColumn(
        "lead",
        F.when(
            is_closed, F.regexp_extract("text", _OBJECT_PREFIX_PATTERN, 0)
        ).otherwise(F.col("text")),
    )
    separator = F.btrim("lead", F.lit(JSON_WHITESPACE))
    is_continuation = is_closed & (array_depth > 0) & (separator == ",")
    is_extra_value = (
        is_closed
        & (array_depth != FILE_START)
        & ((array_depth <= 0) | (separator == ""))
    )
    is_valid_segment = ~is_closed | (
        ~is_extra_value & is_json_value(F.substr("text", F.length("lead") + 1))
    )
    skeleton_part = F.struct(
        "split",
        "serial",
        F.concat("lead", F.when(is_closed, " 0 ").otherwise("")).alias("text"),
    )
    skeleton = F.sort_array(
        F.collect_list(F.when(~is_continuation & ~is_extra_value, skeleton_part))
    )["text"]
    file_stats_df = with_prefix_df.groupBy(
        F.substring_index("file", "/", -1).alias("file_name")
    ).agg(
        F.bool_and(F.col("text").isNotNull() & is_valid_segment).alias("sound"),
        F.array_join(skeleton, "").alias("outline"),
        F.count_if(is_continuation & (array_depth == 1)).alias("further_items"),
    )
    is_well_formed = F.col("sound") & is_json_value(F.col("outline"))
    item_count = F.when(
        is_well_formed, F.json_array_length("outline") + F.col("further_items")
    )
    status = (
        F.when(item_count.isNotNull(), "ok")
        .when(is_well_formed, "not_a_list")
        .otherwise("malformed")
    )
    # Scans skip empty files, so get the file names from the directory listing.
    names_df = table_from_columns(
        spark,
        name=[
            unquote(uri.rpartition("/")[2])
            for uri in Location(spark, path).file_sizes()
        ],
    )
    all_files_df = names_df.select(F.col("name").cast("string").alias("file_name"))
    return all_files_df.join(file_stats_df, "file_name", "left").select(
        "file_name", status.alias("status"), item_count.alias("items")
    )
