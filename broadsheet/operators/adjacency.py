"""Parse and query a graph stored as adjacency lines ``id neighbour neighbour ...`` and name lines ``id "NAME"``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.numbers import strict_id

_NAME_LINE_PATTERN = r'(?s)\A[^ ]* (?:"(.*)"(?: |\z)|([^ ]*))'


def compute_degrees(lines: DataFrame) -> DataFrame:
    """Return the degree (``connections``) and ``line_count`` of each ``hero_id`` that starts a line.

    Every space in the trimmed line counts as one connection, so empty and duplicate tokens are included.
    """
    line = F.trim("line")
    space_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    line_degrees = lines.select(
        strict_id(F.substring_index(line, " ", 1)).alias("hero_id"),
        space_count.alias("spaces"),
    )
    return (
        line_degrees.filter(F.col("hero_id").isNotNull())
        .groupBy("hero_id")
        .agg(F.sum("spaces").alias("connections"), F.count("*").alias("line_count"))
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges from each line's first id to all its ids. The self-loop preserves isolated vertices."""
    tokens = F.split(F.trim("line"), " ")
    with_src = lines.select(
        strict_id(F.substring_index(F.trim("line"), " ", 1)).alias("src"), "line"
    )
    exploded = with_src.filter(F.col("src").isNotNull()).select(
        "src", F.explode(tokens).alias("piece")
    )
    return exploded.select("src", strict_id(F.col("piece")).alias("dst")).filter(
        F.col("dst").isNotNull()
    )


def parse_names(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into ``name_line_id, hero_id, hero_name``. An unquoted name ends at the first space."""
    quoted, unquoted = (
        F.regexp_extract("line", _NAME_LINE_PATTERN, group) for group in (1, 2)
    )
    names = lines.select(
        F.col("line_id").alias("name_line_id"),
        strict_id(F.substring_index("line", " ", 1)).alias("hero_id"),
        F.nullif(F.concat(quoted, unquoted), F.lit("")).alias("hero_name"),
    )
    return names.filter(F.col("hero_id").isNotNull())


def most_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Return the hero with the highest degree and its first listed name, if any. Ties go to the smallest id."""
    top_hero = degrees.orderBy(F.desc("connections"), "hero_id").limit(1)
    top_hero_names = names.join(F.broadcast(top_hero), "hero_id", "left_semi")
    first_name = top_hero_names.groupBy("hero_id").agg(
        F.min_by("hero_name", "name_line_id").alias("hero_name")
    )
    return top_hero.join(first_name, "hero_id", "left").select(
        "hero_id", "hero_name", "connections"
    )


def vertices_with_degree(
    degrees: DataFrame, names: DataFrame, degree: Column | int = 1
) -> DataFrame:
    """Return one row per name line for each hero with exactly ``degree`` connections."""
    matching_vertices = degrees.filter(F.col("connections") == degree)
    return names.join(matching_vertices, "hero_id").select(
        "name_line_id", "hero_id", "hero_name", "connections"
    )


def least_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Return :func:`vertices_with_degree` for the minimum positive degree across all heroes, including unnamed ones."""
    min_degree = (
        degrees.filter(F.col("connections") > 0).agg(F.min("connections")).scalar()
    )
    return vertices_with_degree(degrees, names, min_degree)
