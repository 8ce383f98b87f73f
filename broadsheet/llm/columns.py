"""Column expressions and small DataFrame helpers shared across operators."""

from collections.abc import Mapping, Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_RANGE = 2**62


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text decodable in Python: null becomes empty and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(null_to_empty(text))


def ascii_word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace; return 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(ASCII_WORD_PATTERN)).cast("long")


def hash128(*columns: Column | str) -> Column:
    """Compute a 128-bit hash of the columns. A 64-bit hash would have collisions at a trillion rows."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def restore_columns(
    column_names: Sequence[str], results: Mapping[str, Column]
) -> list[Column]:
    """Unpack the caller's columns from the ``row`` struct, which prevents name collisions, and append ``results``.

    A result replaces any input column with the same name.
    """
    columns = {name.lower(): F.col("row")[name].alias(name) for name in column_names}
    return list(
        (
            columns
            | {name.lower(): value.alias(name) for name, value in results.items()}
        ).values()
    )


def bounded_sample(
    df: DataFrame, key: Column | str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample the ``max_rows`` rows with the smallest ``key`` hashes: uniform, deterministic and partition-independent.

    Rows are prefiltered by a hash threshold so that tasks do not each send ``max_rows`` rows.
    """
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE))
    fraction = min(1.0, (max_rows + 8 * sqrt(max_rows) + 32) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
