"""Tokenizers and text metrics. No Unicode normalization is applied, and lengths are measured in code points."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column | str], Column]

# Character classes: Unicode whitespace plus the separators U+001C to U+001F, and word characters.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

WHITESPACE_TOKEN_PATTERN = f"[^{WHITESPACE}]+"
PLAIN_WORD_PATTERN = f"[{WORD_CHARACTERS}]+"
JOINED_WORD_PATTERN = (
    f"[{WORD_CHARACTERS}](?:[{WORD_CHARACTERS}÷]*[{WORD_CHARACTERS}])?"
)


def tokens_whitespace(text: Column | str) -> Column:
    """Split on Unicode whitespace into non-empty tokens, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def tokens_word(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into sequences of Unicode letters, numbers and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(PLAIN_WORD_PATTERN), 0)


def tokens_initial(text: Column | str) -> Column:
    """Tokenize for word counts by initial: like :func:`tokens_word`, but ``÷`` is allowed inside a token."""
    return F.regexp_extract_all(F.lower(text), F.lit(JOINED_WORD_PATTERN), 0)


def tokens_ascii(text: Column | str, keep_empty: bool = True) -> Column:
    """Remove everything except ASCII letters, digits and whitespace, then lowercase and split on whitespace.

    Leading or trailing whitespace produces an empty token unless ``keep_empty`` is false.
    """
    tokens = F.split(F.lower(F.regexp_replace(text, r"[^a-zA-Z0-9\s]+", "")), r"\s+")
    return tokens if keep_empty else F.array_remove(tokens, "")


def word_count(text: Column | str) -> Column:
    """Count the tokens produced by :func:`tokens_whitespace`. Returns null for null text."""
    return F.array_size(tokens_whitespace(text))


def term_count(text: Column | str, term: str) -> Column:
    """Count non-overlapping, case-insensitive occurrences of the substring ``term``. Returns null for null text."""
    return F.regexp_count(F.lower(text), F.lit(re.escape(term.lower())))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.array_join(tokens_whitespace(text), " ")
