"""Locale-independent helpers for string columns."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    when,
)

# All Unicode whitespace characters. The highest code point is U+3000 (ideographic space).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same characters, for use inside a regex character class.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space. Skips the slow regex for normalized ASCII, the common case."""
    is_normalized_ascii = octet_length(text) == length(text)
    for whitespace in ["  ", *(char for char in WHITE_SPACE if char < " ")]:
        is_normalized_ascii &= ~text.contains(whitespace)
    return when(is_normalized_ascii, text).otherwise(
        regexp_replace(text, f"[{SPACE_CLASS}]+", " ")
    )


def is_non_empty(text: Column) -> Column:
    """Return true if the string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
