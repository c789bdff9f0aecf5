"""Column expressions for string processing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    initcap,
    lit,
    lower,
    octet_length,
    split,
    substr,
    substring_index,
    translate,
)

# Unicode White_Space plus the four information separators. Spark's trim only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def has_text(column: str) -> Column:
    """Return whether a column is neither null nor ``''``. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def display_label(name: Column) -> Column:
    """Convert a name such as ``fine_tuned_answer`` to title case: ``Fine Tuned Answer``."""
    return initcap(translate(name, "_", " "))


def substring_before(text: Column, marker: str) -> Column:
    """Return the text before the first ``marker``, or the full text if it is not found."""
    return substring_index(text, marker, 1)


def substring_after(text: Column, marker: str) -> Column:
    """Return the text after the first ``marker``, or ``''`` if it is not found."""
    return _substring_from_marker(text, marker, len(marker.encode()))


def substring_from(text: Column, marker: str) -> Column:
    """Return the text from the first ``marker`` inclusive, or ``''`` if it is not found."""
    return _substring_from_marker(text, marker, 0)


def _substring_from_marker(text: Column, marker: str, byte_offset: int) -> Column:
    # Use byte offsets to avoid two character-counting passes over long strings.
    start = octet_length(substring_before(text, marker)) + (byte_offset + 1)
    return substr(text.cast("binary"), start).cast("string")


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens, or an empty array for null input."""
    tokens = split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{N}]+")
    return array_except(tokens, array(lit("")))
