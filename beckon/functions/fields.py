"""Parsers for the text fields of the raw exports.

Values are not trimmed or case-folded. Malformed values are skipped or parsed as null; they never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    split,
    substr,
    substring_index,
    trim,
    when,
)

VECTOR_SIZE = 64

# Id prefixes of the three item types.
TOPIC_PREFIX = "T"
WORD_PREFIX = "W"
CHAR_PREFIX = "SW"

# Formats of the raw fields.
TIME_PATTERN = r"\AD[0-9]{1,5}-H(?:[01]?[0-9]|2[0-3])\z"
ITEM_NUMBER_PATTERN = r"[1-9][0-9]{0,8}"
NUMBER_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]+)?(?:[eE]-[0-9]+)?"
VECTOR_PATTERN = rf"\A *{NUMBER_PATTERN}(?: +{NUMBER_PATTERN}){{{VECTOR_SIZE - 1}}} *\z"


def parse_day(column: str) -> Column:
    """Parse the day from a timestamp such as ``D3865-H22``; null if it is malformed."""
    return _cast_int_if_matches(
        column, TIME_PATTERN, substr(substring_index(column, "-", 1), lit(2))
    )


def parse_hour(column: str) -> Column:
    """Parse the hour from a timestamp such as ``D3865-H22``; null if it is malformed."""
    return _cast_int_if_matches(column, TIME_PATTERN, substring_index(column, "H", -1))


def parse_item(column: str, prefix: str) -> Column:
    """Parse the numeric id from a single item such as ``T7``; null for anything else."""
    return _cast_int_if_matches(
        column,
        rf"\A{prefix}{ITEM_NUMBER_PATTERN}\z",
        substr(column, lit(len(prefix) + 1)),
    )


def parse_items(column: str, prefix: str) -> Column:
    """Parse the numeric ids from a list such as ``T7,T40``, preserving order and duplicates.

    ``-1`` and null are parsed as an empty array.
    """
    return _extract_entries(column, f"{prefix}({ITEM_NUMBER_PATTERN})").cast(
        "array<int>"
    )


def parse_weighted_items(column: str, prefix: str) -> tuple[Column, Column]:
    """The items and the weights of a list such as ``T7:1.25,T40:0.5``, as two arrays of equal length."""
    items = _extract_entries(
        column, f"{prefix}({ITEM_NUMBER_PATTERN}):{NUMBER_PATTERN}"
    )
    weights = _extract_entries(
        column, f"{prefix}{ITEM_NUMBER_PATTERN}:({NUMBER_PATTERN})"
    )
    return items.cast("array<int>"), weights.cast("array<double>")


def is_vector(column: str) -> Column:
    """Check whether the text is exactly ``VECTOR_SIZE`` space-separated numbers."""
    return coalesce(col(column).rlike(VECTOR_PATTERN), lit(False))


def parse_vector(column: str) -> Column:
    """Parse a vector into an array of doubles; null if it is malformed."""
    return when(is_vector(column), split(trim(column), " +").cast("array<double>"))


def _cast_int_if_matches(column: str, pattern: str, digits: Column) -> Column:
    return when(col(column).rlike(pattern), digits.cast("int"))


def _extract_entries(column: str, pattern: str) -> Column:
    """Extract the first capture group from every comma-separated entry that fully matches ``pattern``."""
    text = concat(lit(","), coalesce(column, lit("")))
    return regexp_extract_all(text, lit(f",{pattern}(?![^,])"), 1)
