"""Reading numbers out of landed text and writing them for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits, and an optional fraction of ASCII digits.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def count_from_text(text: Column) -> Column:
    """Landed count text to a 32-bit integer, truncating any fraction.

    Surrounding blanks are ignored ('1234.0' is 1234, '37.6' is 37); anything
    that is not a plain decimal number ('1,204', 'N/A', full-width digits), or
    does not fit 32 bits, becomes null.
    """
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    return F.when(t.rlike(_DECIMAL_TEXT), whole.try_cast("int"))


def int_from_text(text: Column) -> Column:
    """Base-10 integer text (optional sign, surrounding blanks) to int, else null."""
    t = F.trim(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def grouped(value: Column) -> Column:
    """An integer with ',' between groups of three digits; null stays null."""
    return F.format_number(value, 0)


def with_suffix(value: Column, suffix: str) -> Column:
    """Grouped integer followed by a unit word, e.g. '1,234건'; null stays null."""
    return F.concat(grouped(value), F.lit(suffix))
