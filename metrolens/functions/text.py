"""String helpers for names, lists and suffixes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def year_of(day_text: Column) -> Column:
    """The year of a ``yyyyMMdd`` day: its first four characters."""
    return F.substring(day_text, 1, 4)


def base_name(name: Column) -> Column:
    """Text before the first '(' (not trimmed): 'X (a)' gives 'X '."""
    return F.substring_index(name, "(", 1)


def strip_bracket_suffix(text: Column) -> Column:
    """Cut at the first ' (' (blank then bracket); a bracket without the blank survives."""
    return F.substring_index(text, " (", 1)


def split_list(text: Column) -> Column:
    """A comma-joined list to an array."""
    return F.split(text, ",")


def join_list(items: Column) -> Column:
    """An array to a comma-joined list without blanks."""
    return F.array_join(items, ",")


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode's composed form.  Spark has no such function; use it on distinct names."""
    return text.map(lambda t: t if t is None else unicodedata.normalize("NFC", t))


@F.pandas_udf(T.StringType())
def letters(text: pd.Series) -> pd.Series:
    """Lower-case letters without spaces, each Hangul syllable taken apart.  Use it on distinct names."""
    return text.map(lambda t: t if t is None else unicodedata.normalize("NFD", t.lower()).replace(" ", ""))
