"""Cleaning landed ridership extracts into the canonical daily fact.

Order matters: counts are typed, station aliases are resolved over every year,
the interchange override is applied, lines are recoded, and only then are the
days outside 2015-2020 dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens import vocabulary as V
from metrolens.functions.numbers import count_from_text
from metrolens.functions.text import base_name, year_of

SOURCE_KEY = ["extract_file", "line_no"]

FACT_COLUMNS = ["extract_file", "line_no", "use_dt", "year", "line_num", "sub_sta_nm",
                "ride_pasgr_num", "alight_pasgr_num", "work_dt"]


def source_position() -> Column:
    """A row's place in source order: file name, then row number within it."""
    return F.struct(F.col("extract_file"), F.col("line_no"))


def typed_ridership(raw: DataFrame) -> DataFrame:
    """One row per distinct source row, counts read as integers, all years kept.

    Copies landed twice share (extract_file, line_no) and are identical in
    every column, so a plain ``distinct`` keeps one of them and runs as a hash
    aggregation.  Copies are rare, so combining map-side saves nothing: rows
    are hash-partitioned on the key first and deduplicated after the shuffle,
    in parallel.  Names and days are copied unchanged.
    """
    return raw.repartition(*SOURCE_KEY).distinct().select(
        "extract_file", "line_no", "use_dt",
        year_of(F.col("use_dt")).alias("year"),
        "line_num", "sub_sta_nm",
        count_from_text(F.col("ride_pasgr_num")).alias("ride_pasgr_num"),
        count_from_text(F.col("alight_pasgr_num")).alias("alight_pasgr_num"),
        *[c for c in ("work_dt",) if c in raw.columns],
    )


def first_positions(df: DataFrame, keys: list[str], **sums) -> DataFrame:
    """Earliest source position per key, plus optional sums and a row count.

    Taken in two steps: the earliest row number per (key, file) is a plain
    hash aggregation over numbers, and only that small result is reduced to
    the earliest (file, row) per key.
    """
    per_file = df.groupBy(*keys, "extract_file").agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("_rows"),
        *[F.sum(col).alias(name) for name, col in sums.items()])
    return per_file.groupBy(*keys).agg(
        F.min(source_position()).alias("first_seen"), F.sum("_rows").alias("rows"),
        *[F.sum(name).cast("long").alias(name) for name in sums])


def name_first_seen(raw: DataFrame) -> DataFrame:
    """Each raw station name with its earliest source position."""
    return first_positions(raw, ["sub_sta_nm"]).select("sub_sta_nm", "first_seen")


def station_alias_map(raw: DataFrame) -> DataFrame:
    """Bare names that also occur with a bracketed suffix -> the variant seen first.

    A variant's base is the text before its first '(' (not trimmed).  Names are
    compared exactly.
    """
    return _aliases(name_first_seen(raw))


def _aliases(firsts: DataFrame) -> DataFrame:
    return _resolved(firsts).where(F.col("resolved").isNotNull())


def _resolved(firsts: DataFrame) -> DataFrame:
    """Each name with the variant that replaces it, null for names that stay.

    A name's base groups it with its variants, a handful of renamings, so one
    pass over the names is enough.
    """
    has_bracket = F.col("sub_sta_nm").contains("(")
    groups = firsts.groupBy(base_name(F.col("sub_sta_nm"))).agg(
        F.min(F.when(has_bracket, F.struct("first_seen", "sub_sta_nm")))["sub_sta_nm"].alias("variant"),
        F.collect_list("sub_sta_nm").alias("names"))
    return groups.select(F.explode("names").alias("sub_sta_nm"), "variant").select(
        "sub_sta_nm", F.when(~has_bracket, F.col("variant")).alias("resolved"))


def override_interchange(name: Column, marker: str = V.INTERCHANGE_OVERRIDE) -> Column:
    """Any name containing the interchange's name becomes exactly that name."""
    return F.when(name.contains(marker), F.lit(marker)).otherwise(name)


def station_name_map(raw: DataFrame) -> DataFrame:
    """Every raw station name -> its clean name (alias resolution, then override)."""
    return clean_names(name_first_seen(raw))


def clean_names(firsts: DataFrame) -> DataFrame:
    """Clean names from each raw name's first source position."""
    return _resolved(firsts).select(
        "sub_sta_nm",
        override_interchange(F.coalesce(F.col("resolved"), F.col("sub_sta_nm"))).alias("clean"),
    )


def recode_line(line: Column, mapping: Mapping[str, str] = V.LINE_RECODE) -> Column:
    """Old line spellings to current names by exact match; others unchanged."""
    pairs = []
    for old, new in mapping.items():
        pairs += [F.lit(old), F.lit(new)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), line), line)


def line_recode_map(raw: DataFrame, mapping: Mapping[str, str] = V.LINE_RECODE) -> DataFrame:
    """Every raw line spelling with its canonical name and whether it changed."""
    lines = raw.select("line_num").distinct()
    canonical = recode_line(F.col("line_num"), mapping)
    return lines.select("line_num", canonical.alias("canonical"),
                        (canonical != F.col("line_num")).alias("recoded"))


def year_filter(df: DataFrame, years: Iterable[str] = V.FACT_YEARS, day_col: str = "use_dt") -> DataFrame:
    """Keep rows whose day starts with one of ``years``."""
    return df.where(year_of(F.col(day_col)).isin(list(years)))


def clean_ridership(raw: DataFrame, years: Iterable[str] = V.FACT_YEARS,
                    names: DataFrame | None = None) -> DataFrame:
    """Raw extracts -> the clean fact, one row per distinct source row.

    The name map is derived from every year of ``raw``; the year filter is
    applied afterwards (Catalyst pushes it below the join).  ``names`` replaces
    the map where ``raw`` holds only a part of the landed rows.
    """
    typed = typed_ridership(raw)
    names = (names or station_name_map(raw)).withColumnRenamed("sub_sta_nm", "_raw_name")
    joined = typed.join(names, typed["sub_sta_nm"] == names["_raw_name"], "left")
    fact = joined.select(
        "extract_file", "line_no", "use_dt", "year",
        recode_line(F.col("line_num")).alias("line_num"),
        F.coalesce(F.col("clean"), F.col("sub_sta_nm")).alias("sub_sta_nm"),
        "ride_pasgr_num", "alight_pasgr_num", "work_dt",
    )
    return year_filter(fact, years)


def quality_report(raw: DataFrame, years: Iterable[str] = V.FACT_YEARS) -> DataFrame:
    """Per landed file: rows, extra copies, unreadable counts, days outside the
    fact years and missing work dates, in one scan."""
    # Copies are identical rows, so grouping on every column groups by source row.
    per_row = raw.repartition(*SOURCE_KEY).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies")) \
        .withColumnRenamed("ride_pasgr_num", "ride").withColumnRenamed("alight_pasgr_num", "alight")

    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return per_row.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("extra_copies"),
        flag(count_from_text(F.col("ride")).isNull()).alias("bad_ride"),
        flag(count_from_text(F.col("alight")).isNull()).alias("bad_alight"),
        flag(~F.coalesce(year_of(F.col("use_dt")).isin(list(years)), F.lit(False))).alias("outside_years"),
        flag(F.col("work_dt").isNull()).alias("missing_work_dt"),
    )
