"""Totals, rankings and dimensions over the clean ridership fact.

The fact is aggregated once to (year, line, station) with both sums, a row
count and the first source position; every summary below reads that rollup,
whose size is bounded by years x lines x stations however many days are
loaded.  Sums skip nulls and are null when a group has no value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens import vocabulary as V
from metrolens.operators.cleaning import clean_names, first_positions, recode_line, typed_ridership
from metrolens.operators.ordering import rank_by, with_index

MEASURES = {"ride": "ride_pasgr_num", "alight": "alight_pasgr_num"}


def rollup(fact: DataFrame) -> DataFrame:
    """(year, line_num, sub_sta_nm) -> ride, alight, rows, first_seen."""
    return first_positions(fact, ["year", "line_num", "sub_sta_nm"],
                           ride="ride_pasgr_num", alight="alight_pasgr_num").select(
        "year", "line_num", "sub_sta_nm", "ride", "alight", "rows", "first_seen")


def landed_rollup(raw: DataFrame) -> DataFrame:
    """The rollup of landed rows of all years, under the names as landed."""
    return rollup(typed_ridership(raw.drop("work_dt")))


def sums_by_file(raw: DataFrame) -> DataFrame:
    """The landed rollup of each extract file on its own."""
    typed = typed_ridership(raw.drop("work_dt"))
    return typed.groupBy("extract_file", "year", "line_num", "sub_sta_nm").agg(
        F.sum("ride_pasgr_num").alias("ride"), F.sum("alight_pasgr_num").alias("alight"),
        F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("_line")).select(
        "*", F.struct("extract_file", F.col("_line").alias("line_no")).alias("first_seen")).drop("_line")


def clean_rollup(landed: DataFrame, years: Iterable[str] = V.FACT_YEARS) -> DataFrame:
    """The clean fact's rollup from one or more landed rollups.

    Names are cleaned here, on a few rows per station, instead of on every
    landed row.
    """
    firsts = landed.groupBy("sub_sta_nm").agg(F.min("first_seen").alias("first_seen"))
    return (landed.where(F.col("year").isin(list(years))).join(clean_names(firsts), "sub_sta_nm")
            .groupBy("year", recode_line(F.col("line_num")).alias("line_num"), F.col("clean").alias("sub_sta_nm"))
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("ride", "alight", "rows")],
                 F.min("first_seen").alias("first_seen")))


def grand_totals(roll: DataFrame) -> DataFrame:
    """One row: ara_idx 0 and network-wide sums of both measures."""
    return roll.agg(
        F.sum("ride").cast("long").alias("ride_all"),
        F.sum("alight").cast("long").alias("alight_all"),
    ).select(F.lit(0).cast("int").alias("ara_idx"), "ride_all", "alight_all")


def yearly_totals(roll: DataFrame) -> DataFrame:
    """One row per year, indexed by descending volume (ride, then alight, then year).

    At most one row per calendar year of the fact, so the index window is tiny.
    """
    years = roll.groupBy("year").agg(
        F.sum("ride").cast("long").alias("ride_year"),
        F.sum("alight").cast("long").alias("alight_year"),
    )
    w = Window.orderBy(F.col("ride_year").desc_nulls_last(), F.col("alight_year").desc_nulls_last(),
                       F.col("year").asc())
    return years.select((F.row_number().over(w) - 1).cast("int").alias("yra_idx"),
                        "year", "ride_year", "alight_year")


def line_ranking(roll: DataFrame, measure: str) -> DataFrame:
    """Total of one measure per line with a competition rank (highest first)."""
    total = f"{measure}_line"
    lines = roll.groupBy("line_num").agg(F.sum(measure).cast("long").alias(total))
    ranked = rank_by(lines, total, tiebreak=["line_num"], index_col=f"lra_{measure}_idx")
    return ranked.select(f"lra_{measure}_idx", "line_num", total, "rank")


def station_ranking(roll: DataFrame, measure: str, position: bool = False) -> DataFrame:
    """Total of one measure per station across its lines, ranked network-wide."""
    total = f"{measure}_name"
    stations = roll.groupBy("sub_sta_nm").agg(F.sum(measure).cast("long").alias(total))
    ranked = rank_by(stations, total, tiebreak=["sub_sta_nm"], index_col=f"nra_{measure}_idx",
                     position_col="position" if position else None)
    cols = [f"nra_{measure}_idx", "sub_sta_nm", total, "rank"] + (["position"] if position else [])
    return ranked.select(*cols)


def line_station_ranking(roll: DataFrame, measure: str) -> DataFrame:
    """Total of one measure per (line, station), ranked inside its line."""
    total = f"{measure}_line_name"
    pairs = roll.groupBy("line_num", "sub_sta_nm").agg(F.sum(measure).cast("long").alias(total))
    ranked = rank_by(pairs, total, partition_by=["line_num"], tiebreak=["sub_sta_nm"],
                     index_col=f"nrl_{measure}_idx")
    return ranked.select(f"nrl_{measure}_idx", "line_num", "sub_sta_nm", total, "rank")


def line_station_totals(roll: DataFrame) -> DataFrame:
    """Both sums and the row count per (line, station)."""
    return roll.groupBy("line_num", "sub_sta_nm").agg(
        F.sum("ride").cast("long").alias("ride"),
        F.sum("alight").cast("long").alias("alight"),
        F.sum("rows").cast("long").alias("rows"),
    )


def distinct_lines(roll: DataFrame) -> DataFrame:
    return roll.select("line_num").distinct()


def station_counts(roll: DataFrame) -> DataFrame:
    """Stations per line, plus a network row (line_num null) counting each station once."""
    pairs = roll.select("line_num", "sub_sta_nm").distinct()
    per_line = pairs.groupBy("line_num").agg(F.count(F.lit(1)).cast("long").alias("stations"))
    network = (pairs.select("sub_sta_nm").distinct()
               .agg(F.count(F.lit(1)).cast("long").alias("stations"))
               .select(F.lit(None).cast("string").alias("line_num"), "stations"))
    return per_line.unionByName(network)


def station_lines(roll: DataFrame) -> DataFrame:
    """Each station's lines, comma-joined in the order each pair first appears.

    A station has one entry per line serving it, so collecting per station is
    bounded by the number of lines.  lsn_idx follows each station's own first
    source position.
    """
    pairs = roll.groupBy("sub_sta_nm", "line_num").agg(F.min("first_seen").alias("first_seen"))
    per_station = pairs.groupBy("sub_sta_nm").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("first_seen", "line_num"))),
                        lambda s: s["line_num"]),
            ",").alias("line_num"),
        F.min("first_seen").alias("first_seen"),
    )
    indexed = with_index(per_station, [F.col("first_seen").asc()], "lsn_idx", "int")
    return indexed.select("lsn_idx", "sub_sta_nm", "line_num")


def station_yearly_trend(roll: DataFrame) -> DataFrame:
    """Both sums per station and year, with the change in boardings since the
    station's previous year in the fact (one row per year, so the window per
    station holds at most the fact's years)."""
    years = roll.groupBy("sub_sta_nm", "year").agg(
        F.sum("ride").cast("long").alias("ride"), F.sum("alight").cast("long").alias("alight"))
    w = Window.partitionBy("sub_sta_nm").orderBy("year")
    return years.select("sub_sta_nm", "year", "ride", "alight",
                        (F.col("ride") - F.lag("ride").over(w)).cast("long").alias("ride_change"))


def line_share_by_year(roll: DataFrame) -> DataFrame:
    """Each line's boardings per year, its rank within the year and its share
    of the year's boardings in tenths of a percent, rounded half up."""
    from metrolens.operators.reports import share_tenths

    lines = roll.groupBy("year", "line_num").agg(F.sum("ride").cast("long").alias("ride"))
    totals = roll.groupBy("year").agg(F.sum("ride").cast("long").alias("_year_ride"))
    ranked = rank_by(lines, "ride", partition_by=["year"], tiebreak=["line_num"])
    return ranked.join(totals, "year").select(
        "year", "line_num", "ride", "rank",
        (share_tenths(F.col("ride"), F.col("_year_ride")) / F.lit(10.0)).cast("double").alias("share"))
