"""Ridership jobs: cleaning, the fact table, summary tables and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens import vocabulary as V
from metrolens.functions.numbers import int_from_text
from metrolens.operators import cleaning, daily, ridership, stations
from metrolens.operators.arrivals import train_calls
from metrolens.operators.ordering import number_chunks, with_index
from metrolens.plans.arrivals import arrival_records
from metrolens.plans.common import clean_fact, fact_rollup, out_path
from metrolens.sources import csv_extracts, sinks, tables


def ridership_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed extracts with integer counts, one row per source row, all years."""
    return cleaning.typed_ridership(tables.ridership_raw(spark, data_dir)).select(*cleaning.FACT_COLUMNS)


def ridership_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per landed extract file."""
    return cleaning.quality_report(tables.ridership_raw(spark, data_dir))


def station_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.station_alias_map(tables.ridership_raw(spark, data_dir))


def station_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.station_name_map(tables.ridership_raw(spark, data_dir))


def line_recode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.line_recode_map(tables.ridership_raw(spark, data_dir))


def clean_ridership(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean fact, stored partitioned by year (a rerun replaces it)."""
    fact = clean_fact(spark, data_dir).select(*cleaning.FACT_COLUMNS)
    return sinks.store_table(fact, out_path(spark, data_dir, "clean_ridership", out_dir), ["year"])


def clean_extracts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The clean fact straight from landed CSV files, whatever the order of their columns."""
    return cleaning.clean_ridership(csv_extracts.read_extracts(spark, paths)).select(*cleaning.FACT_COLUMNS)


def _revised_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact in which revisions replace the rows that they re-issue."""
    raw = tables.ridership_raw(spark, data_dir)
    return cleaning.clean_ridership(daily.without_revised(raw), names=cleaning.station_name_map(raw))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_boardings(_revised_fact(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Days on which a station's boardings were far from usual: closures, events, faulty counts."""
    return daily.unusual_days(_daily(spark, data_dir), factor)


def boarding_forecast(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """A year's daily boardings per station as forecast from the years before, beside the actual ones."""
    return daily.boarding_forecast(_daily(spark, data_dir), str(year))


def closure_periods(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """When stations were closed or their boardings shifted for good, as periods with start, end and level."""
    return daily.closure_periods(_daily(spark, data_dir), penalty)


def boardings_per_train(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Each station's daily boardings against the trains that call there, to show where trains are too few."""
    return daily.boardings_per_train(_daily(spark, data_dir), train_calls(arrival_records(spark, data_dir)), str(year))


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station the five with the most similar week, so that planners compare like with like."""
    return stations.similar_stations(stations.station_weeks(_revised_fact(spark, data_dir)))


def fewest_changes(spark: SparkSession, data_dir: str, start: str = V.INTERCHANGE_OVERRIDE) -> DataFrame:
    """How to reach every other station from ``start`` with the fewest changes of line."""
    return stations.fewest_changes(fact_rollup(spark, data_dir), start)


def in_source_order(fact: DataFrame) -> DataFrame:
    """Adds the fact's contiguous idx: by file, then row number, counted in ranges of a million row numbers."""
    ranges = fact.withColumn("_range", F.shiftright("line_no", 20))
    return number_chunks(ranges, ["extract_file", "_range"], F.col("line_no"), "idx").drop("_range")


def fact_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The keyed fact table: contiguous idx in source order, stored (replaced on rerun)."""
    table = in_source_order(clean_fact(spark, data_dir)).select(
        "idx", "use_dt", "line_num", "sub_sta_nm", "ride_pasgr_num", "alight_pasgr_num", "work_dt")
    return sinks.store_table(table, out_path(spark, data_dir, "all_result", out_dir))


def _stored(spark, data_dir, name, df, out_dir):
    return sinks.store_table(df, out_path(spark, data_dir, name, out_dir))


def grand_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "ara", ridership.grand_totals(fact_rollup(spark, data_dir)), out_dir)


def yearly_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "yra", ridership.yearly_totals(fact_rollup(spark, data_dir)), out_dir)


def line_ride_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = ridership.line_ranking(fact_rollup(spark, data_dir), "ride")
    return _stored(spark, data_dir, "lra_ride", df, out_dir)


def line_alight_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = ridership.line_ranking(fact_rollup(spark, data_dir), "alight")
    return _stored(spark, data_dir, "lra_alight", df, out_dir)


def station_ride_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = ridership.station_ranking(fact_rollup(spark, data_dir), "ride")
    return _stored(spark, data_dir, "nra_ride", df, out_dir)


def station_alight_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = ridership.station_ranking(fact_rollup(spark, data_dir), "alight")
    return _stored(spark, data_dir, "nra_alight", df, out_dir)


def line_station_ride_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = ridership.line_station_ranking(fact_rollup(spark, data_dir), "ride")
    return _stored(spark, data_dir, "nrl_ride", df, out_dir)


def line_station_alight_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = ridership.line_station_ranking(fact_rollup(spark, data_dir), "alight")
    return _stored(spark, data_dir, "nrl_alight", df, out_dir)


def station_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = ridership.station_lines(fact_rollup(spark, data_dir))
    return _stored(spark, data_dir, "lsn", df, out_dir)


def line_color_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The colour dimension indexed by line name."""
    colors = tables.line_colors(spark, data_dir)
    df = with_index(colors, [F.col("line_num").asc()], "lc_idx", "int").select("lc_idx", "line_num", "color")
    return _stored(spark, data_dir, "lc", df, out_dir)


def line_size_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The supplied stations-per-line dimension, counts read as integers."""
    sizes = tables.line_sizes(spark, data_dir).select(
        "line_num", int_from_text(F.col("line_cnt")).alias("line_cnt"))
    df = with_index(sizes, [F.col("line_num").asc()], "lct_idx", "int").select("lct_idx", "line_num", "line_cnt")
    return _stored(spark, data_dir, "lct", df, out_dir)


def line_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.line_station_totals(fact_rollup(spark, data_dir))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.distinct_lines(fact_rollup(spark, data_dir))


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.station_counts(fact_rollup(spark, data_dir))


def station_ride_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's competition rank and gap-free position by boardings."""
    ranked = ridership.station_ranking(fact_rollup(spark, data_dir), "ride", position=True)
    return ranked.select("sub_sta_nm", "ride_name", "rank", "position")


def lines_without_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with no colour, and how many fact rows they carry."""
    roll = fact_rollup(spark, data_dir)
    colors = tables.line_colors(spark, data_dir)
    lines = roll.groupBy("line_num").agg(F.sum("rows").cast("long").alias("rows"))
    return lines.join(colors, "line_num", "left_anti")


def station_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: boardings, alightings and the change in boardings."""
    return ridership.station_yearly_trend(fact_rollup(spark, data_dir))


def line_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and line: boardings, rank within the year and share of the year."""
    return ridership.line_share_by_year(fact_rollup(spark, data_dir))
