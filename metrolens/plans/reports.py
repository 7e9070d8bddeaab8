"""Report jobs: formatted totals, leaderboards, station profiles, JSON
documents, catalogue views and answers to logged front-end requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens import vocabulary as V
from metrolens.functions.numbers import int_from_text
from metrolens.operators import reports, ridership, stations
from metrolens.plans.arrivals import directions_catalogue, station_board_documents
from metrolens.plans.common import fact_rollup
from metrolens.sources import tables


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview(ridership.grand_totals(fact_rollup(spark, data_dir)))


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly(ridership.yearly_totals(fact_rollup(spark, data_dir)))


def yearly_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_document(yearly_report(spark, data_dir))


def _line_boards(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    roll = fact_rollup(spark, data_dir)
    colors = tables.line_colors(spark, data_dir)
    totals = ridership.grand_totals(roll)
    boards = [reports.line_leaderboard(m, ridership.line_ranking(roll, m), colors, totals, top)
              for m in ("ride", "alight")]
    return boards[0].unionByName(boards[1])


def line_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten lines per measure with colours, total and other-lines rows and shares."""
    return _line_boards(spark, data_dir)


def leaderboard_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leaderboard_palette(_line_boards(spark, data_dir), tables.line_colors(spark, data_dir), spark)


def _station_boards(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    roll = fact_rollup(spark, data_dir)
    lines = ridership.station_lines(roll)
    boards = [reports.station_leaderboard(m, ridership.station_ranking(roll, m), lines, top)
              for m in ("ride", "alight")]
    return boards[0].unionByName(boards[1])


def station_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten stations per measure with totals and serving lines."""
    return _station_boards(spark, data_dir)


def top_station_line_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_station_line_colors(_station_boards(spark, data_dir), tables.line_colors(spark, data_dir))


def _profiles(roll: DataFrame) -> DataFrame:
    return reports.station_profiles(
        ridership.station_ranking(roll, "ride"), ridership.station_ranking(roll, "alight"),
        ridership.line_station_ranking(roll, "ride"), ridership.line_station_ranking(roll, "alight"),
        ridership.station_counts(roll))


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's ranks, totals and peer counts, network-wide and per line."""
    return _profiles(fact_rollup(spark, data_dir))


def station_profiles_supplied(spark: SparkSession, data_dir: str,
                              network_count: int = V.NETWORK_STATION_COUNT) -> DataFrame:
    sizes = tables.line_sizes(spark, data_dir).select("line_num", int_from_text(F.col("line_cnt")).alias("line_cnt"))
    return reports.station_profiles_supplied(station_profiles(spark, data_dir), sizes, network_count)


def station_profile_documents(spark: SparkSession, data_dir: str, station: str | None = None) -> DataFrame:
    """Profiles as JSON documents, of all stations or one; ranks count all stations either way."""
    roll = fact_rollup(spark, data_dir)
    profiles = _profiles(roll)
    if station is not None:
        profiles = profiles.where(F.col("sub_sta_nm") == station)
    return reports.profile_documents(profiles, ridership.station_lines(roll))


def station_page(spark: SparkSession, data_dir: str, station: str = V.INTERCHANGE_OVERRIDE,
                 direction: str | None = None) -> DataFrame:
    """What a traveller sees of one station: its profile, and its next trains for each or one direction."""
    profile = station_profile_documents(spark, data_dir, station).select(
        F.lit("profile").alias("section"), F.lit(None).cast("string").alias("direction"), "doc")
    board = station_board_documents(spark, data_dir, station, direction).select(
        F.lit("board").alias("section"), "direction", "doc")
    return profile.unionByName(board)


def profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profile_requests(tables.user_requests(spark, data_dir), station_profiles(spark, data_dir))


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = ridership.station_lines(fact_rollup(spark, data_dir))
    return reports.station_names(lines, directions_catalogue(spark, data_dir))


def station_search(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ridership.station_lines(fact_rollup(spark, data_dir)).select("sub_sta_nm")
    return reports.station_search(tables.user_requests(spark, data_dir), names)


def station_search_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station names for travellers whose typed name matches no station."""
    return stations.search_with_typos(tables.user_requests(spark, data_dir), station_names(spark, data_dir))


def direction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.direction_requests(tables.user_requests(spark, data_dir), directions_catalogue(spark, data_dir))


def network_catalog(spark: SparkSession, data_dir: str, station: str | None = None) -> DataFrame:
    """Station names, the line colour map and direction choices in one table."""
    names = station_names(spark, data_dir).select("sub_sta_nm")
    return reports.network_catalog(names, tables.line_colors(spark, data_dir),
                                   directions_catalogue(spark, data_dir), station)
