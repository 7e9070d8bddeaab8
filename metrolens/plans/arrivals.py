"""Arrival-feed jobs: landed responses to records, quarantine, the direction
catalogue, next trains, boards and request answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators import arrivals as ops
from metrolens.plans.common import out_path
from metrolens.sources import arrival_feed as feed
from metrolens.sources import sinks, tables

RECORD_COLUMNS = ["snapshot_id", "poll_ts", "station", "pos", *feed.RECORD_FIELDS]


def parsed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_snapshots(tables.arrival_snapshots(spark, data_dir))


def arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per train record of every accepted response."""
    return feed.unnest(parsed_snapshots(spark, data_dir)).select(*RECORD_COLUMNS)


def snapshot_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusable responses with the reason, written to the quarantine table."""
    rejects = feed.rejected(parsed_snapshots(spark, data_dir))
    return sinks.store_table(rejects, out_path(spark, data_dir, "snapshot_quarantine", out_dir))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_per_station(feed.accepted(parsed_snapshots(spark, data_dir)))


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_snapshots(feed.accepted(parsed_snapshots(spark, data_dir)))


def snapshot_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    capped = ops.cap_records(arrival_records(spark, data_dir))
    return capped.select("snapshot_id", "pos", "statnNm", "btrainNo", "trainLineNm", "barvlDt", "arvlCd",
                         "recptnDt")


def arrival_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    collapsed = ops.collapse_trains(arrival_records(spark, data_dir).drop("poll_ts", "station"))
    return collapsed.select("snapshot_id", "statnNm", "btrainNo", "first_pos", "last_pos", "trainLineNm",
                            "btrainSttus", "barvlDt", "arvlCd", "recptnDt")


def arrival_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = ops.decode(arrival_records(spark, data_dir), F.col("poll_ts"))
    return decoded.select("snapshot_id", "pos", "train_line", "service_class", "status", "eta_raw", "eta_s",
                          "eta_label", "received_label")


def arrival_decode_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = ops.decode(arrival_records(spark, data_dir), F.col("poll_ts"), clamp=True)
    return decoded.select("snapshot_id", "pos", "eta_raw", "age_s", "eta_s", "eta_label")


def _network_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that list every station, the only ones that directions are taken from."""
    return feed.parse_snapshots(tables.arrival_snapshots(spark, data_dir).where(F.col("station").isNull()))


def directions_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_directions(feed.unnest(_network_wide(spark, data_dir)))


def station_directions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The direction dimension table, replaced on every run."""
    return sinks.store_table(directions_catalogue(spark, data_dir),
                             out_path(spark, data_dir, "direction", out_dir))


def station_trains(parsed: DataFrame) -> DataFrame:
    """Trains of each station-level response: capped, repeated trains collapsed."""
    records = feed.unnest(parsed).where(F.col("station").isNotNull())
    return ops.collapse_trains(ops.cap_records(records))


def _next_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    polled = feed.parse_snapshots(tables.arrival_snapshots(spark, data_dir).where(F.col("station").isNotNull()))
    return ops.trains_by_direction(station_trains(polled), directions_catalogue(spark, data_dir))


def next_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    return _next_trains(spark, data_dir).select("snapshot_id", "station", "direction", "slot", "btrainNo",
                                                "first_pos", ops.A.eta_raw(F.col("barvlDt")).alias("eta_raw"))


BOARD_COLUMNS = ["snapshot_id", "station", "direction", "slot", "btrainNo", "train_line", "service_class",
                 "status", "eta_raw", "eta_s", "eta_label", "received_label"]


def board_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode(_next_trains(spark, data_dir), F.col("poll_ts"))


def arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next two trains per station response and direction, decoded at poll time."""
    return board_rows(spark, data_dir).select(*BOARD_COLUMNS)


def this_and_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.this_and_next(board_rows(spark, data_dir)).select(
        "snapshot_id", "station", "direction", "this_train", "this_eta", "next_train", "next_eta")


def arrival_board_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.board_documents(board_rows(spark, data_dir))


def station_board_documents(spark: SparkSession, data_dir: str, station: str,
                            direction: str | None = None) -> DataFrame:
    """One station's current board, a document per direction, from its newest response.

    Of the station's responses only the newest is unnested, and network-wide
    ones are read for this station's directions only.
    """
    snapshots = tables.arrival_snapshots(spark, data_dir)
    own = feed.parse_snapshots(snapshots.where(F.col("station") == station))
    newest = ops.latest_per_station(feed.accepted(own)).select("snapshot_id")
    network = feed.unnest(feed.parse_snapshots(snapshots.where(F.col("station").isNull())))
    board = ops.trains_by_direction(station_trains(own.join(newest, "snapshot_id", "left_semi")),
                                    ops.station_directions(network.where(F.col("statnNm") == station)))
    if direction is not None:
        board = board.where(F.col("direction") == direction)
    return ops.board_documents(ops.decode(board, F.col("poll_ts")))


def board_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stale each station's newest response was when travellers asked for its board."""
    requests = tables.user_requests(spark, data_dir).where(
        (F.col("route") == "board") & F.col("direction").isNotNull())
    return ops.request_latency(requests, feed.accepted(parsed_snapshots(spark, data_dir)))


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the feed's arrival estimates were off, per station."""
    return ops.eta_accuracy(arrival_records(spark, data_dir))


def headway_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long passengers wait between trains, per station, direction and hour."""
    return ops.headway_percentiles(arrival_records(spark, data_dir))


def board_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer logged board requests from the newest response at request time."""
    parsed = parsed_snapshots(spark, data_dir)
    requests = tables.user_requests(spark, data_dir).where(
        (F.col("route") == "board") & F.col("direction").isNotNull())
    found = ops.newest_before(requests, feed.accepted(parsed), "term", "requested_at").where(
        F.col("snapshot_id").isNotNull())
    asked = found.drop("poll_ts").join(requests.select("request_id", F.col("direction").alias("_dir")), "request_id")
    trains = station_trains(parsed).drop("poll_ts", "station")
    candidates = asked.join(trains, "snapshot_id").withColumn("_group", F.col("request_id"))
    picked = ops.trains_by_direction(candidates, None, direction_col="_dir")
    decoded = ops.decode(picked, F.col("requested_at"))
    return decoded.select("request_id", "slot", "snapshot_id", "btrainNo", "train_line", "service_class",
                          "status", "eta_raw", "eta_s", "eta_label", "received_label")
