"""The live arrival board.

The stream keeps, per polled station, only its newest usable response
(greatest poll time, ties to the greater id) with ``max_by`` in update mode,
so state is one response per station however long the stream runs.  Each
micro-batch rebuilds the board rows of the stations it touched and writes a
new board version in which those stations' rows are replaced; a replayed
batch writes the same version again, and a late, older response never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.operators import arrivals as ops
from metrolens.plans.arrivals import directions_catalogue
from metrolens.plans.common import out_path
from metrolens.sources import arrival_feed as feed
from metrolens.session import ensure_checkpoint_dir
from metrolens.sources import sinks
from metrolens.streaming.landing import landed_responses, snapshot_stream

#: Board versions that stay for readers which began before a newer one came.
KEPT_VERSIONS = 5

BOARD_COLUMNS = ["station", "snapshot_id", "direction", "slot", "btrainNo", "train_line", "service_class",
                 "status", "eta_s", "eta_label", "received_label"]


def newest_per_station(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: each station's newest accepted response."""
    parsed = feed.accepted(feed.parse_bodies(stream)).where(F.col("station").isNotNull())
    newest = F.max_by(F.struct("snapshot_id", "poll_ts", "records"), F.struct("poll_ts", "snapshot_id"))
    return parsed.groupBy("station").agg(newest.alias("_s")).select(
        "station", "_s.snapshot_id", "_s.poll_ts", "_s.records")


def board_for(newest: DataFrame, directions: DataFrame) -> DataFrame:
    """Board rows of the given responses (one per station)."""
    as_parsed = newest.withColumn("reason", F.lit(None).cast("string"))
    records = feed.unnest(as_parsed)
    trains = ops.collapse_trains(ops.cap_records(records))
    picked = ops.trains_by_direction(trains, directions)
    return ops.decode(picked, F.col("poll_ts")).select(*BOARD_COLUMNS)


def board_schema(spark: SparkSession, directions: DataFrame):
    empty = spark.createDataFrame([], "station string, snapshot_id bigint, poll_ts timestamp_ntz, "
                                      f"records {feed.RECORDS_TYPE.simpleString()}")
    return board_for(empty, directions).schema


def start_live_board(stream: DataFrame, directions: DataFrame, board_path: str, checkpoint_path: str,
                     available_now: bool = True) -> StreamingQuery:
    spark = stream.sparkSession
    ensure_checkpoint_dir(spark)
    schema = board_schema(spark, directions)
    written: list[str] = []

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        updated = updated.checkpoint()  # it is used twice
        fresh = board_for(updated, directions)
        current = sinks.current_version(spark, board_path, schema)
        if current is None:
            current = spark.createDataFrame([], schema)
        kept = current.join(updated.select("station"), "station", "left_anti")
        written.append(sinks.store_version(kept.unionByName(fresh), board_path))
        while len(written) > KEPT_VERSIONS:
            sinks.drop_folder(spark, written.pop(0))

    writer = (newest_per_station(stream).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_board(spark: SparkSession, board_path: str, directions: DataFrame) -> DataFrame:
    board = sinks.current_version(spark, board_path, board_schema(spark, directions))
    return board if board is not None else spark.createDataFrame([], board_schema(spark, directions))


def live_board(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the live board over the data folder's responses as a stream and
    return the board as it stands afterwards (reruns resume)."""
    ensure_checkpoint_dir(spark)
    base = out_path(spark, data_dir, "live_board", out_dir)
    directions = directions_catalogue(spark, data_dir).checkpoint(eager=True)
    stream = snapshot_stream(spark, landed_responses(data_dir))
    query = start_live_board(stream, directions, f"{base}/board", f"{base}/_checkpoint")
    query.awaitTermination()
    return current_board(spark, f"{base}/board", directions)
