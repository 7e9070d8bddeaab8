"""Streams equal their batch definitions, across restarts, late and repeated input."""

import glob
import os
from datetime import datetime

from pyspark.sql import functions as F

from metrolens.operators import arrivals as ops
from metrolens.plans import arrivals as jobs
from metrolens.sources import arrival_feed as feed
from metrolens.sources import sinks
from metrolens.sources.tables import ARRIVAL_SNAPSHOTS_SCHEMA
from metrolens.streaming import landing, live_board
from tests import golden


def land(df, folder, name):
    """Write one Parquet file and then move it into the watched folder, as a
    landing system would, so the stream never sees a half-written file."""
    staging = os.path.join(os.path.dirname(folder), "_staging", name)
    df.coalesce(1).write.mode("errorifexists").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for part in glob.glob(os.path.join(staging, "part-*.parquet")):
        os.rename(part, os.path.join(folder, f"{name}.parquet"))


def test_landing_survives_restart_and_copies(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    snaps = spark.read.schema(ARRIVAL_SNAPSHOTS_SCHEMA).parquet(os.path.join(data_dir, "arrival_snapshots.parquet"))
    bounds = snaps.agg(F.percentile_approx("snapshot_id", [0.33, 0.66])).first()[0]
    parts = [snaps.where(F.col("snapshot_id") <= bounds[0]),
             snaps.where((F.col("snapshot_id") > bounds[0]) & (F.col("snapshot_id") <= bounds[1])),
             snaps.where(F.col("snapshot_id") > bounds[1])]
    inbox = os.path.join(scratch_dir, "inbox")
    out = os.path.join(scratch_dir, "landed")

    def run():
        stream = landing.snapshot_stream(spark, inbox, files_per_batch=1)
        landing.start_landing(stream, f"{out}/records", f"{out}/quarantine", f"{out}/_checkpoint").awaitTermination()

    land(parts[0], inbox, "part0")
    run()
    land(parts[1], inbox, "part1")
    land(parts[2].unionByName(parts[1].limit(5)), inbox, "part2")  # a file that repeats earlier rows
    run()
    run()  # a restart with nothing new changes nothing

    got = landing.read_landed_records(spark, f"{out}/records")
    expected = jobs.arrival_records(spark, data_dir).select(*landing.LANDED_RECORD_COLUMNS)
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(got) == rows(expected)
    rejects = landing.read_quarantine(spark, f"{out}/quarantine")
    expected_rejects = feed.rejected(jobs.parsed_snapshots(spark, data_dir))
    assert sorted(rejects.collect()) == sorted(expected_rejects.collect())


def test_live_board_sequence(spark, scratch_dir):
    directions = ops.station_directions(feed.unnest(feed.parse_snapshots(golden.snapshots(spark)))).cache()
    inbox = os.path.join(scratch_dir, "inbox")
    board_path = os.path.join(scratch_dir, "board")
    checkpoint = os.path.join(scratch_dir, "_checkpoint")
    first = golden.snapshots(spark).where(F.col("snapshot_id") == 2)
    later = datetime(2021, 7, 24, 0, 5, 0)
    only_1003 = [r for r in golden.BOARD_RECORDS if r[1] == "1003"]

    def snapshot(sid, poll, records):
        return spark.createDataFrame([(sid, poll, golden.STATION, poll, golden.body(records))],
                                     ARRIVAL_SNAPSHOTS_SCHEMA)

    def step(df, name):
        land(df, inbox, name)
        stream = landing.snapshot_stream(spark, inbox)
        live_board.start_live_board(stream, directions, board_path, checkpoint).awaitTermination()
        return live_board.current_board(spark, board_path, directions)

    assert step(first, "s1").count() == 5
    board = step(snapshot(3, later, only_1003), "s2").collect()
    assert [(r["btrainNo"], r["slot"]) for r in board] == [("1003", 1)]
    assert step(first, "s3").count() == 1  # the first response again, landed late
    assert step(snapshot(4, datetime(2021, 7, 24, 0, 6, 0), []), "s4").count() == 0


def test_live_board_equals_board_of_latest_responses(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    got = live_board.live_board(spark, data_dir, out_dir=scratch_dir)
    latest = jobs.latest_snapshots(spark, data_dir).select("snapshot_id")
    expected = jobs.arrival_board(spark, data_dir).join(latest, "snapshot_id").select(*live_board.BOARD_COLUMNS)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(got) == rows(expected)
    assert rows(live_board.live_board(spark, data_dir, out_dir=scratch_dir)) == rows(got)


def test_landing_keeps_files_that_arrive_late_and_tables_in_part_files(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    snaps = spark.read.schema(ARRIVAL_SNAPSHOTS_SCHEMA).parquet(os.path.join(source, "arrival_snapshots.parquet"))
    middle = snaps.agg(F.percentile_approx("snapshot_id", 0.5)).first()[0]
    table = os.path.join(scratch_dir, "data", "arrival_snapshots.parquet")
    out = os.path.join(scratch_dir, "out")
    for name, part in (("newer", snaps.where(F.col("snapshot_id") > middle)),
                       ("older", snaps.where(F.col("snapshot_id") <= middle))):
        land(part, table, name)
        got = landing.arrival_stream_landing(spark, os.path.join(scratch_dir, "data"), out)
    expected = jobs.arrival_records(spark, source).select(*landing.LANDED_RECORD_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    board = live_board.live_board(spark, os.path.join(scratch_dir, "data"), out)
    assert board.count() > 0


def test_an_interrupted_board_version_leaves_the_last_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "board")
    sinks.store_version(spark.range(2), path)
    spark.range(5).write.parquet(f"{path}/v-unfinished")  # written, but the writer stopped before listing it
    assert sinks.current_version(spark, path, spark.range(1).schema).count() == 2
    assert sinks.current_version(spark, os.path.join(scratch_dir, "none"), spark.range(1).schema) is None
