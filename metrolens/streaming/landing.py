"""Continuous landing of feed responses as arrival records.

Each micro-batch leaves out responses that an earlier one has landed, however
late its files arrive.  The ids landed so far are kept by landing day; copies
carry the landing time of the original, so only the batch's own days are read.
A batch writes into folders of its own with overwrite and ignores what it wrote
before, so one that is replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.plans.common import out_path
from metrolens.sources import arrival_feed as feed
from metrolens.sources import sinks
from metrolens.sources.tables import ARRIVAL_SNAPSHOTS_SCHEMA

LANDED_RECORD_COLUMNS = ["snapshot_id", "poll_ts", "station", "pos", "statnNm", "btrainNo", "trainLineNm",
                         "barvlDt", "arvlCd", "recptnDt"]
_LANDED_IDS = "snapshot_id bigint, batch bigint, day date"


def landed_responses(data_dir: str) -> str:
    """A pattern for the table of responses that a stream can watch, be it one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/arrival_snapshots.parque[t]"


def snapshot_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed response files under ``path`` as an unbounded table."""
    reader = spark.readStream.schema(ARRIVAL_SNAPSHOTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_landing(stream: DataFrame, records_path: str, quarantine_path: str, checkpoint_path: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start landing ``stream`` into the records and quarantine tables."""
    spark, ids_path = stream.sparkSession, f"{records_path}_ids"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        unique = batch.dropDuplicates(["snapshot_id"]).withColumn("day", F.to_date("landed_ts"))
        before = sinks.read_if_stored(spark.read.schema(_LANDED_IDS).format("parquet"), ids_path)
        if before is not None:
            days = [row["day"] for row in unique.select("day").distinct().collect()]
            before = before.where((F.col("batch") != batch_id) & F.col("day").isin(days))
            unique = unique.join(before.select("snapshot_id"), "snapshot_id", "left_anti")
        unique.persist()
        parsed = feed.parse_bodies(unique.drop("day"))
        records = feed.unnest(parsed).select(*LANDED_RECORD_COLUMNS)
        rejects = feed.rejected(parsed)
        records.write.mode("overwrite").parquet(f"{records_path}/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        unique.select("snapshot_id", "day").write.mode("overwrite").partitionBy("day").parquet(
            f"{ids_path}/batch={batch_id}")
        unique.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed_records(spark: SparkSession, records_path: str) -> DataFrame:
    schema = feed.unnest(feed.parse_snapshots(
        spark.createDataFrame([], ARRIVAL_SNAPSHOTS_SCHEMA))).select(*LANDED_RECORD_COLUMNS).schema
    return spark.read.schema(schema).parquet(records_path).select(*LANDED_RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    schema = "snapshot_id bigint, poll_ts timestamp_ntz, station string, reason string"
    return spark.read.schema(schema).parquet(quarantine_path).select("snapshot_id", "poll_ts", "station", "reason")


def arrival_stream_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the data folder's feed responses through the stream and return
    the landed records (reruns resume from the checkpoint)."""
    base = out_path(spark, data_dir, "arrival_landing", out_dir)
    stream = snapshot_stream(spark, landed_responses(data_dir))
    query = start_landing(stream, f"{base}/records", f"{base}/quarantine", f"{base}/_checkpoint")
    query.awaitTermination()
    return read_landed_records(spark, f"{base}/records")


def arrival_stream_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_path(spark, data_dir, "arrival_landing", out_dir)
    return read_quarantine(spark, f"{base}/quarantine")
