"""Trains' runs kept current while the feed's responses land.

A run is a chain of one train's calls at stations with no long pause.  Each
micro-batch looks up only the stored runs near its own calls, chains their
calls and the new ones again, and writes the resulting runs together with marks
for those that they replace.  So a response that lands late can extend a run or
join two, a repeated one changes nothing, and nothing already written is
touched.  A batch that is replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.operators.arrivals import train_calls
from metrolens.plans.common import out_path
from metrolens.session import ensure_checkpoint_dir
from metrolens.sources import arrival_feed as feed
from metrolens.sources import sinks
from metrolens.streaming.landing import landed_responses, snapshot_stream

#: ``replaces`` is the batch that wrote the run which the row marks as replaced; such a row has no calls.
_RUNS = ("btrainNo string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
         "calls array<struct<at: timestamp_ntz, statnNm: string>>, replaces bigint, batch bigint")


def chain_calls(calls: DataFrame, gap_minutes: int) -> DataFrame:
    """Runs of (btrainNo, statnNm, at): longest chains whose calls follow each other within the gap."""
    order = Window.partitionBy("btrainNo").orderBy("at", "statnNm")
    pause = F.col("at") > F.lag("at").over(order) + F.expr(f"interval {gap_minutes} minutes")
    return (calls.withColumn("_new", F.coalesce(pause, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(order))
            .groupBy("btrainNo", "_run").agg(
                F.min("at").alias("start_ts"), F.max("at").alias("end_ts"),
                F.array_sort(F.collect_list(F.struct("at", "statnNm"))).alias("calls")).drop("_run"))


def _live(stored: DataFrame) -> DataFrame:
    """Stored runs that no later batch has replaced."""
    gone = stored.where("calls is null").select("btrainNo", "start_ts", F.col("replaces").alias("batch"))
    return stored.where("calls is not null").join(gone, ["btrainNo", "start_ts", "batch"], "left_anti")


def _near(runs: DataFrame, calls: DataFrame, gap_minutes: int) -> DataFrame:
    """Runs that one of the calls extends, touches or joins; days keep a train's years apart."""
    gap = F.expr(f"interval {gap_minutes} minutes")
    days = F.sequence(F.to_date(F.col("start_ts") - gap), F.to_date(F.col("end_ts") + gap))
    spread = runs.select("btrainNo", "start_ts", "end_ts", "batch", F.explode(days).alias("_day"))
    new = calls.select(F.col("btrainNo").alias("_train"), F.to_date("at").alias("_on"), "at")
    touched = spread.join(new, (F.col("btrainNo") == F.col("_train")) & (F.col("_day") == F.col("_on"))
                          & F.col("at").between(F.col("start_ts") - gap, F.col("end_ts") + gap), "left_semi")
    return runs.join(touched.select("btrainNo", "start_ts", "batch").distinct(), ["btrainNo", "start_ts", "batch"])


def start_runs(stream: DataFrame, runs_path: str, checkpoint_path: str, gap_minutes: int = 30,
               available_now: bool = True) -> StreamingQuery:
    """Start joining the stream's calls into runs."""
    spark = stream.sparkSession
    ensure_checkpoint_dir(spark)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        calls = train_calls(feed.unnest(feed.parse_bodies(batch))).checkpoint()
        stored = sinks.read_if_stored(spark.read.schema(_RUNS).format("parquet"), runs_path)
        marks = None
        if stored is not None:
            near = _near(_live(stored.where(F.col("batch") != batch_id)), calls, gap_minutes).checkpoint()
            calls = calls.unionByName(near.select("btrainNo", F.inline("calls"))).distinct()
            marks = near.select("btrainNo", "start_ts", "end_ts", F.lit(None).alias("calls"),
                                F.col("batch").alias("replaces"))
        runs = chain_calls(calls, gap_minutes).withColumn("replaces", F.lit(None).cast("long"))
        rows = runs if marks is None else runs.unionByName(marks)
        rows.write.mode("overwrite").parquet(f"{runs_path}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    """All runs so far, open ones included; readable between batches."""
    stations = F.array_distinct(F.transform("calls", lambda c: c["statnNm"]))
    return _live(spark.read.schema(_RUNS).parquet(runs_path)).select(
        "btrainNo", "start_ts", "end_ts", F.size("calls").cast("long").alias("calls"), stations.alias("stations"))


def train_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join the data folder's reports of each train into its runs through the stream (reruns resume)."""
    base = out_path(spark, data_dir, "train_runs", out_dir)
    stream = snapshot_stream(spark, landed_responses(data_dir))
    start_runs(stream, f"{base}/runs", f"{base}/_checkpoint").awaitTermination()
    return current_runs(spark, f"{base}/runs")
