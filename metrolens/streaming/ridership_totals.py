"""Totals per year, line and station kept current while extract rows land.

Each micro-batch stores its totals under the names as landed, with the place
where each name was first seen.  Clean names are given when the totals are
read, so a renaming that lands later moves all earlier totals along.  Rows that
an earlier batch has counted are left out; a batch that is replayed after a
failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.operators import cleaning, ridership
from metrolens.plans.common import out_path
from metrolens.sources import sinks
from metrolens.sources.tables import RIDERSHIP_RAW_SCHEMA

_COUNTED = "line_no bigint, batch bigint, extract_file string"
_TOTALS = ("year string, line_num string, sub_sta_nm string, ride bigint, alight bigint, rows bigint, "
           "first_seen struct<extract_file: string, line_no: bigint>")


def extract_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed extract rows under ``path`` as an unbounded table."""
    reader = spark.readStream.schema(RIDERSHIP_RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_totals(stream: DataFrame, totals_path: str, checkpoint_path: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start adding the stream's rows to the totals."""
    spark, counted_path = stream.sparkSession, f"{totals_path}_counted"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("work_dt").dropDuplicates(cleaning.SOURCE_KEY)
        counted = sinks.read_if_stored(spark.read.schema(_COUNTED).format("parquet"), counted_path)
        if counted is not None:
            files = [row["extract_file"] for row in batch.select("extract_file").distinct().collect()]
            counted = counted.where((F.col("batch") != batch_id) & F.col("extract_file").isin(files))
            rows = rows.join(counted.select(*cleaning.SOURCE_KEY), cleaning.SOURCE_KEY, "left_anti")
        rows.persist()
        ridership.landed_rollup(rows).write.mode("overwrite").parquet(f"{totals_path}/batch={batch_id}")
        rows.select("line_no", "extract_file").write.mode("overwrite").partitionBy("extract_file").parquet(
            f"{counted_path}/batch={batch_id}")
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The totals of all rows counted so far, under their clean names; readable between batches."""
    landed = spark.read.schema(_TOTALS).parquet(totals_path)
    return ridership.clean_rollup(landed).drop("first_seen")


def ridership_stream_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the data folder's extract rows through the stream and return the totals (reruns resume)."""
    base = out_path(spark, data_dir, "ridership_totals", out_dir)
    # The pattern matches the table both as one file and as a folder of part files.
    stream = extract_stream(spark, f"{data_dir.rstrip('/')}/ridership_raw.parque[t]")
    start_totals(stream, f"{base}/totals", f"{base}/_checkpoint").awaitTermination()
    return current_totals(spark, f"{base}/totals")
