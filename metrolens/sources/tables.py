"""Readers for the landed input tables, always with an explicit schema.

Every landed column is read as text where the landing system wrote text, so a
malformed value can never fail the scan; typing happens in the cleaning step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RIDERSHIP_RAW_SCHEMA = T.StructType([
    T.StructField("use_dt", T.StringType()),
    T.StructField("line_num", T.StringType()),
    T.StructField("sub_sta_nm", T.StringType()),
    T.StructField("ride_pasgr_num", T.StringType()),
    T.StructField("alight_pasgr_num", T.StringType()),
    T.StructField("work_dt", T.StringType()),
    T.StructField("extract_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

ARRIVAL_SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("poll_ts", T.TimestampNTZType()),
    T.StructField("station", T.StringType()),
    T.StructField("landed_ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

USER_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("route", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("direction", T.StringType()),
])

LINE_COLORS_SCHEMA = T.StructType([
    T.StructField("line_num", T.StringType()),
    T.StructField("color", T.StringType()),
])

LINE_SIZES_SCHEMA = T.StructType([
    T.StructField("line_num", T.StringType()),
    T.StructField("line_cnt", T.StringType()),
])

SCHEMAS = {
    "ridership_raw": RIDERSHIP_RAW_SCHEMA,
    "arrival_snapshots": ARRIVAL_SNAPSHOTS_SCHEMA,
    "user_requests": USER_REQUESTS_SCHEMA,
    "line_colors": LINE_COLORS_SCHEMA,
    "line_sizes": LINE_SIZES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ridership_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "ridership_raw")


def arrival_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "arrival_snapshots")


def user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "user_requests")


def line_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "line_colors")


def line_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "line_sizes")
