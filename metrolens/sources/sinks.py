"""Sinks: stored tables (Parquet, replaced on rerun), versioned tables for
upserts, and headed CSV exports."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
_CURRENT = "_versions"
_VERSIONS = "written long, version string"


def store_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier version, and
    return the stored table read back (which also cuts the lineage)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its known schema (partition values keep their types)."""
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select(*[F.col(f.name) for f in schema.fields]))


def store_version(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as a new version of ``table_path`` and return its folder.

    The version counts once its name is in the list of versions.  Names are
    only ever added, each by one atomic write, so a reader always finds a
    complete version, and an interrupted writer leaves the last one in place.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table_path.rstrip('/')}/{version}")
    spark.createDataFrame([(time.time_ns(), version)], _VERSIONS).coalesce(1).write.mode("append").json(
        f"{table_path.rstrip('/')}/{_CURRENT}")
    return f"{table_path.rstrip('/')}/{version}"


def current_version(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame | None:
    """The newest complete version, or None when nothing is stored yet."""
    versions = read_if_stored(spark.read.schema(_VERSIONS).format("json"), f"{table_path.rstrip('/')}/{_CURRENT}")
    row = versions.agg(F.max(F.struct("written", "version")).alias("v")).first() if versions else None
    if row is None or row["v"] is None:
        return None
    return read_table(spark, f"{table_path.rstrip('/')}/{row['v']['version']}", schema)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def read_if_stored(reader: DataFrameReader, path: str) -> DataFrame | None:
    """What the reader finds at ``path``; None if the path doesn't exist.  Other errors are raised."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def export_csv(df: DataFrame, path: str, byte_order_mark: bool = False,
               partition_by: Sequence[str] = ()) -> None:
    """Headed UTF-8 CSV, replacing earlier output; nulls as empty fields.

    With ``byte_order_mark`` each file starts with U+FEFF: the mark is written
    as the first character of the first header name, which a reader that
    understands the mark strips again.
    """
    out = df
    if byte_order_mark and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    writer = (out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
              .option("nullValue", "").option("emptyValue", '""')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a headed CSV export with an explicit schema."""
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("enforceSchema", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
