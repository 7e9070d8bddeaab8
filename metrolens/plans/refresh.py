"""Totals that follow a folder of extract files without reading unchanged files again.

The stored table holds each file's sums under the names as landed, together with
the file's size and time of change.  A refresh compares these with the folder,
reads added and replaced files only, drops the sums of withdrawn ones, and
switches to the new version when it is complete.  Clean names are given when the
totals are read, so they follow the files that are there now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators import ridership
from metrolens.session import ensure_checkpoint_dir
from metrolens.sources import csv_extracts, sinks

_FILE = ["extract_file", "length", "changed"]
_SUMS = ("extract_file string, length bigint, changed timestamp, year string, line_num string, sub_sta_nm string, "
         "ride bigint, alight bigint, rows bigint, first_seen struct<extract_file: string, line_no: bigint>")


def changed_files(spark: SparkSession, folder: str, stored: DataFrame) -> tuple[DataFrame, list[str], bool]:
    """The folder's files, the paths of those that are new or replaced, and whether any was withdrawn."""
    # The files' contents aren't read, as only their listing is selected.
    listed = spark.read.format("binaryFile").load(folder).select(
        "path", F.element_at(F.split("path", "/"), -1).alias("extract_file"), "length",
        F.col("modificationTime").alias("changed")).checkpoint()
    known = stored.select(*_FILE).distinct()
    fresh = [row["path"] for row in listed.join(known, _FILE, "left_anti").select("path").collect()]
    withdrawn = not known.join(listed, "extract_file", "left_anti").isEmpty()
    return listed.drop("path"), fresh, withdrawn


def refresh_totals(spark: SparkSession, folder: str, totals_path: str) -> DataFrame:
    """Brings the totals at ``totals_path`` up to the extract files in ``folder`` and returns them.

    One row per (year, line_num, sub_sta_nm) of the clean fact: sums of both
    counts and the number of rows.  Without changed files nothing is written.
    """
    ensure_checkpoint_dir(spark)
    schema = spark.createDataFrame([], _SUMS).schema
    stored = sinks.current_version(spark, totals_path, schema)
    if stored is None:
        stored = spark.createDataFrame([], schema)
    listed, fresh, withdrawn = changed_files(spark, folder, stored)
    if fresh or withdrawn:
        kept = stored.join(listed, _FILE, "left_semi")
        if fresh:
            sums = ridership.sums_by_file(csv_extracts.read_extracts(spark, fresh))
            # A file without rows keeps its place, so that it isn't read again.
            files = listed.join(stored.select(*_FILE).distinct(), _FILE, "left_anti")
            kept = kept.unionByName(files.join(sums, "extract_file", "left").select(*schema.names))
        stored = sinks.read_table(spark, sinks.store_version(kept, totals_path), schema)
    return ridership.clean_rollup(stored.where("year is not null")).drop("first_seen")
