"""Exports and versioned writes: byte-order mark, round trips, reruns."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from metrolens.plans import ridership, tables_build
from metrolens.sources import sinks


def test_station_lines_export_has_bom_and_round_trips(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    got = tables_build.station_lines_export(spark, data_dir, out_dir=scratch_dir)
    expected = ridership.station_lines(spark, data_dir, out_dir=scratch_dir).select("sub_sta_nm", "line_num")
    assert sorted(got.collect()) == sorted(expected.collect())
    files = glob.glob(os.path.join(scratch_dir, "station_lines_csv", "*.csv"))
    assert files
    for path in files:
        with open(path, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"


def test_yearly_export_counts(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    got = {r["year"]: r["rows"] for r in tables_build.yearly_extract_export(spark, data_dir, scratch_dir).collect()}
    fact = ridership.clean_ridership(spark, data_dir, scratch_dir)
    expected = {r["year"]: r["count"] for r in fact.groupBy("year").count().collect()}
    assert got == expected
    again = {r["year"]: r["rows"] for r in tables_build.yearly_extract_export(spark, data_dir, scratch_dir).collect()}
    assert again == expected


def test_upsert_rerun_changes_nothing(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")

    def run():
        rows = tables_build.fact_upsert(spark, data_dir, scratch_dir).collect()
        return sorted(rows, key=lambda r: (r["extract_file"], r["line_no"]))

    first = run()
    assert run() == first
    assert any(r["extract_file"].endswith("_rev.csv") for r in first)


def test_upsert_that_fails_leaves_the_last_version(spark, data_root, scratch_dir):
    merged = tables_build.fact_upsert(spark, os.path.join(data_root, "sf0.001"), scratch_dir)
    table = os.path.join(scratch_dir, "fact_upserted")

    def stored():
        return sorted(sinks.current_version(spark, table, merged.schema).collect(), key=str)

    before = stored()
    assert before and before == sorted(merged.collect(), key=str)
    broken = merged.withColumn("work_dt", F.when(F.col("line_no") > 3, F.raise_error(F.lit("lost"))).cast("string"))
    with pytest.raises(Exception, match="lost"):
        sinks.store_version(broken, table)
    assert stored() == before


def test_upsert_takes_in_extracts_that_landed_since(spark, data_root, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "ridership_raw.parquet"))
    data_dir = os.path.join(scratch_dir, "data")
    table = os.path.join(data_dir, "ridership_raw.parquet")
    raw.where("extract_file < 'extract_2018'").write.parquet(table)
    before = tables_build.fact_upsert(spark, data_dir, scratch_dir).count()
    raw.where("not extract_file < 'extract_2018'").write.mode("append").parquet(table)
    after = tables_build.fact_upsert(spark, data_dir, scratch_dir).count()
    whole = tables_build.fact_upsert(spark, os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "o")).count()
    assert before < after == whole


def test_fact_index_is_contiguous(spark, data_root, scratch_dir):
    fact = ridership.fact_table(spark, os.path.join(data_root, "sf0.01"), scratch_dir)
    stats = fact.agg(F.count("*").alias("n"), F.countDistinct("idx").alias("d"), F.max("idx").alias("m")).first()
    assert stats["n"] == stats["d"] == stats["m"] + 1


def test_build_tables(spark, data_root, scratch_dir):
    rows = {r["table"]: r["rows"] for r in tables_build.build_tables(spark, os.path.join(data_root, "sf0.001"),
                                                                    scratch_dir).collect()}
    assert len(rows) == 13 and rows["ara"] == 1 and rows["all_result"] > 0
