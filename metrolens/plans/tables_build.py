"""Jobs that write: CSV exports, the revision upsert and the one-run build of
all thirteen report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.functions.numbers import int_from_text
from metrolens.operators import cleaning, ridership
from metrolens.operators.ordering import with_index
from metrolens.plans.arrivals import directions_catalogue
from metrolens.plans.common import clean_fact, fact_rollup, out_path
from metrolens.plans.ridership import in_source_order
from metrolens.session import ensure_checkpoint_dir
from metrolens.sources import sinks, tables

EXPORT_COLUMNS = ["use_dt", "line_num", "sub_sta_nm", "ride_pasgr_num", "alight_pasgr_num", "work_dt"]

EXPORT_SCHEMA = T.StructType([
    T.StructField("use_dt", T.StringType()),
    T.StructField("line_num", T.StringType()),
    T.StructField("sub_sta_nm", T.StringType()),
    T.StructField("ride_pasgr_num", T.IntegerType()),
    T.StructField("alight_pasgr_num", T.IntegerType()),
    T.StructField("work_dt", T.StringType()),
    T.StructField("year", T.StringType()),
])

STATION_LINES_SCHEMA = T.StructType([
    T.StructField("sub_sta_nm", T.StringType()),
    T.StructField("line_num", T.StringType()),
])

UPSERT_KEY = ["use_dt", "line_num", "sub_sta_nm"]
UPSERT_COLUMNS = ["extract_file", "line_no", "use_dt", "line_num", "sub_sta_nm", "ride_pasgr_num",
                  "alight_pasgr_num", "work_dt"]
REVISION_SUFFIX = "_rev.csv"


def station_lines_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the station-to-lines list as headed UTF-8 CSV with a byte-order
    mark; returns the rows read back from the files."""
    lines = ridership.station_lines(fact_rollup(spark, data_dir)).select("sub_sta_nm", "line_num")
    path = out_path(spark, data_dir, "station_lines_csv", out_dir)
    sinks.export_csv(lines, path, byte_order_mark=True)
    return sinks.read_csv_export(spark, path, STATION_LINES_SCHEMA)


def yearly_extract_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean fact as headed CSV, one folder per year; returns the
    rows per year counted from the written files."""
    fact = clean_fact(spark, data_dir).select(*EXPORT_COLUMNS, "year")
    path = out_path(spark, data_dir, "yearly_extracts", out_dir)
    sinks.export_csv(fact, path, partition_by=["year"])
    written = sinks.read_csv_export(spark, path, EXPORT_SCHEMA)
    return written.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def upsert(stored: DataFrame, delta: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``stored`` whose key no ``delta`` row has, plus every delta row."""
    kept = stored.join(delta.select(*key).distinct(), key, "left_anti").select(*stored.columns)
    return kept.unionByName(delta)


def fact_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the revision files' rows to the clean fact as an upsert on
    (day, line, station) and store the result as a new version, which readers
    find through ``sinks.current_version`` once it is complete.  Each run starts
    from the extracts as they are now, so newly landed rows are in it."""
    ensure_checkpoint_dir(spark)
    fact = clean_fact(spark, data_dir).select(*UPSERT_COLUMNS)
    is_revision = F.col("extract_file").endswith(REVISION_SUFFIX)
    # Revision rows are a small share of the fact; materialise them once.
    base, delta = fact.where(~is_revision), fact.where(is_revision).checkpoint(eager=True)
    merged = upsert(base, delta, UPSERT_KEY)
    version = sinks.store_version(merged, out_path(spark, data_dir, "fact_upserted", out_dir))
    return sinks.read_table(spark, version, merged.schema)


def build_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the fact, eight summaries and four dimensions in one
    run.  The clean fact is stored once (partitioned by year) and everything
    else is derived from the stored copy and its checkpointed rollup.
    Returns one row per table: name, stored rows and path."""
    ensure_checkpoint_dir(spark)

    def path(name: str) -> str:
        return out_path(spark, data_dir, f"tables/{name}", out_dir)

    fact = sinks.store_table(clean_fact(spark, data_dir).select(*cleaning.FACT_COLUMNS),
                             path("clean_ridership"), ["year"])
    roll = ridership.rollup(fact).checkpoint(eager=True)
    indexed = in_source_order(fact)
    sizes = tables.line_sizes(spark, data_dir).select("line_num", int_from_text(F.col("line_cnt")).alias("line_cnt"))
    built = {
        "all_result": indexed.select("idx", "use_dt", "line_num", "sub_sta_nm", "ride_pasgr_num",
                                     "alight_pasgr_num", "work_dt"),
        "ara": ridership.grand_totals(roll),
        "yra": ridership.yearly_totals(roll),
        "lra_ride": ridership.line_ranking(roll, "ride"),
        "lra_alight": ridership.line_ranking(roll, "alight"),
        "nra_ride": ridership.station_ranking(roll, "ride"),
        "nra_alight": ridership.station_ranking(roll, "alight"),
        "nrl_ride": ridership.line_station_ranking(roll, "ride"),
        "nrl_alight": ridership.line_station_ranking(roll, "alight"),
        "lsn": ridership.station_lines(roll),
        "lc": with_index(tables.line_colors(spark, data_dir), [F.col("line_num").asc()], "lc_idx", "int")
        .select("lc_idx", "line_num", "color"),
        "lct": with_index(sizes, [F.col("line_num").asc()], "lct_idx", "int").select("lct_idx", "line_num",
                                                                                   "line_cnt"),
        "direction": directions_catalogue(spark, data_dir),
    }
    counts = []
    for name, df in built.items():
        stored = sinks.store_table(df, path(name))
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path(name)).alias("path")))
    return reduce(DataFrame.unionByName, counts)
