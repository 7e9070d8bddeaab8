"""Daily boardings, forecasts, CSV extracts and streamed totals, on small rows made up for the tests."""

import os

import pytest

from metrolens.operators import arrivals, cleaning, ridership
from metrolens.plans import ridership as jobs
from metrolens.sources.tables import RIDERSHIP_RAW_SCHEMA
from metrolens.streaming import ridership_totals
from tests import golden


def _raw(spark, rows):
    return spark.createDataFrame([(day, "2호선", name, ride, "1", None, file, line)
                                  for day, name, ride, file, line in rows], RIDERSHIP_RAW_SCHEMA)


def test_forecast_beats_weekday_means(spark, data_root):
    table = jobs._daily(spark, os.path.join(data_root, "sf0.01")).toPandas()
    got = jobs.boarding_forecast(spark, os.path.join(data_root, "sf0.01")).toPandas()
    station = ["line_num", "sub_sta_nm"]
    past = table[table.year < "2019"]
    rows = (got.merge(table[["use_dt", "weekday", *station]], on=["use_dt", *station])
            .merge(past.groupby(station).ride.mean().rename("overall").reset_index(), on=station)
            .merge(past.groupby([*station, "weekday"]).ride.mean().rename("plain").reset_index(),
                   on=[*station, "weekday"], how="left"))
    assert len(rows) == len(got) and got.forecast.notna().all() and (got.forecast >= 0).all()
    plain = (rows.ride - rows.plain.fillna(rows.overall)).abs().sum()
    assert (rows.ride - rows.forecast).abs().sum() < plain


def test_streamed_totals_take_copies_once_and_follow_renamings(spark, scratch_dir):
    raw = golden.ridership_raw(spark)
    landed, totals = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "totals")
    for part in ("line_no <= 4", "line_no between 3 and 6", "line_no >= 6"):
        raw.where(part).coalesce(1).write.mode("append").parquet(landed)
        stream = ridership_totals.extract_stream(spark, landed, files_per_batch=1)
        ridership_totals.start_totals(stream, totals, os.path.join(scratch_dir, "progress")).awaitTermination()
    expected = ridership.rollup(cleaning.clean_ridership(raw)).drop("first_seen")
    assert sorted(ridership_totals.current_totals(spark, totals).collect()) == sorted(expected.collect())


def test_eta_accuracy(spark):
    rows = [("가온", "7", "99", "60", "2021-07-19 10:00:00"), ("가온", "7", "99", "60", "2021-07-19 10:00:00"),
            ("가온", "7", None, "30", "2021-07-19 10:01:00.0"), ("가온", "7", "1", "0", "2021-07-19 10:01:20"),
            ("가온", "7", "1", "0", "2021-07-19 10:05:00"), ("가온", "7", "99", "10", "2021-07-19 10:06:00"),
            ("가온", "8", "99", "10", "2021-07-19"), ("가온", None, "99", "10", "2021-07-19 10:00:00")]
    records = spark.createDataFrame(rows, "statnNm string, btrainNo string, arvlCd string, barvlDt string, "
                                          "recptnDt string")
    assert [tuple(r) for r in arrivals.eta_accuracy(records).collect()] == [("가온", 3, 2, 5.0, 15.0)]
