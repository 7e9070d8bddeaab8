"""Small values that are easy to get wrong: rounding, letter case, numbers with line ends, odd feed bodies."""

import pytest
from pyspark.sql import functions as F

from metrolens.functions.numbers import count_from_text, int_from_text
from metrolens.operators.reports import share_tenths, simple_lower
from metrolens.session import dataset_output_dir
from metrolens.sources import arrival_feed as feed


def test_values(spark):
    row = spark.range(1).select(
        share_tenths(F.lit(1_000_000), F.lit(2_000_000_001)).cast("long").alias("share"),
        simple_lower(F.lit("ΑΟΣ")).alias("name"), simple_lower(F.lit("Σ")).alias("term"),
        count_from_text(F.lit("12\n")).alias("count"), int_from_text(F.lit("12\n")).alias("int")).first()
    assert row["share"] == 0 and row["term"] in row["name"]
    assert row["count"] is None and row["int"] is None


# Invented bodies, deliberately broken for the test.
@pytest.mark.parametrize(("body", "reason"), [
    ("", "malformed"), ("   ", "malformed"), ('{"realtimeArrivalList": []} xyz', "malformed"),
    ("{'realtimeArrivalList': []}", "malformed"), ('{"realtimeArrivalList": [1]}', None),
    ('{"a": 1}', "no_list"), (None, "null_body"),
])
def test_feed_bodies(spark, body, reason):
    rows = spark.createDataFrame([(1, body)], "snapshot_id long, body string").selectExpr(
        "*", "timestamp_ntz'2021-07-19' as poll_ts", "'x' as station", "timestamp_ntz'2021-07-19' as landed_ts")
    assert feed.parse_bodies(rows).first()["reason"] == reason


def test_data_folders_of_one_name_have_outputs_of_their_own(spark):
    assert dataset_output_dir(spark, "/a/metro") != dataset_output_dir(spark, "/b/metro")
