"""Plan checks: no Python evaluation, filters and columns reach the scan."""

import os

from metrolens.plans import arrivals, reports, ridership


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for df in (ridership.ridership_typed(spark, data_dir), arrivals.arrival_decode(spark, data_dir),
               reports.station_search(spark, data_dir), arrivals.board_requests(spark, data_dir)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    text = plan_text(ridership.line_recode_map(spark, data_dir))
    assert "ReadSchema: struct<line_num:string>" in text
