"""Station search equals a brute-force substring test."""

import os

from pyspark.sql import functions as F

from metrolens.operators import reports


def test_search_equals_brute_force(spark):
    names = spark.createDataFrame([("AbC역",), ("abd",), ("가나다",), ("나다 라",), ("x",)], "sub_sta_nm string")
    # Made-up search requests, including a blank, mixed case and an empty term.
    terms = ["b", "ABC", "나다", " ", "다 라", "", "zz", "ab", "x"]
    requests = spark.createDataFrame([(i, "search", t) for i, t in enumerate(terms)],
                                     "request_id long, route string, term string")
    got = sorted((r["request_id"], r["sub_sta_nm"]) for r in reports.station_search(requests, names).collect())
    expected = sorted((i, n) for i, t in enumerate(terms) if t
                      for (n,) in names.collect() if t.lower() in n.lower())
    assert got == expected


def test_matches_of_one_term_come_from_many_tasks(spark):
    names = spark.createDataFrame([(f"garden {i}",) for i in range(300)], "sub_sta_nm string")
    requests = spark.createDataFrame([(1, "search", "g")], "request_id long, route string, term string")
    found = reports.station_search(requests, names).select("term", F.spark_partition_id().alias("task"))
    assert found.count() == 300 and found.select("task").distinct().count() > 4


def test_search_on_data(spark, data_root):
    from metrolens.plans import reports as jobs
    data_dir = os.path.join(data_root, "sf0.001")
    got = jobs.station_search(spark, data_dir)
    requests = spark.read.parquet(os.path.join(data_dir, "user_requests.parquet")).where(
        (F.col("route") == "search") & (F.length("term") >= 1))
    names = [r[0] for r in jobs.station_names(spark, data_dir).where("in_lines").select("sub_sta_nm").collect()]
    expected = sorted((r["request_id"], n) for r in requests.collect() for n in names
                      if r["term"].lower() in n.lower())
    assert sorted((r["request_id"], r["sub_sta_nm"]) for r in got.collect()) == expected
