"""Distributed positions and ranks equal their single-task definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from metrolens.operators.ordering import rank_by, with_index
from metrolens.operators.prefix import prefix_max


def test_index_is_contiguous_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    rows = with_index(df, [F.col("k").asc()], "idx").collect()
    assert sorted(r["idx"] for r in rows) == list(range(5000))
    assert all(r["idx"] == r["k"] for r in rows)


values = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-3, 3))),
                  min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(values)
def test_rank_matches_window_rank(spark, rows):
    df = spark.createDataFrame([(g, v, f"n{i:03d}") for i, (g, v) in enumerate(rows)],
                               "g string, v long, name string").repartition(3)
    ours = rank_by(df, "v", partition_by=["g"], tiebreak=["name"], position_col="position", index_col="idx")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    w_pos = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("name"))
    w_idx = Window.orderBy("g", F.col("v").desc_nulls_last(), "name")
    expected = df.select("g", "v", "name", F.rank().over(w).alias("rank"),
                         F.row_number().over(w_pos).alias("position"), (F.row_number().over(w_idx) - 1).alias("idx"))
    cols = ["g", "v", "name", "rank", "position", "idx"]
    def by_name(df):
        return sorted(df.select(*cols).collect(), key=lambda r: r["name"])

    assert by_name(ours) == by_name(expected)


def test_prefix_max_matches_running_window(spark):
    rows = [("x" if i % 3 else "y", i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    ours = prefix_max(df, ["k"], [F.col("t")], F.floor(F.col("t") / 17), F.col("v"), "m", inclusive=False)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("k", "t", "v", F.max("v").over(w).alias("m"))
    assert sorted(ours.select("k", "t", "v", "m").collect()) == sorted(expected.collect())
