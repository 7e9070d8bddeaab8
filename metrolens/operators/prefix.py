"""Running maximum along an order within keys, split by time buckets.

A running aggregate is sequential, so a plain window over a key puts a hot
key's rows into one task.  Here the window runs per (key, bucket), where the
bucket is a monotone coarsening of the order (an hour, a range of ids); each
bucket's maximum is carried into later buckets through a window over the
per-bucket summaries, which hold one row per (key, bucket) only.

This serves both as-of lookups ("newest snapshot not after this request")
and lateness checks ("a newer snapshot already landed").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max(events: DataFrame, by: Sequence[str], order: Sequence[Column], bucket: Column,
               value: Column, name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the rows of the same key
    that come before each row in ``order`` (and the row itself when
    ``inclusive``).  ``bucket`` must not decrease along ``order``; null
    values are ignored."""
    tagged = events.withColumn("_bucket", bucket).withColumn("_val", value)
    end = Window.currentRow if inclusive else -1
    inner = (Window.partitionBy(*by, "_bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, end))
    tagged = tagged.withColumn("_within", F.max("_val").over(inner))

    summary = tagged.groupBy(*by, "_bucket").agg(F.max("_val").alias("_bmax"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*by, "_bucket", F.max("_bmax").over(before).alias("_carry"))

    joined = tagged.join(carry, [*by, "_bucket"], "left")
    result = F.when(F.col("_carry").isNull(), F.col("_within")).when(
        F.col("_within").isNull(), F.col("_carry")).otherwise(F.greatest("_within", "_carry"))
    return joined.withColumn(name, result).drop("_bucket", "_val", "_within", "_carry")
