"""Connected components of a link table, and groups of rows inside a task."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.session import ensure_checkpoint_dir

#: Bits of a hash that make up its slot in a filter.
FILTER_BITS = 26


def kept(frame: DataFrame) -> DataFrame:
    """The frame's rows stored in the shared checkpoint folder, so that no lost executor takes them along."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """The name of a new folder in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def hash_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A bit for each slot of 64-bit hashes that holds any of the keys: 8 MB, however many there are."""
    slot = F.shiftrightunsigned(key, 64 - FILTER_BITS) + 1
    maps = (keys.groupBy(F.bitmap_bucket_number(slot).alias("at"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator())
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in maps:
        bits = np.frombuffer(row["bits"], np.uint8)
        found[(row["at"] - 1) * len(bits):row["at"] * len(bits)] = bits
    return found


def passes(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a hash's slot is in a filter; true for all keys and a few others."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (held[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


@contextmanager
def stored(frame: DataFrame) -> Iterator[DataFrame]:
    """The frame as a Parquet table in the shared folder, for large rows that only the block needs.

    The table is smaller than a checkpoint and is deleted at the block's end.
    """
    spark = frame.sparkSession
    folder = shared_folder(spark, "table")
    frame.write.parquet(folder)
    try:
        yield spark.read.parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def connected(links: DataFrame) -> DataFrame:
    """Maps every node of ``links`` (a, b) to the smallest node that it reaches.

    Returns (node, component_id).  Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node around it, until
    nothing changes; the number of rounds grows with the logarithm of a
    component's size.  Null ends and self-links are ignored.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(smallest.select("a", F.col("low").alias("b"))).distinct())
        edges = kept(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(roots)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with equal keys, and where each group begins (one more entry ends the last).

    The input has to be sorted by the keys within its partition.  A group that
    continues in the next batch is carried over, so callers bound a group's size.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        starts = _group_starts(table, keys)
        if len(starts) > 1:
            done = int(starts[-1])
            yield table.slice(0, done), starts
            held = table.slice(done).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(_group_starts(table, keys), table.num_rows)


def _group_starts(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    changed = np.zeros(table.num_rows, bool)
    changed[0] = True
    for key in keys:
        column = table.column(key).combine_chunks()
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed)
