"""Near-duplicate embeddings by randomly rotated binary codes.

A unit vector is padded, rotated and reduced to the signs of its coordinates.
Beside the code stands a correction factor, the inner product of the vector
with its own code; dividing by it makes the code an unbiased estimator of
inner products, with an error bound that follows from the factor.  Pairs whose
upper bound stays under the threshold are settled; all others are computed
again in double precision.

Vectors meet only if they have some stretch of their codes in common.  The more
vectors a label has, the longer these stretches are and the more of them there
are, so that a bucket stays about as large and a pair at the threshold is as
likely to meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.groups import connected, kept, whole_groups

#: Shortest code; longer vectors get as many bits as coordinates.
CODE_BITS = 128
#: Standard errors of the estimate that its confidence bound spans.
CONFIDENCE = 4.5
#: A bucket's vectors are compared in blocks of about this many.
BLOCK = 2048
#: Chance at which a pair just at the threshold never meets; closer pairs are missed less often.
MISSED = 0.005
#: Longest stretch of a code that makes up a bucket.
LONGEST = 20


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Groups of vectors with equal labels whose cosine reaches the threshold.

    Reads vec_id, embedding and label; other columns are ignored.  Returns
    (vec_id, n_links, component_id, kept), one row for each input row: how many
    other vectors it links with directly, the smallest vec_id that links reach,
    and whether it is that one.  Vectors without a label, and null, zero and
    non-finite ones, link with nothing, as do vectors of different lengths.
    Labels of up to two blocks are compared in full; in larger ones a link may be
    missed with a chance of up to ``MISSED``.  Repeated rows link with each
    other, and an empty table gives no rows.
    """
    rows = kept(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                               F.col("embedding").cast("array<double>")).mapInArrow(
                                   _as_bytes, "vec_id long, label string, vector binary"))
    nodes = kept(rows.where("vector is not null and label is not null and vec_id is not null")
                 .groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    sizes = nodes.groupBy("label", F.length("vector").alias("size")).agg(
        F.least(F.lit(LONGEST), F.floor(F.log2(F.greatest(F.count("*") / BLOCK, F.lit(1.0))))).cast("int").alias("bits"))
    coded = kept(nodes.withColumn("size", F.length("vector")).join(sizes, ["label", "size"]).mapInArrow(
        _bucketed(cosine), "label string, size int, node long, copies long, vector binary, buckets array<long>"))
    met = (coded.select("label", "size", F.explode("buckets").alias("bucket")).groupBy("label", "size", "bucket")
           .agg(F.count("*").alias("n")).where("n > 1")
           .select("label", "size", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    placed = (coded.withColumn("bucket", F.explode("buckets")).join(met, ["label", "size", "bucket"])
              .withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("label", "size", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "own", "node", "copies", "vector", "buckets"))
    keys = ["label", "size", "bucket", "i", "j"]
    found = kept(placed.repartition(*keys).sortWithinPartitions(*keys)
                 .mapInArrow(_compare(cosine), "node long, links long, lowest long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    about = (nodes.join(links, "node", "left").join(reached, "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "node").alias("component_id")))
    alone = F.col("vec_id").isNull() | F.col("component_id").isNull()
    return rows.join(about, ["label", "vector"], "left").select(
        "vec_id", F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


@cache
def _rotation(length: int, number: int = 0) -> np.ndarray:
    """The first ``length`` rows of a random rotation; the padding's rows are never needed."""
    bits = max(CODE_BITS, length)
    full, _ = np.linalg.qr(np.random.default_rng(17 + number).standard_normal((bits, bits)))
    return np.ascontiguousarray(full[:length])


def buckets(vectors: np.ndarray, bits: int, cosine: float) -> np.ndarray:
    """The buckets of each vector: stretches of ``bits`` signs after random rotations, with their number.

    There are as many as it takes for a pair at the threshold to have one in common.
    """
    if not bits:
        return np.zeros((len(vectors), 1), np.int64)
    agree = (1 - np.arccos(cosine) / np.pi)**bits
    count = int(np.ceil(np.log(MISSED) / np.log1p(-agree)))
    each = _rotation(vectors.shape[1]).shape[1] // bits
    signs = np.concatenate([(vectors @ _rotation(vectors.shape[1], number + 1))[:, :each * bits] >= 0
                            for number in range(-(-count // each))], axis=1)[:, :count * bits]
    return signs.reshape(len(vectors), count, bits) @ (1 << np.arange(bits)) + (np.arange(count) << LONGEST)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated unit vectors, their codes of plus and minus one, and correction factors."""
    rotated = units @ _rotation(units.shape[1])
    codes = np.where(rotated >= 0, 1, -1).astype(np.float32)
    factors = np.abs(rotated).sum(1) / np.sqrt(rotated.shape[1])
    return rotated.astype(np.float32), codes, factors


def upper_bounds(queries: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Upper confidence bounds of the inner products of rotated queries with coded vectors."""
    bits = codes.shape[1]
    estimate = queries @ codes.T
    estimate *= (1 / (np.sqrt(bits) * factors)).astype(np.float32)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factors**2, 0) / factors**2 / (bits - 1))
    estimate += error.astype(np.float32)
    return estimate


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of their doubles; null for those that can link with nothing."""
    for batch in batches:
        out = []
        for value in batch.column("embedding"):
            vector = None
            if value.is_valid and not value.values.null_count and len(value.values):
                vector = value.values.to_numpy()
                vector = vector + 0.0 if np.isfinite(vector).all() and vector.any() else None
            out.append(None if vector is None else vector.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(out, pa.binary())],
                                         ["vec_id", "label", "vector"])


def _bucketed(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy() for c in ("size", "bits")], axis=1)
            for size, bits in np.unique(kinds, axis=0).tolist():
                part = batch.filter(pa.array((kinds == (size, bits)).all(1)))
                found = buckets(_units(part.column("vector")), bits, cosine)
                offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c) for c in ("label", "size", "node", "copies", "vector")),
                    pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))],
                    ["label", "size", "node", "copies", "vector", "buckets"])
    return run


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, scaled to unit length."""
    vectors = np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "label", "size", "bucket", "i", "j"):
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                part = table.slice(a, b - a)
                node, copies, own = (part.column(c).to_numpy() for c in ("node", "copies", "own"))
                units = _units(part.column("vector"))
                i, j = part.column("i")[0].as_py(), part.column("j")[0].as_py()
                left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
                rotated, codes, factors = encode(units)
                x, y = np.nonzero(upper_bounds(rotated[left], codes[right], factors[right]) >= cosine)
                x, y = left[x], right[y]
                if i == j:
                    x, y = x[x < y], y[x < y]
                sure = np.concatenate([np.einsum("ij,ij->i", units[x[k:k + 65536]], units[y[k:k + 65536]]) >= cosine
                                       for k in range(0, len(x), 65536)] or [np.zeros(0, bool)])
                x, y = x[sure], y[sure]
                # A pair counts in the first bucket that it has in common.
                places = np.stack(part.column("buckets").to_numpy())
                first = (places[x] == places[y]).argmax(1)
                own_bucket = places[x, first] == part.column("bucket")[0].as_py()
                x, y = x[own_bucket], y[own_bucket]
                if not len(x):
                    continue
                links = np.bincount(x, copies[y], len(node)) + np.bincount(y, copies[x], len(node))
                lowest, before = node.copy(), None
                while before is None or (lowest != before).any():
                    before = lowest.copy()
                    np.minimum.at(lowest, x, before[y])
                    np.minimum.at(lowest, y, before[x])
                some = links > 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(node[some]), pa.array(links[some].astype(np.int64)), pa.array(lowest[some])],
                    ["node", "links", "lowest"])
    return run
