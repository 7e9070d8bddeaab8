"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A document's sketch has one 16-bit register for each of 128 hash buckets: the
leading-zero count and ten mantissa bits of the bucket's smallest hash.  Four
neighbouring registers make a band, and documents that share a band are
compared: first by the Jaccard estimate of their registers, corrected for
registers that agree by chance, then on their full shingle sets.

Copies with equal shingle sets are one node from the start.  A first pass
compares a band's members within blocks and confirms only the edges of their
best spanning forests.  A second one compares every pair of members that is
still apart, block by block, so that no link is lost and no task holds more
than two blocks of a band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.groups import connected, kept, whole_groups
from metrolens.llm.words import find_words, mix, slabs, word_runs

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
#: Registers in a band.  At a similarity of 0.8 all 32 bands miss a pair once in 20 million.
BAND = 4
#: A band's members are compared in blocks of about this many.
BLOCK = 512
#: Standard errors by which an estimate may fall short of the threshold before a pair is dropped.
SLACK = 5
#: Ways to deal the bands' members into blocks in the first pass; two of them chain the blocks together.
DEALS = 2

_PRINT = "doc_id long, n_shingles long, digest binary, registers binary"
_SET = "doc_id long, shingles binary"
_PAIR = "a long, b long"
_CELL = ["band", "key", "i", "j"]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more.

    Reads doc_id and text; other columns are ignored.  Words are runs without
    ASCII white space, A-Z read as a-z; a text with fewer words than a shingle
    is one shingle.  Returns (doc_id, n_shingles, component_id, kept), one row
    for each input row: component_id is the smallest doc_id that links reach,
    and kept marks the document that has it.  Null and empty texts have no
    shingles and link with nothing; rows without a doc_id get no component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = kept(docs.mapInArrow(_fingerprints(shingle_words), _PRINT))
    nodes = kept(prints.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                 .agg(F.min(F.struct("doc_id", "registers", "n_shingles")).alias("n"))
                 .select("digest", "n.*"))
    components = _components(docs, nodes, shingle_words, percent)
    reached = (nodes.select("digest", "doc_id")
               .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("digest", F.coalesce("component_id", "doc_id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (prints.drop("registers").join(reached, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _components(docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Maps each near-duplicate node to the smallest node that confirmed links reach."""
    bands = nodes.select("doc_id", F.posexplode(F.expr(
        f"transform(sequence(0, {BUCKETS // BAND - 1}), i -> substring(registers, i * {2 * BAND} + 1, {2 * BAND}))",
    )).alias("band", "key"))
    busy = bands.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = kept(bands.join(busy, ["band", "key"]).select("band", "key", "n", "doc_id"))
    sketches = nodes.select("doc_id", "registers", "n_shingles")
    keys = ["band", "key", "block"]
    blocks = (members.withColumn("block", F.expr(f"pmod(xxhash64(doc_id, band % {DEALS}), ceil(n / {BLOCK}))"))
              .join(sketches, "doc_id").repartition(*keys).sortWithinPartitions(*keys))
    pairs = kept(blocks.mapInArrow(_forests(percent / 100), _PAIR).distinct())
    links = kept(_confirmed(docs, pairs, shingle_words, percent))
    apart = (_cells(members, connected(links), sketches).repartition(*_CELL).sortWithinPartitions(*_CELL))
    close = kept(apart.mapInArrow(
        _close_members(percent / 100), "band int, key binary, i long, j long, doc_id long, component_id long"))
    if close.isEmpty():
        return connected(links)
    cells = (close.join(_sets(docs, close.select("doc_id"), shingle_words), "doc_id")
             .repartition(*_CELL).sortWithinPartitions(*_CELL))
    return connected(links.unionByName(kept(cells.mapInArrow(_linked(percent), _PAIR))))


def _cells(members: DataFrame, components: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of the bands that span several components, for each pair of blocks (i, j) that they belong to.

    Members of a band's largest component have blocks of their own, which are
    not compared with each other; any other two members meet in one cell.
    """
    placed = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    largest = (placed.groupBy("band", "key", "component_id").agg(F.count("*").alias("size"), F.first("n").alias("n"))
               .groupBy("band", "key").agg(F.max(F.struct("size", "component_id")).alias("top"), F.first("n").alias("n"))
               .where("top.size < n")
               .select("band", "key", F.col("top.component_id").alias("main"),
                       F.ceil((F.col("n") - F.col("top.size")) / BLOCK).alias("outer"),
                       F.ceil(F.col("top.size") / BLOCK).alias("inner")))
    return (placed.drop("n").join(largest, ["band", "key"]).join(sketches, "doc_id")
            .withColumn("own", F.expr("if(component_id = main, outer + pmod(xxhash64(doc_id), inner), "
                                      "pmod(xxhash64(doc_id), outer))"))
            .withColumn("other", F.explode(F.expr("sequence(0, if(component_id = main, outer, outer + inner) - 1)")))
            .select("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
                    "doc_id", "component_id", "registers", "n_shingles"))


def _sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle sets of the wanted documents."""
    return kept(docs.join(wanted.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                .mapInArrow(_shingle_sets(shingle_words), _SET))


def _confirmed(docs: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle_words)
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .mapInArrow(_overlapping(percent), _PAIR))


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slabs of texts: first and last text, sorted distinct shingle hashes, and where each text's begin."""
    for slab in slabs(column):
        words, texts = find_words(slab), slab.last - slab.first
        runs = word_runs(words, texts)
        counts = np.diff(runs)
        hashes = mix(words.hash)
        for step in range(1, shingle_words):
            hashes[:-step] = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + words.hash[step:]
        spans = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
        for text in np.flatnonzero((counts > 0) & (counts < shingle_words)):
            own = words.hash[runs[text]:runs[text + 1]]
            hashes[runs[text]] = int.from_bytes(own.tobytes(), "little") % ((1 << 61) - 1)
        owner = np.repeat(np.arange(texts), spans)
        first = np.concatenate([[0], np.cumsum(spans)])
        hashes = mix(hashes[np.arange(len(owner)) + np.repeat(runs[:-1] - first[:-1], spans)])
        for text in np.flatnonzero(spans > 1):
            hashes[first[text]:first[text + 1]].sort()
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield slab.first, slab.last, hashes[fresh], np.searchsorted(owner[fresh], np.arange(texts + 1))


def registers(hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each text's sorted hashes, one row for each text."""
    texts = len(runs) - 1
    owner = np.repeat(np.arange(texts), np.diff(runs))
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    lowest = np.ones(len(hashes), bool)
    lowest[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
    rest = (hashes[lowest] & np.uint64((1 << (64 - BUCKET_BITS)) - 32)).astype(np.float64)
    fraction, exponent = np.frexp(rest)
    zeros = 64 - BUCKET_BITS - exponent
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int64) & ((1 << MANTISSA_BITS) - 1)
    out = np.full((texts, BUCKETS), -1, np.int64)
    out[owner[lowest], bucket[lowest]] = zeros << MANTISSA_BITS | mantissa
    # An empty bucket takes the register of the first filled one in an order of its own.
    filled, out = out >= 0, out.copy()
    texts_left, buckets_left = np.nonzero(~filled & filled.any(1)[:, None])
    for step in range(BUCKETS):
        if not len(texts_left):
            break
        other = _DETOURS[buckets_left, step]
        hit = filled[texts_left, other]
        out[texts_left[hit], buckets_left[hit]] = out[texts_left[hit], other[hit]]
        texts_left, buckets_left = texts_left[~hit], buckets_left[~hit]
    return np.maximum(out, 0).astype("<u2")


_DETOURS = np.argsort(np.random.default_rng(11).random((BUCKETS, BUCKETS)), axis=1)


def similarities(sketches: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Jaccard estimates of all pairs of two blocks, corrected for chance agreement of registers."""
    agree = np.empty((len(sketches), len(others)), np.float32)
    step = max(1, (1 << 22) // (len(others) * BUCKETS))
    for at in range(0, len(sketches), step):
        agree[at:at + step] = (sketches[at:at + step, None] == others[None]).sum(-1, dtype=np.int16)
    chance = _chances(sizes) @ _chances(other_sizes).T / (1 << MANTISSA_BITS)
    return (agree / BUCKETS - chance) / (1 - chance)


def _chances(sizes: np.ndarray) -> np.ndarray:
    load = np.maximum(sizes, 1)[:, None] / BUCKETS
    return np.diff(np.exp(-load * 2.0 ** -np.arange(0, 40)), axis=1, append=1)


def _floor(similarity: float) -> float:
    return similarity - SLACK * (similarity * (1 - similarity) / BUCKETS) ** 0.5


def _differ(sizes: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs of sets whose sizes differ so much that they can't overlap enough, whatever the estimate says."""
    least = np.minimum(sizes[:, None], others[None])
    return least < similarity * (1 - 1e-9) * np.maximum(sizes[:, None], others[None])


def best_forest(closeness: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a maximum spanning forest over the pairs that reach the floor."""
    n = len(closeness)
    best, via = closeness[0].copy(), np.zeros(n, np.int64)
    best[0] = -np.inf
    left = np.ones(n, bool)
    left[0] = False
    ends = []
    for _ in range(n - 1):
        node = int(np.argmax(best))
        if best[node] == -np.inf:
            node = int(np.argmax(left))
        if best[node] >= floor:
            ends.append((via[node], node))
        left[node], best[node] = False, -np.inf
        closer = left & (closeness[node] > best)
        best[closer], via[closer] = closeness[node][closer], node
    ends = np.array(ends, np.int64).reshape(-1, 2)
    return ends[:, 0], ends[:, 1]


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, runs in shingle_sets(batch.column("text"), shingle_words):
                sketch = registers(hashes, runs)
                sums = np.zeros((last - first, 2), np.uint64)
                some = np.diff(runs) > 0
                if some.any():
                    sums[some, 0] = np.add.reduceat(hashes, runs[:-1][some])
                    sums[some, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BD1E995)), runs[:-1][some])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first), pa.array(np.diff(runs), pa.int64()),
                    pa.array([row.tobytes() for row in sums], pa.binary()),
                    pa.array([row.tobytes() for row in sketch], pa.binary())],
                    ["doc_id", "n_shingles", "digest", "registers"])
    return run


def _shingle_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, runs in shingle_sets(batch.column("text"), shingle_words):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(runs[:-1], runs[1:], strict=True)], pa.binary())],
                    ["doc_id", "shingles"])
    return run


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("registers").to_pylist()), "<u2").reshape(-1, BUCKETS)


def _forests(similarity: float):
    """The edges of each block's best spanning forest.

    Equal estimates are ordered by a hash of the pair, so that bands with the same members choose the same edges.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "band", "key", "block"):
            ids, sizes = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles"))
            sketches = _sketches(table)
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if b - a < 2:
                    continue
                close = similarities(sketches[a:b], sizes[a:b], sketches[a:b], sizes[a:b])
                names = mix(ids[a:b].astype(np.uint64))
                close += mix(names[:, None] ^ names[None]) / 2.0**64 * 1e-3
                close[_differ(sizes[a:b], sizes[a:b], similarity)] = -1
                left, right = best_forest(close, _floor(similarity))
                if len(left):
                    ends = np.sort(np.stack([ids[a:b][left], ids[a:b][right]]), axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])
    return run


def _close_members(similarity: float):
    """The members of each cell that have a close partner there in another component.

    A pair counts only in the first band that it shares.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, *_CELL):
            sizes, component, own, i, j, band = (
                table.column(c).to_numpy() for c in ("n_shingles", "component_id", "own", "i", "j", "band"))
            sketches = _sketches(table)
            keys = sketches.view("<u8")
            wanted = np.zeros(len(sizes), bool)
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                left, right = a + np.flatnonzero(own[a:b] == i[a]), a + np.flatnonzero(own[a:b] == j[a])
                if not len(left) or not len(right) or b - a < 2:
                    continue
                close = similarities(sketches[left], sizes[left], sketches[right], sizes[right]) >= _floor(similarity)
                close &= component[left][:, None] != component[right][None]
                close &= ~_differ(sizes[left], sizes[right], similarity)
                x, y = np.nonzero(close)
                for at in range(0, len(x), 1 << 16):
                    p, q = left[x[at:at + (1 << 16)]], right[y[at:at + (1 << 16)]]
                    first = ~(keys[p, :band[a]] == keys[q, :band[a]]).any(1)
                    wanted[p[first]] = wanted[q[first]] = True
            if wanted.any():
                chosen = table.select([*_CELL, "doc_id", "component_id"]).filter(pa.array(wanted))
                yield from chosen.to_batches()
    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    owner, place = owner[shared[place]], number[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    both = np.zeros_like(common)
    width = 4096
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(place, [at, at + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], place[a:b] - at] = 1
        both += held @ held.T
    np.fill_diagonal(both, 0)
    return common + both


def _linked(percent: int):
    """Links between components that the full shingle sets of a cell confirm, as spanning forests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, *_CELL):
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                part = table.slice(a, b - a)
                ids, component = (part.column(c).to_numpy() for c in ("doc_id", "component_id"))
                sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in part.column("shingles")]
                common = common_counts(sets).astype(np.float64)
                sizes = np.diag(common)
                linked = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
                linked &= component[:, None] != component[None]
                left, right = best_forest(np.where(linked, 1.0, -1.0), 0)
                if len(left):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["a", "b"])
    return run


def _overlapping(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                both = len(x) + len(y) - len(np.union1d(x, y))
                held.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))
    return run
