"""Removes passages that stand elsewhere in the corpus too, found with Burrows-Wheeler transforms.

A string of the least length that occurs twice holds the same anchor both
times: the piece with the smallest hash among its overlapping pieces.  Only
places around anchors that repeat are compared.  If the whole surroundings of
an anchor repeat, all of them go.  Where they differ, the surroundings are cut
into narrow ranges of starting points whose strings share a long core, the
core becomes one symbol, and the few bytes beside it decide.

Those short sequences are compared by backward extension on their transform:
all intervals of suffixes with a common prefix are extended breadth-first, one
symbol at a time, up to the length that stands for the least string.  Suffixes
that still share an interval then begin strings that repeat.

A core that very many texts hold is dealt over several tasks.  Each compares its
own part, and the strings that are left are matched across the parts by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.groups import kept, stored, whole_groups
from metrolens.llm.words import mix, prefix_hashes, slabs, span_hashes

#: Ranges of starting points into which an anchor's surroundings are cut.
RANGES = 8
#: Occurrences of a core that one task compares.
PART = 1 << 15
_VALUES = np.random.default_rng(13).integers(1, 2**63, 256, np.uint64)
_POSITION = np.uint64(0xFFFFFF)
_PIECES = "core long, beside binary, before int, after int, unit long, begin long"
_SPANS = "unit long, begin long, end long, core long, string long"


class Shape:
    """Lengths in bytes that follow from the least length of a repeated string."""

    def __init__(self, least: int) -> None:
        if least < 4 * RANGES:
            raise ValueError(f"strings of under {4 * RANGES} bytes are too short")
        self.least = least
        self.width = least // 2 // RANGES  # starting points in a range
        self.starts = self.width * RANGES  # starting points of strings that may hold an anchor
        self.piece = least - self.starts + 1
        self.margin = self.width - 1
        self.core = least - self.margin


def without_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """Removes every byte that lies in a string of ``least`` bytes with another occurrence.

    Reads doc_id and text as UTF-8; strings don't cross documents, may overlap
    and are judged on the input.  Returns one row for each input row: doc_id,
    n_bytes, removed (begin and end of each maximal removed run, flat) and
    rest, the remaining bytes.  Null and empty texts have no bytes.  A repeated
    row repeats its strings, and an empty table gives no rows.
    """
    shape = Shape(least)
    texts = docs.select("doc_id", F.col("text").cast("string")).withColumn("unit", F.xxhash64("doc_id", "text"))
    with stored(texts.select("unit", "text").mapInArrow(
            _anchors(shape), "anchor long, around long, unit long, place long")) as anchors:
        often = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
        repeated = kept(anchors.join(often, "anchor", "left_semi"))
    contexts = kept(repeated.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("unit", "place")).alias("one")))
    mixed = (contexts.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"))
             .where("kinds > 1 and fewest = 1").select("anchor"))
    whole = repeated.join(contexts.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    whole = whole.select("unit", (F.col("place") - (shape.starts - 1)).alias("begin"),
                         (F.col("place") + least).alias("end"))
    unclear = (contexts.join(mixed, "anchor", "left_semi").groupBy("one.unit")
               .agg(F.collect_list("one.place").alias("places")))
    with stored(texts.join(unclear, "unit").select("unit", "text", "places").mapInArrow(_ranges(shape), _PIECES)) as pieces:
        parts = F.ceil(F.count("*") / PART).cast("int")
        crowded = pieces.groupBy("core").agg(parts.alias("parts")).where("parts > 1")
        dealt = pieces.join(crowded, "core", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
            "part", F.expr("pmod(xxhash64(unit, begin), parts)"))
        compared = kept(dealt.repartition("core", "part").sortWithinPartitions("core", "part", "beside", "before", "after")
                        .mapInArrow(_compare(shape), _SPANS))
    across = compared.where("string is not null").groupBy("core", "string").agg(F.count("*").alias("n")).where("n > 1")
    partly = (compared.where("string is null").unionByName(
        compared.where("unit is not null").join(across.drop("n"), ["core", "string"], "left_semi"))
              .select("unit", "begin", "end"))
    spans = (whole.unionByName(partly).distinct().groupBy("unit")
             .agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    kind = dict(docs.dtypes)["doc_id"]
    return (texts.join(spans, "unit", "left").select("doc_id", "text", "spans.begin", "spans.end")
            .mapInArrow(_cut, f"doc_id {kind}, n_bytes long, removed array<long>, rest binary"))


def anchors_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash, the leftmost of equals, in every run of ``width`` neighbours."""
    count = len(hashes)
    keys = (hashes & ~_POSITION) | np.arange(count, dtype=np.uint64)
    blocks = np.concatenate([keys, np.full(-count % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:count - width + 1], ahead[width - 1:count])
    return (least[np.concatenate([[True], least[1:] != least[:-1]])] & _POSITION).astype(np.int64)


def _anchors(shape: Shape):
    reach = int(_POSITION) - shape.least  # a longer text is read in parts that overlap by a string less a byte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit").to_numpy()
            for slab in slabs(batch.column("text")):
                found: list[tuple[np.ndarray, ...]] = []
                hashes = prefix_hashes(slab.data, _VALUES)
                for text, (a, b) in enumerate(zip(slab.offsets[:-1], slab.offsets[1:], strict=True)):
                    for part in range(a, b - shape.least + 1, reach):
                        first = np.arange(part, min(part + reach + shape.least - 1, b) - shape.piece + 1)
                        pieces = span_hashes(hashes, first, first + shape.piece)
                        place = anchors_of(pieces, shape.starts)
                        at = part + place
                        low = np.maximum(at - shape.starts + 1, a)
                        high = np.minimum(at + shape.least, b)
                        around = span_hashes(hashes, low, high) ^ mix(((at - low) << 32 | (high - low)).astype(np.uint64))
                        found.append((pieces[place].view(np.int64), around.view(np.int64),
                                      np.full(len(at), units[slab.first + text]), at - a))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                     ["anchor", "around", "unit", "place"])
    return run


def _ranges(shape: Shape):
    """For each range of starting points whose core lies in the text: the core's hash and the bytes beside it."""
    margin = shape.margin
    reach = np.concatenate([np.arange(-margin, 0), np.arange(shape.core, shape.core + margin)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                slab = next(slabs(batch.column("text").slice(row, 1)))
                size = len(slab.data)
                places = batch.column("places")[row].values.to_numpy()
                core = (places[:, None] - np.arange(RANGES) * shape.width).ravel()
                core = np.unique(core[(core >= 0) & (core + shape.core <= size)])
                if not len(core):
                    continue
                name = span_hashes(prefix_hashes(slab.data, _VALUES), core, core + shape.core)
                at = core[:, None] + reach
                beside = np.where((at >= 0) & (at < size), slab.data[np.clip(at, 0, size - 1)], 0).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    pa.array(name.view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(core), [
                        None, pa.py_buffer(np.arange(0, beside.size + 1, 2 * margin, dtype=np.int32)),
                        pa.py_buffer(np.ascontiguousarray(beside))]),
                    pa.array(np.minimum(core, margin).astype(np.int32)),
                    pa.array(np.minimum(size - core - shape.core, margin).astype(np.int32)),
                    pa.array(np.full(len(core), batch.column("unit")[row].as_py())), pa.array(core)],
                    ["core", "beside", "before", "after", "unit", "begin"])
    return run


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols at least, by doubling the sorted length."""
    _, rank = np.unique(text, return_inverse=True)
    length = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-length] = rank[length:] + 1
        keys = rank * (len(text) + 1) + following
        length *= 2
        if length >= depth:
            return np.argsort(keys, kind="stable")
        _, rank = np.unique(keys, return_inverse=True)


def repeated_prefixes(text: np.ndarray, length: int) -> np.ndarray:
    """For each place of the text, whether its next ``length`` symbols occur elsewhere in it.

    The text has to end with a symbol that occurs nowhere else.  The intervals
    of suffixes with a common prefix begin as one interval.  In each round every
    interval is extended to the left by every symbol that precedes it, which
    the last-to-first mapping of the transform does for all of them at once, and
    neighbours that part in round n have n - 1 symbols in common.
    """
    order = suffix_order(text, length)
    transform = text[order - 1]
    to_first = np.argsort(transform, kind="stable")  # the row of each suffix's own suffix without its first symbol
    symbols = transform[to_first]
    parts = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    interval = np.zeros(len(text), np.int64)
    for _ in range(length):
        source = interval[to_first]
        apart = parts.copy()
        apart[1:] |= source[1:] != source[:-1]
        interval = np.cumsum(apart)
    shared = np.bincount(interval)[interval] > 1
    out = np.zeros(len(text), bool)
    out[order] = shared
    return out


def strings_beside(beside: np.ndarray, core: np.ndarray, margin: int) -> np.ndarray:
    """Hash of each string around a core, one column for each number of bytes before it."""
    factors = np.random.default_rng(29).integers(1, 2**63, margin, np.uint64) * np.uint64(2) + np.uint64(1)
    return np.stack([mix(beside[:, margin - back:2 * margin - back] @ factors + mix(core + np.uint64(back)))
                     for back in range(margin + 1)], axis=1)


def _compare(shape: Shape):
    margin, width = shape.margin, shape.width
    line = 2 * margin + 2  # bytes before the core, the core, bytes after it, a separator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "core", "part"):
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            before, after = table.column("before").to_numpy(), table.column("after").to_numpy()
            beside = np.frombuffer(b"".join(table.column("beside").to_pylist()), np.uint8).reshape(-1, 2 * margin)
            fresh = np.ones(len(group), bool)
            fresh[1:] = ((group[1:] != group[:-1]) | (before[1:] != before[:-1]) | (after[1:] != after[:-1])
                         | (beside[1:] != beside[:-1]).any(1))
            kind = np.cumsum(fresh) - 1
            times, kinds = np.bincount(kind), np.bincount(group[fresh], minlength=len(starts) - 1)
            # A string that begins ``t`` bytes before the core needs them, and the rest of the margin after it.
            back = np.arange(width)
            fits = (back <= before[fresh][:, None]) & (margin - back <= after[fresh][:, None])
            found = fits & (times > 1)[:, None]
            open_groups = np.zeros(len(starts) - 1, bool)
            open_groups[group[fresh][times == 1]] = True
            open_groups &= kinds > 1
            rows = np.flatnonzero(open_groups[group[fresh]])
            if len(rows):
                text = np.zeros((len(rows), line), np.int64)
                bytes_of, own = beside[fresh][rows].astype(np.int64) + 1, group[fresh][rows]
                places = np.arange(margin)
                text[:, :margin] = np.where(places >= margin - before[fresh][rows][:, None], bytes_of[:, :margin], 0)
                text[:, margin] = 257 + own
                text[:, margin + 1:-1] = np.where(places < after[fresh][rows][:, None], bytes_of[:, margin:], 0)
                again = repeated_prefixes(np.append(text.ravel(), -1), width)[:-1].reshape(text.shape)
                found[rows] |= fits[rows] & again[:, margin::-1]
            steps = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            run_kind, first = np.nonzero(steps == 1)
            _, stop = np.nonzero(steps == -1)
            # Each kind's runs go to all rows of the kind.
            runs = np.bincount(run_kind, minlength=len(times))
            offset = np.cumsum(runs) - runs
            row = np.repeat(np.arange(len(kind)), runs[kind])
            which = offset[kind[row]] + np.arange(len(row)) - np.repeat(
                np.cumsum(runs[kind]) - runs[kind], runs[kind])
            unit, begin, core = (table.column(c).to_numpy() for c in ("unit", "begin", "core"))
            none = pa.nulls(len(row), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(unit[row]), pa.array(begin[row] - stop[which] + 1),
                pa.array(begin[row] - first[which] + shape.least), none, none], ["unit", "begin", "end", "core", "string"])
            dealt = np.flatnonzero(fresh & (table.column("parts").to_numpy() > 1))
            if len(dealt):
                # Strings without a match here, and one of each that has some, for the core's other parts.
                strings = strings_beside(beside[dealt], core[dealt].view(np.uint64), margin)
                alone, back = np.nonzero(fits[kind[dealt]] & ~found[kind[dealt]])
                met, again = np.unique(strings[fits[kind[dealt]] & found[kind[dealt]]], return_index=True)
                of = dealt[np.nonzero(fits[kind[dealt]] & found[kind[dealt]])[0][again]]
                at, none = begin[dealt[alone]] - back, pa.nulls(len(met), pa.int64())
                for columns in ((pa.array(unit[dealt[alone]]), pa.array(at), pa.array(at + shape.least), core[dealt[alone]],
                                 strings[alone, back]), (none, none, none, core[of], met)):
                    yield pa.RecordBatch.from_arrays([*columns[:3], pa.array(columns[3]), pa.array(columns[4].view(np.int64))],
                                                     ["unit", "begin", "end", "core", "string"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each text's spans and leaves them out."""
    for batch in batches:
        for slab in slabs(batch.column("text")):
            removed, rest = [], []
            for text, (a, b) in enumerate(zip(slab.offsets[:-1], slab.offsets[1:], strict=True)):
                data, runs = slab.data[a:b], []
                begins, ends = batch.column("begin")[slab.first + text], batch.column("end")[slab.first + text]
                if begins.is_valid:
                    begin, end = begins.values.to_numpy(), ends.values.to_numpy()
                    edge = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edge, np.maximum(begin, 0), 1)
                    np.add.at(edge, np.minimum(end, len(data)), -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    runs = np.flatnonzero(np.diff(np.pad(gone, 1).astype(np.int8))).tolist()
                    data = data[~gone]
                removed.append(runs)
                rest.append(data.tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(slab.first, len(rest)), pa.array(np.diff(slab.offsets)),
                pa.array(removed, pa.list_(pa.int64())), pa.array(rest, pa.binary())],
                ["doc_id", "n_bytes", "removed", "rest"])
