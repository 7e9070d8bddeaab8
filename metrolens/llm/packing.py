"""Training sequences packed by best fit, with conflicts between documents.

A sequence never holds two documents of one source or two copies of one text,
near copies included.  Open sequences are ordered by the room they have left
and carry a bitmap of their sources and one of their duplicate clusters; a
document goes to the first one from its own length upwards whose bitmaps allow
it.  Clusters come from sketches of the texts: documents with a common band of
registers belong together, and so do those that such documents link.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.groups import kept, whole_groups
from metrolens.llm.near_duplicates import registers, shingle_sets
from metrolens.llm.words import find_words, mix, slabs, word_runs

#: Pieces that are packed together.  Hashing deals them out, so every shard has its share of a large source.
SHARD = 8192
#: Registers in a band.  Texts that share 80 percent of their five-word shingles have one of 21 bands in
#: common in 998 cases of 1,000, those that share 20 percent in one.
BAND = 6


def pack(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assigns every document's words to sequences of at most ``capacity`` words.

    Reads doc_id, text and source.  Returns one row for each piece: doc_id,
    piece (from 0), n_words, sequence_id and position (first word in the
    sequence).  A text longer than a sequence fills whole ones, which nothing
    else shares, and its remainder is packed.  Null and empty texts have one
    piece of no words and no sequence.  Documents without a source conflict by
    text only.  Repeated ids are packed like any others, of equal lengths the
    text that a hash of its id puts first is packed first, and an empty table
    gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"))
    sizes = kept(docs.mapInArrow(_measure, "doc_id long, source string, bands array<long>, n_words long"))
    count = sizes.count()
    shard = F.expr(f"cast(pmod(xxhash64(doc_id, n_words), {max(1, -(-count // SHARD))}) as int)")
    return (sizes.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard", F.xxhash64("doc_id"), "doc_id")
            .mapInArrow(_fill(capacity),
                        "doc_id long, piece long, n_words long, sequence_id string, position long"))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text, and the bands of its sketch."""
    for batch in batches:
        text = batch.column("text")
        for slab, (_, _, shingles, begins) in zip(slabs(text), shingle_sets(text, 5), strict=True):
            texts = slab.last - slab.first
            part = batch.slice(slab.first, texts)
            bands = band_keys(registers(shingles, begins))
            offsets = np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
                 pa.array(np.diff(word_runs(find_words(slab), texts)), pa.int64())], ["doc_id", "source", "bands", "n_words"])


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One number for each band of each sketch; different bands never have the same on purpose."""
    count = sketches.shape[1] // BAND
    bands = sketches[:, :count * BAND].reshape(-1, count, BAND).astype(np.uint64)
    keys = np.arange(count, dtype=np.uint64) + np.zeros((len(bands), 1), np.uint64)
    for at in range(BAND):
        keys = mix((keys << np.uint64(16)) + bands[:, :, at] + (keys >> np.uint64(48)))
    return keys.view(np.int64)


def clusters(bands: np.ndarray) -> list[int]:
    """The first row that each row reaches through common entries."""
    _, entry = np.unique(bands, return_inverse=True)
    entry = entry.reshape(bands.shape)
    lowest, before = np.arange(len(bands)), None
    while before is None or (lowest != before).any():
        before, first = lowest, np.full(entry.max(initial=0) + 1, len(bands))
        np.minimum.at(first, entry, np.broadcast_to(lowest[:, None], entry.shape))
        lowest = first[entry].min(1)
    return lowest.tolist()


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence and position of each piece; bitmaps of 0 conflict with nothing."""
    placed = [(-1, 0)] * len(sizes)
    room: list[tuple[int, int]] = []
    sources_in: list[int] = []
    clusters_in: list[int] = []
    for piece in sorted(range(len(sizes)), key=lambda p: -sizes[p]):
        size, source, cluster = sizes[piece], sources[piece], clusters[piece]
        at = bisect_left(room, (size, -1))
        while at < len(room) and (sources_in[room[at][1]] & source or clusters_in[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(sources_in)
            sources_in.append(0)
            clusters_in.append(0)
        placed[piece] = sequence, capacity - left
        sources_in[sequence] |= source
        clusters_in[sequence] |= cluster
        if left > size:
            insort(room, (left - size, sequence))
    return placed


def _bits(values: list) -> list[int]:
    """One bit for each value that occurs more than once; none for nulls and single ones."""
    often = {v: 1 << i for i, v in enumerate(v for v, n in Counter(values).items() if n > 1 and v is not None)}
    return [often.get(v, 0) for v in values]


def _fill(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "shard"):
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                bands = np.stack(table.column("bands").slice(a, b - a).to_numpy())
                shard = table.drop_columns("bands").slice(a, b - a).to_pydict()
                name, words = shard["shard"][0], shard["n_words"]
                rest = [i for i, n in enumerate(words) if n % capacity]
                placed = best_fit([words[i] % capacity for i in rest], _bits([shard["source"][i] for i in rest]),
                                  _bits(clusters(bands[rest])), capacity)
                rows = [(shard["doc_id"][i], 0, 0, None, None) for i, n in enumerate(words) if not n]
                rows += [(shard["doc_id"][i], piece, capacity, f"{name}-{i}-{piece}", 0)
                         for i, n in enumerate(words) for piece in range(n // capacity)]
                rows += [(shard["doc_id"][i], words[i] // capacity, words[i] % capacity, f"{name}-{sequence}", position)
                         for i, (sequence, position) in zip(rest, placed, strict=True)]
                columns = list(zip(*rows, strict=True))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["doc_id", "piece", "n_words", "sequence_id", "position"])
    return run
