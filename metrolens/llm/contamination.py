"""Benchmark passages inside training documents, found with a stored positional inverted index.

The index is a table of slabs, about a megabyte of text each, that lists where
every word of the slab stands.  A passage goes to the slabs that hold the word
of it which is rarest in the whole corpus.  There the places of its words,
shifted by their distance in the passage, are intersected, from the rarest to
the most common.  Passages and postings meet in Spark's joins, so neither the
benchmark nor the corpus has to fit into one task or the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.groups import hash_filter, kept, passes, stored
from metrolens.llm.words import ALPHANUMERIC, find_words, slabs, word_runs

#: Starting points that are checked at a time.
STARTS = 1 << 20
_LISTS = ["slab", "n_words", "terms", "times", "places"]


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Where documents hold ``window`` consecutive words of a benchmark item.

    Reads doc_id and text of ``docs``, item_id and text of ``items``.  Words are
    runs of ASCII letters and digits and of non-ASCII characters, A-Z read as
    a-z; an item of fewer words is one window.  With a ``slop`` each word may
    stand up to that many places off, for proximity matches.

    Returns one row for each document: doc_id, n_words, n_hit (words inside a
    match), spans (begin and end of each run of hit words, flat) and item_ids
    (distinct, as strings).  Null and empty texts and items match nothing;
    items without an id hit words but are not listed.  Repeated documents and
    items count like any other, and without items no word is hit.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    passages = kept(items.mapInArrow(_passages(window), "item_id string, passage array<long>").distinct())
    with stored(postings(docs)) as index:
        found = kept(_matches(index, passages, slop))
        texts = index.select("slab", F.posexplode(F.arrays_zip("docs", "n_words")).alias("place", "_text"))
        place = ["slab", "place"]
        spans = (found.groupBy(place).agg(F.collect_set(F.struct("begin", "end")).alias("matches"))
                 .mapInArrow(_merge, "slab long, place int, spans array<long>, n_hit long"))
        names = (found.select(*place, "passage").join(passages.where("item_id is not null"), "passage")
                 .groupBy(place).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
        return kept(texts.join(spans.join(names, place, "left"), place, "left").select(
            F.col("_text.docs").alias("doc_id"), F.col("_text.n_words").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("spans", F.expr("cast(array() as array<long>)")).alias("spans"),
            F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids")))


def postings(docs: DataFrame) -> DataFrame:
    """The positional index of all words, one row for each slab of texts.

    ``docs`` and ``n_words`` list the slab's texts.  ``terms`` are hashes of its
    distinct words, ``times`` how often each occurs, and ``places`` their
    places, counted in words through the slab, term by term.  Files hold places
    in a few bits each, as all slabs count from zero.  Slabs are numbered as they are read, so store the table before it is used twice.
    """
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _postings, f"slab long, docs array<{dict(docs.dtypes)['doc_id']}>, n_words array<long>, "
                   "terms array<long>, times array<int>, places array<int>")


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for slab in slabs(batch.column("text")):
            words, texts = find_words(slab, ALPHANUMERIC), slab.last - slab.first
            order = np.argsort(words.hash, kind="stable")
            terms, times = np.unique(words.hash, return_counts=True)
            lists = [batch.column("doc_id").slice(slab.first, texts), pa.array(np.diff(word_runs(words, texts))),
                     *(pa.array(v) for v in (terms.view(np.int64), times.astype(np.int32), order.astype(np.int32)))]
            yield pa.RecordBatch.from_arrays([
                pa.array([number]), *(pa.ListArray.from_arrays([0, len(values)], values) for values in lists)],
                ["slab", "docs", "n_words", "terms", "times", "places"])
            number += 1


def _passages(window: int):
    """Word hashes of every window of the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column("text")):
                words = find_words(slab, ALPHANUMERIC)
                runs = word_runs(words, slab.last - slab.first)
                size = np.minimum(np.diff(runs), window)
                count = np.where(size > 0, np.diff(runs) - size + 1, 0)
                text = np.repeat(np.arange(len(count)), count)
                start = runs[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                ends = np.cumsum(size[text])
                word = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size[text], size[text])
                yield pa.RecordBatch.from_arrays([
                    batch.column("item_id").take(pa.array(slab.first + text)),
                    pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(words.hash[word].view(np.int64)))],
                    ["item_id", "passage"])
    return run


def _matches(index: DataFrame, passages: DataFrame, slop: int) -> DataFrame:
    """Every occurrence of a passage: slab, place of the text in it, first word in the text, the word after the last."""
    asked = passages.select("passage", F.explode(F.array_distinct("passage")).alias("term")).distinct()
    listed = index.select("slab", F.explode(F.arrays_zip("terms", "times")).alias("_term")).select(
        "slab", F.col("_term.terms").alias("term"), F.col("_term.times").alias("times"))
    held = kept(listed.join(asked.select("term").distinct(), "term", "left_semi"))
    common = held.groupBy("term").agg(F.sum("times").alias("times"))
    rarest = (asked.join(common, "term", "left").groupBy("passage")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "term")).alias("_rarest"))
              .where("_rarest.times > 0").select("passage", "_rarest.term"))
    wanted = rarest.join(held, "term").select("slab", "passage")
    shared = index.sparkSession.sparkContext.broadcast(hash_filter(asked, "term"))
    asked_for = index.select(_LISTS).mapInArrow(
        _only(shared), "slab long, n_words array<long>, terms array<long>, times array<int>, places array<int>")
    rows = asked_for.unionByName(wanted, allowMissingColumns=True)
    return (rows.repartition("slab").sortWithinPartitions("slab", F.col("passage").isNotNull())
            .mapInArrow(_look_up(slop), "slab long, place int, begin long, end long, passage array<long>"))


def _only(shared):
    """Leaves out the postings of words that stand in no passage; the filter's size is fixed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                terms, times, places = (batch.column(c)[row].values for c in ("terms", "times", "places"))
                some = passes(shared.value, terms.to_numpy().view(np.uint64))
                lists = [terms.filter(pa.array(some)), times.filter(pa.array(some)),
                         places.filter(pa.array(np.repeat(some, times.to_numpy())))]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(row, 1) for c in ("slab", "n_words")),
                    *(pa.ListArray.from_arrays([0, len(values)], values) for values in lists)], _LISTS)
    return run


class Postings:
    """One slab of the index, ready for look-ups."""

    def __init__(self, n_words: np.ndarray, terms: np.ndarray, times: np.ndarray, places: np.ndarray) -> None:
        self.begins = np.append(0, np.cumsum(n_words))
        self.terms, self.times, self.places = terms, times.astype(np.int64), places
        self.first = np.cumsum(self.times) - self.times
        # A term's number and a place make up one key, and the keys are sorted.
        self.size = int(self.begins[-1]) + 1
        self.keys = np.repeat(np.arange(len(terms)) * self.size, self.times) + places

    def find(self, passages: pa.ListArray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Occurrences of passages: the passage's row, the text, its first word and the word after its last."""
        length = pc.list_value_length(passages).to_numpy()
        words = passages.flatten().to_numpy().view(np.uint64)
        if not len(self.terms):
            return
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        inside = np.arange(length.max()) < length[:, None]
        terms = np.full(inside.shape, -1)
        terms[inside] = np.where(self.terms[place] == words, place, -2)
        alive = np.flatnonzero((terms > -2).all(1))
        times = np.where(terms[alive] < 0, np.iinfo(np.int64).max, self.times[terms[alive]])
        order = np.argsort(times, axis=1, kind="stable")
        # Passages go in parts, so that their starting points fit into memory.
        part = np.cumsum(times.min(1, initial=STARTS)) * (2 * slop + 1) // STARTS
        for rows in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                yield self._intersect(terms, length, alive[rows], order[rows], slop)

    def _intersect(self, terms: np.ndarray, length: np.ndarray, rows: np.ndarray, order: np.ndarray,
                   slop: int) -> tuple[np.ndarray, ...]:
        rarest = terms[rows, order[:, 0]]
        times = self.times[rarest]
        which = np.repeat(np.arange(len(rows)), times)
        listed = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        start = self.places[self.first[rarest[which]] + listed].astype(np.int64) - order[which, 0]
        if slop:
            near = start[:, None] + np.arange(-slop, slop + 1)
            which, start = np.unique(np.stack([np.repeat(which, near.shape[1]), near.ravel()]), axis=1)
        which, start = which[start >= 0], start[start >= 0]
        text = np.searchsorted(self.begins, start, "right") - 1
        text = np.minimum(text, len(self.begins) - 2)
        fits = start + length[rows[which]] <= self.begins[text + 1]
        for rank in range(0 if slop else 1, terms.shape[1] + 1):
            which, start, text = which[fits], start[fits], text[fits]
            if rank == terms.shape[1]:
                break
            offset = order[which, rank]
            term = terms[rows[which], offset]
            low = np.maximum(start + offset - slop, self.begins[text])
            high = np.minimum(start + offset + slop, self.begins[text + 1] - 1)
            fits = (term < 0) | (np.searchsorted(self.keys, term * self.size + high, "right")
                                 > np.searchsorted(self.keys, term * self.size + low))
        begin = start - self.begins[text]
        return rows[which], text, begin, begin + length[rows[which]]


def _look_up(slop: int):
    """Looks up passages in the slab whose postings come before them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            passages = batch.column("passage")
            heads = np.flatnonzero(passages.is_null().to_numpy(zero_copy_only=False)).tolist()
            for head, end in zip([-1, *heads], [*heads, batch.num_rows], strict=True):
                if head >= 0:
                    n_words, terms, times, places = (batch.column(c)[head].values.to_numpy() for c in _LISTS[1:])
                    held = Postings(n_words, terms.view(np.uint64), times, places)
                wanted = passages.slice(head + 1, end - head - 1)
                if len(wanted) and held is not None:
                    slab = batch.column("slab")[end - 1].as_py()
                    for row, text, begin, stop in held.find(wanted, slop):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(row), slab)), pa.array(text.astype(np.int32)), pa.array(begin),
                            pa.array(stop), wanted.take(pa.array(row))], ["slab", "place", "begin", "end", "passage"])
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [_merged([(m["begin"], m["end"]) for m in row]) for row in batch.column("matches").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("slab"), batch.column("place"), pa.array(spans, pa.list_(pa.int64())),
            pa.array([sum(s[1::2]) - sum(s[::2]) for s in spans], pa.int64())], ["slab", "place", "spans", "n_hit"])


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted spans with touching ones joined, as a flat list."""
    out: list[int] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [begin, end]
    return out
