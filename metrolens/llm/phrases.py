"""Phrases whose words stand together more often than apart, mined by counting pairs.

Words are numbered by falling frequency.  A pair of neighbours is a cell of a
square table that is cut into tiles: crowded tiles are counted as dense arrays
with one entry for each cell, thin ones as sorted lists of cells.  Frequent
pairs are then numbered by frequency in their turn and paired with the word that
follows, and so on up to the longest phrase.

Only the most frequent words and phrases get numbers, a fixed count of them that
goes to all tasks.  Pairs with any other one are counted in sorted lists too,
under the hashes of both sides, so that nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.groups import kept
from metrolens.llm.words import Slab, byte_table, find_words, mix, slabs

#: A tile has this many rows and columns.
TILE = 1 << 10
#: Most words or phrases that get numbers.
NUMBERED = 1 << 16
_ACROSS = NUMBERED // TILE
#: Pairs that a task gathers before it counts them.
GATHERED = 1 << 22
#: Bits of the filter for frequent words and phrases without a number.
FILTER_BITS = 26
_BREAKS = byte_table((0x0A, 0x0D), *[(b, b) for b in b".,;:!?"])
_WORDS = ~(_BREAKS | byte_table((0x20, 0x20), (0x09, 0x09)))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PAIRS = "key long, before long, word long, n long"


class Units(NamedTuple):
    """Frequent words or phrases as tasks look them up.

    Hashes of the numbered ones in number order and sorted, the numbers in the
    latter order, and a bit for each slot of hashes that holds any other one.
    """

    hashes: np.ndarray
    ordered: np.ndarray
    numbers: np.ndarray
    others: np.ndarray

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number; -1 if it is frequent without one, perhaps, and -2 if it isn't."""
        if len(self.ordered):
            place = np.minimum(np.searchsorted(self.ordered, hashes), len(self.ordered) - 1)
            known = self.ordered[place] == hashes
            found = np.where(known, self.numbers[place], -2)
        else:
            found = np.full(len(hashes), -2)
        if len(self.others):
            slot = hashes[found < 0] >> np.uint64(64 - FILTER_BITS)
            bit = self.others[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
            found[found < 0] = bit.astype(np.int64) - 2
        return found


def phrases(docs: DataFrame, least: int = 30, longest: int = 4, contained: int = 80) -> DataFrame:
    """Scored phrases of two to ``longest`` words that occur ``least`` times or more in their language.

    Reads lang and text; other columns are ignored.  A-Z counts as a-z, phrases
    don't cross punctuation or line ends, and a null language is ``und``.
    Returns (lang, phrase, a, l, r, n, score): how often the phrase occurs, how
    often the two parts of its weakest cut do, the number of words of the
    language, and 2,000,000 * a / (l + r) rounded down; of equally weak cuts
    the first counts.  A phrase goes if a longer one around it occurs
    ``contained`` percent as often or more.  Null and empty texts have no
    words, repeated rows count each time, and an empty table gives no phrases.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string").alias("text"))
    counts = docs.mapInArrow(_word_counts, "lang string, word string, key long, n long").groupBy(
        "lang", "word", "key").agg(F.sum("n").alias("n"))
    counts = kept(counts.where((F.col("n") >= least) | F.col("word").isNull()))
    totals = counts.where("word is null").select("lang", F.col("n").alias("total"))
    words = counts.where("word is not null").select("key", "lang", F.array("word").alias("words"), "n")
    spoken, levels = words.select(F.col("key").alias("word"), F.col("words").alias("_last")), [words]
    numbered = units = _units(words)
    for length in range(2, longest + 1):
        pairs = kept(_frequent_pairs(docs, length, units, numbered, least))
        levels.append(levels[-1].select(F.col("key").alias("before"), "lang", "words").join(pairs, "before")
                      .join(spoken, "word").select("key", "lang", F.concat("words", "_last").alias("words"), "n"))
        units = _units(pairs)
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return _scored(kept(found.select("lang", "words", F.array_join("words", " ").alias("phrase"), "n")), contained).join(
        totals, "lang").select("lang", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _scored(found: DataFrame, contained: int) -> DataFrame:
    """Phrases at their weakest cut, without those that a longer one contains nearly always."""
    size = F.size("words")
    several = found.where(size > 1)
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("_left"),
                       F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("_right"))
    times = found.select("lang", F.col("phrase").alias("_part"), "n")
    cuts = cuts.join(times.toDF("lang", "_left", "l"), ["lang", "_left"]).join(
        times.toDF("lang", "_right", "r"), ["lang", "_right"])
    wide = "decimal(28,0)"
    score = F.expr(f"cast(2000000 as {wide}) * cast(a as decimal(19,0)) div (cast(l as {wide}) + cast(r as {wide}))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))
    # Every shorter stretch of each phrase.
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    around = (found.where(size > 2).select("lang", F.explode(parts).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("_around")))
    held = F.col("_around").cast(wide) * 100 >= F.col("a").cast(wide) * contained
    return scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(held, F.lit(False))).select(
        "lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def _units(found: DataFrame) -> Units:
    """Numbers for the most frequent words or phrases, and a filter for all others."""
    # An eighth of a doubling is fine enough to fill most of the numbers, and leaves few classes to collect.
    sized = found.select("key", "n", F.floor(F.log2("n") * 8).cast("int").alias("_class"))
    left, lowest = NUMBERED, None
    for row in sized.groupBy("_class").count().orderBy(F.desc("_class")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["_class"]
    numbered = F.col("_class") >= F.lit(lowest if lowest is not None else 1 << 30)
    head = sized.where(numbered).select("key", "n").toArrow()
    hashes = head.column("key").to_numpy().view(np.uint64)[np.lexsort((head.column("key"), -head.column("n").to_numpy()))]
    others = np.zeros(0, np.uint8)
    if left < 0:
        slot = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
        maps = (sized.where(~numbered).groupBy(F.bitmap_bucket_number(slot).alias("at"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
        others = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for row in maps:
            bits = np.frombuffer(row["bits"], np.uint8)
            others[(row["at"] - 1) * len(bits):row["at"] * len(bits)] = bits
    order = np.argsort(hashes)
    return Units(hashes, hashes[order], order, others)


def _hashes(slab: Slab, langs: list[str]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Hashes of a slab's words within their languages, whether the next word belongs to the same phrase, and spans."""
    words = find_words(slab, _WORDS)
    names = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    own = np.array([names[lang] for lang in langs], np.uint64)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[slab.data])])[words.start]
    together = np.zeros(len(words.start), bool)
    together[:-1] = (words.owner[1:] == words.owner[:-1]) & (breaks[1:] == breaks[:-1])
    return mix(words.hash ^ own[words.owner]), together, (words.start, words.end, words.owner)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a slab, and how many words each language has (as a null word)."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for slab in slabs(batch.column("text")):
            hashes, _, (start, end, owner) = _hashes(slab, langs[slab.first:slab.last])
            keys, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            data = slab.data.tobytes().lower()
            spans = zip(start[first].tolist(), end[first].tolist(), strict=True)
            texts: list[bytes | None] = [data[a:b] for a, b in spans]
            own = [langs[slab.first + t] for t in owner[first].tolist()]
            each = np.bincount(owner, minlength=slab.last - slab.first)
            yield pa.RecordBatch.from_arrays([
                pa.array(own + langs[slab.first:slab.last]),
                pa.array(texts + [None] * len(each), pa.binary()).cast(pa.string()),
                pa.array(np.concatenate([keys.view(np.int64), np.zeros(len(each), np.int64)])),
                pa.array(np.concatenate([counts, each]))], ["lang", "word", "key", "n"])


def _frequent_pairs(docs: DataFrame, length: int, units: Units, words: Units, least: int) -> DataFrame:
    """Phrases of ``length`` words as pairs of a shorter frequent phrase and the word after it."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((units, words))
    lists = max(1 << 10, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    counted = docs.mapInArrow(_gather(shared, length, lists), "tile int, cells binary, words binary, counts binary")
    return counted.repartition("tile").sortWithinPartitions("tile").mapInArrow(_add_up(shared, least), _PAIRS)


def _extended(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + word)


def _gather(shared, length: int, lists: int):
    """Counts a task's pairs, in tiles where both sides have numbers and in lists by hash otherwise."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, spoken = shared.value
        cells: list[np.ndarray] = []
        loose: list[np.ndarray] = []
        gathered = 0
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for slab in slabs(batch.column("text")):
                words, together, _ = _hashes(slab, langs[slab.first:slab.last])
                before, whole = words, together
                for extra in range(1, length - 1):
                    count = len(words) - extra
                    before = _extended(before[:count], words[extra:])
                    whole = whole[:count] & together[extra:]
                # The phrase without its first word has to be frequent as well.
                number = units.number(before)
                at = np.flatnonzero(whole[:len(before) - 1] & (number[:-1] > -2) & (number[1:] > -2))
                last = words[at + length - 1]
                left, right = number[at], spoken.number(last)
                both = (left >= 0) & (right >= 0)
                tile = left[both] // TILE * _ACROSS + right[both] // TILE
                cells.append(tile * TILE**2 + left[both] % TILE * TILE + right[both] % TILE)
                loose.append(np.stack([before[at[~both]], last[~both]]))
                gathered += len(at)
                if gathered >= GATHERED:
                    yield _counted(cells, loose, lists)
                    cells, loose, gathered = [], [], 0
        if gathered:
            yield _counted(cells, loose, lists)
    return run


def _counted(cells: list[np.ndarray], loose: list[np.ndarray], lists: int) -> pa.RecordBatch:
    rows: list[tuple[int, bytes, bytes | None, bytes]] = []
    codes = np.sort(np.concatenate(cells))
    tiles, starts = np.unique(codes // TILE**2, return_index=True)
    for tile, a, b in zip(tiles.tolist(), starts, np.append(starts, len(codes))[1:], strict=True):
        own = codes[a:b] - tile * TILE**2
        if len(own) * 16 > TILE**2:
            dense = np.bincount(own, minlength=TILE**2)
            own = np.flatnonzero(dense)
            counts = dense[own]
        else:
            own, counts = np.unique(own, return_counts=True)
        rows.append((tile, own.astype(np.int32).tobytes(), None, counts.tobytes()))
    before, word = np.concatenate(loose, axis=1)
    keys, first, counts = np.unique(_extended(before, word), return_index=True, return_counts=True)
    place = (keys >> np.uint64(32)).astype(np.int64) * lists >> 32
    parts, starts = np.unique(place, return_index=True)
    for part, a, b in zip(parts.tolist(), starts, np.append(starts, len(keys))[1:], strict=True):
        rows.append((-1 - part, before[first[a:b]].tobytes(), word[first[a:b]].tobytes(), counts[a:b].tobytes()))
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(
        columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["tile", "cells", "words", "counts"])


class _Tile:
    """The running counts of a tile: a sorted list of cells that becomes an array once it is crowded."""

    def __init__(self) -> None:
        self.cells, self.counts, self.dense = np.zeros(0, np.int64), np.zeros(0, np.int64), None

    def add(self, cells: np.ndarray, counts: np.ndarray) -> None:
        if self.dense is not None:
            self.dense[cells] += counts
            return
        self.cells, place = np.unique(np.concatenate([self.cells, cells]), return_inverse=True)
        total = np.zeros(len(self.cells), np.int64)
        np.add.at(total, place, np.concatenate([self.counts, counts]))
        self.counts = total
        if len(self.cells) * 16 > TILE**2:
            self.dense = np.zeros(TILE**2, np.int64)
            self.dense[self.cells] = total

    def frequent(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        if self.dense is not None:
            self.cells = np.flatnonzero(self.dense)
            self.counts = self.dense[self.cells]
        often = self.counts >= least
        return self.cells[often], self.counts[often]


class _List:
    """The running counts of pairs by their hashes, sorted."""

    def __init__(self) -> None:
        self.pairs, self.counts = np.zeros((2, 0), np.uint64), np.zeros(0, np.int64)

    def add(self, before: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
        pairs = np.concatenate([self.pairs, np.stack([before, words])], axis=1)
        _, first, place = np.unique(_extended(*pairs), return_index=True, return_inverse=True)
        total = np.zeros(len(first), np.int64)
        np.add.at(total, place, np.concatenate([self.counts, counts]))
        self.pairs, self.counts = pairs[:, first], total


def _add_up(shared, least: int):
    """Adds up the counts of each tile or list, whose rows come one after another, and keeps the frequent pairs."""
    def finished(tile: int, held: _Tile | _List) -> pa.RecordBatch:
        units, spoken = shared.value
        if isinstance(held, _Tile):
            cells, counts = held.frequent(least)
            before = units.hashes[tile // _ACROSS * TILE + cells // TILE]
            words = spoken.hashes[tile % _ACROSS * TILE + cells % TILE]
        else:
            often = held.counts >= least
            (before, words), counts = held.pairs[:, often], held.counts[often]
        return pa.RecordBatch.from_arrays([
            *[pa.array(v.view(np.int64)) for v in (_extended(before, words), before, words)], pa.array(counts)],
            ["key", "before", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None
        for batch in batches:
            for tile, cells, words, counts in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if tile != current:
                    if held is not None:
                        yield finished(current, held)
                    current, held = tile, _Tile() if tile >= 0 else _List()
                if isinstance(held, _Tile):
                    held.add(np.frombuffer(cells, np.int32).astype(np.int64), np.frombuffer(counts, np.int64))
                else:
                    held.add(np.frombuffer(cells, np.uint64), np.frombuffer(words, np.uint64),
                             np.frombuffer(counts, np.int64))
        if held is not None:
            yield finished(current, held)
    return run
