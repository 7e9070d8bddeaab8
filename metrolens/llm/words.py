"""Words of a batch of texts as NumPy arrays: positions, owners and 64-bit hashes.

Texts are read straight from Arrow's buffers, so a batch costs a few vectorised
passes over its bytes and no Python object for each text or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slabs of about this many bytes; a longer text is a slab of its own.
SLAB_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15 | 1


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry truth table that holds for the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but ASCII white space.
VISIBLE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: One random 64-bit value for each byte after lower-casing A-Z.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)[_LOWER]


class Slab(NamedTuple):
    """Texts ``first`` to ``last`` of a batch: their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte span in the slab, index of the text, and hash."""

    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    hash: np.ndarray


def slabs(column: pa.Array, size: int = SLAB_BYTES) -> Iterator[Slab]:
    """The UTF-8 bytes of a string column in slabs; nulls are empty texts."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Slab(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class _Powers:
    """Powers of the hash's odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, _STEP, np.uint64)
            back = np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        return self.up, self.down


_POWERS = _Powers()


def prefix_hashes(data: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` turns two entries into a span's hash."""
    up, _ = _POWERS.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span's bytes, whatever its place in the slab."""
    _, down = _POWERS.upto(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def find_words(slab: Slab, inside: np.ndarray = VISIBLE) -> Words:
    """Maximal runs of bytes for which the table holds, A-Z hashed as a-z.

    A word never crosses from one text into the next.
    """
    data, offsets = slab.data, slab.offsets
    held = np.zeros(len(data) + 2, bool)
    held[1:-1] = inside[data]
    begins, ends = held[1:-1] & ~held[:-2], held[1:-1] & ~held[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = held[edges + 1]
    ends[edges - 1] = held[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    owner = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, owner, span_hashes(prefix_hashes(data), start, end))


def word_runs(words: Words, texts: int) -> np.ndarray:
    """For each text of the slab, where its words begin in ``words``; one more entry ends the last."""
    return np.searchsorted(words.owner, np.arange(texts + 1))
