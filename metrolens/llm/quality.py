"""Document quality by a convolutional network over raw bytes.

Each byte becomes a small learned vector, and learned filters slide over a
text in overlapping chunks from its first to its last byte.  A text keeps each
filter's strongest answer, and these combine into one probability.  Training
follows the answers that won: only the bytes under them are adjusted.  One more
filter is fixed: it answers to stretches that repeat what stood shortly before,
which sums of single bytes can't express.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metrolens.llm.features import labelled_sample
from metrolens.llm.words import slabs

WIDTH = 12
STRIDE = 3
DEPTH = 8
FILTERS = 16
#: Filter positions in a chunk; neighbouring chunks overlap by a filter's width less its stride.
CHUNK = 4096
#: Most labelled documents that the network is fitted on.
SAMPLE_ROWS = 2400
#: Distances in bytes at which repeated text is looked for; a repeated word with its blank is within them.
LAGS = range(2, 33)
EPOCHS = 12
BATCH = 16
RATE = 0.01


class ByteNetwork:
    """Parameters of the network; arrays of single precision, a few dozen kB together."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed).standard_normal
        self.bytes = draw((256, DEPTH)).astype(np.float32) * 0.5
        self.filters = draw((WIDTH * DEPTH, FILTERS)).astype(np.float32) / np.float32(np.sqrt(WIDTH * DEPTH))
        self.floor = np.zeros(FILTERS, np.float32)
        self.mixing = draw(FILTERS + 1).astype(np.float32) * 0.1
        self.level = np.zeros(1, np.float32)

    def pool(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in a text and the byte at which it begins."""
        data = _padded(data)
        best, place = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for begin in range(0, len(data) - WIDTH + 1, CHUNK * STRIDE):
            chunk = self.bytes[data[begin:begin + (CHUNK - 1) * STRIDE + WIDTH]]
            windows = np.lib.stride_tricks.as_strided(
                chunk, ((len(chunk) - WIDTH) // STRIDE + 1, WIDTH * DEPTH), (chunk.strides[0] * STRIDE, 4))
            answers = windows @ self.filters
            top = answers.argmax(0)
            value = answers[top, np.arange(FILTERS)]
            better = value > best
            best[better], place[better] = value[better], begin + top[better] * STRIDE
        return np.append(best + self.floor, repetition(data)), place

    def probability(self, data: np.ndarray) -> float:
        """The chance that a text is good."""
        pooled, _ = self.pool(data)
        return float(1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ self.mixing + self.level[0], -60, 60))))


def _padded(data: np.ndarray) -> np.ndarray:
    """The text with zero bytes after it, so that the last filter position covers its last byte."""
    return np.pad(data, (0, max(WIDTH - len(data), (WIDTH - len(data)) % STRIDE)))


def repetition(data: np.ndarray) -> np.float32:
    """How far the bytes that equal those one fixed distance before them exceed half of 64 neighbours, in fours."""
    most = 0
    for lag in LAGS:
        same = np.packbits(data[lag:] == data[:-lag])
        whole = len(same) // 8 * 8
        last = int(np.bitwise_count(same[-8:]).sum())
        most = max(most, last, int(np.bitwise_count(same[:whole].view(np.uint64)).max(initial=0)))
    return np.float32(max(0, most - 32) / 4)


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fits the network on up to ``SAMPLE_ROWS`` labelled documents (doc_id, quality)."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS)
    texts = [slab.data[a:b] for slab in slabs(sample.column("text").combine_chunks())
             for a, b in zip(slab.offsets[:-1], slab.offsets[1:], strict=True)]
    return train(texts, np.array(sample.column("label").to_pylist(), np.float32))


def train(texts: list[np.ndarray], good: np.ndarray) -> ByteNetwork:
    """Adam steps on the logistic loss, in small batches."""
    net, draw = ByteNetwork(), np.random.default_rng(3)
    names = ("bytes", "filters", "floor", "mixing", "level")
    first = {n: np.zeros_like(getattr(net, n)) for n in names}
    second = {n: np.zeros_like(getattr(net, n)) for n in names}
    steps, total = 0, max(1, EPOCHS * -(-len(texts) // BATCH))
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            slope = {n: np.zeros_like(getattr(net, n)) for n in names}
            for i in order[at:at + BATCH]:
                _add_slope(net, texts[i], good[i], slope)
            steps += 1
            rate = RATE * (1 - steps / total) + 1e-4
            for n in names:
                g = slope[n] / BATCH
                first[n] += 0.1 * (g - first[n])
                second[n] += 0.01 * (g * g - second[n])
                getattr(net, n)[...] -= rate * (first[n] / (1 - 0.9**steps)) / (
                    np.sqrt(second[n] / (1 - 0.99**steps)) + 1e-7)
    return net


def _add_slope(net: ByteNetwork, data: np.ndarray, good: float, slope: dict[str, np.ndarray]) -> None:
    pooled, place = net.pool(data)
    active = np.maximum(pooled, 0)
    error = np.float32(1 / (1 + np.exp(-np.clip(active @ net.mixing + net.level[0], -60, 60))) - good)
    slope["mixing"] += error * active
    slope["level"] += error
    back = error * (net.mixing * (pooled > 0))[:FILTERS]
    slope["floor"] += back
    under = _padded(data)[place[:, None] + np.arange(WIDTH)]
    slope["filters"] += (net.bytes[under].reshape(FILTERS, -1) * back[:, None]).T
    np.add.at(slope["bytes"], under.ravel(), (net.filters.T * back[:, None]).reshape(-1, DEPTH))


def quality(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Scores whole texts: doc_id and score, the chance that the text is good; one row for each input row.

    Null and empty texts are read as a few zero bytes and get the score of those.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.probability(slab.data[a:b]) for slab in slabs(batch.column("text"))
                      for a, b in zip(slab.offsets[:-1], slab.offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(run, f"doc_id {kind}, score double")
