"""Severity of toxic language by cumulative-link ordinal regression.

One weight for each hashed word or word stem is shared by all ordered
thresholds, so the chance of exceeding a grade falls from grade to grade and
the sum of these chances is the expected severity.  An L1 penalty leaves few
weights, and a document is scored by the distinct features that have one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metrolens.llm.features import labelled_sample
from metrolens.llm.words import ALPHANUMERIC, Slab, find_words, prefix_hashes, slabs, span_hashes

BITS = 20
#: Lengths in bytes of the word beginnings that are features too.
STEMS = (4, 5)
#: Most labelled documents that the model is fitted on.
SAMPLE_ROWS = 4000
STEPS = 300
PENALTY = 1e-4
#: Step size, before it is divided by the mean number of features in a text.
RATE = 100
#: A feature has to occur in so many training documents.
LEAST_DOCUMENTS = 4
#: Chance of any toxicity from which a document counts as toxic.
THRESHOLD = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the buckets that have one, sorted, and the thresholds between grades."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """For each text the chance of exceeding each grade but the last."""
        scores = np.zeros(len(texts))
        for slab in slabs(texts):
            bucket, owner = _features(slab)
            if len(self.buckets):
                place = np.minimum(np.searchsorted(self.buckets, bucket), len(self.buckets) - 1)
                known = self.buckets[place] == bucket
                pairs = np.unique(owner[known] * len(self.buckets) + place[known])
                scores[slab.first:slab.last] = np.bincount(
                    pairs // len(self.buckets), self.weights[pairs % len(self.buckets)], slab.last - slab.first)
        return _sigmoid(scores[:, None] - self.thresholds)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Scores whole texts; returns doc_id, severity (expected grade), toxic_chance and toxic.

    One row for each input row; null and empty texts have no features and
    get the severity that goes with none.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        _score(model), f"doc_id {kind}, severity double, toxic_chance double, toxic boolean")


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fits the model on up to ``SAMPLE_ROWS`` labelled documents (doc_id, toxic).

    The labels only tell toxic from clean.  A first fit with one threshold
    ranks the toxic documents, the upper half becomes the severe grade, and a
    second fit places the thresholds of both grades.  Without both kinds of
    labels the model finds nothing toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS)
    toxic = np.array(sample.column("label").to_pylist(), np.int64)
    if len(set(toxic.tolist())) < 2:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([20.0, 21.0]))
    texts = sample.column("text").combine_chunks()
    first = fit_ordinal(texts, toxic, 2)
    chance = first.chances(texts)[:, 0]
    grades = toxic + (toxic & (chance > np.median(chance[toxic == 1])))
    return fit_ordinal(texts, grades, 3) if len(set(grades.tolist())) == 3 else first


def fit_ordinal(texts: pa.Array, grades: np.ndarray, count: int) -> SeverityModel:
    """Accelerated proximal gradient steps on the ordinal likelihood of grades 0 to ``count - 1``."""
    rows, columns = [], []
    for slab in slabs(texts):
        bucket, owner = _features(slab)
        pairs = np.unique(owner << BITS | bucket)
        rows.append((pairs >> BITS) + slab.first)
        columns.append(pairs & ((1 << BITS) - 1))
    row, column = np.concatenate(rows), np.concatenate(columns)
    buckets, column, times = np.unique(column, return_inverse=True, return_counts=True)
    exceeds = grades[:, None] > np.arange(count - 1)
    base = np.clip(exceeds.mean(0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - base) / base)
    # Only features that pull harder than the penalty at the start can matter.
    pull = np.bincount(column, (exceeds - base).sum(1)[row], len(buckets)) / len(texts)
    useful = (times >= LEAST_DOCUMENTS) & (np.abs(pull) >= PENALTY * (count - 1))
    row, column = row[useful[column]], (np.cumsum(useful) - 1)[column[useful[column]]]
    buckets = buckets[useful]
    weights = ahead = np.zeros(len(buckets))
    rate = RATE / (1 + np.bincount(row, minlength=len(texts)).mean())
    moment = 1.0
    for _ in range(STEPS):
        score = np.bincount(row, ahead[column], len(texts))
        slack = _sigmoid(score[:, None] - thresholds) - exceeds
        stepped = ahead - rate * np.bincount(column, slack.sum(1)[row], len(buckets)) / len(texts)
        stepped = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * PENALTY, 0)
        following = (1 + np.sqrt(1 + 4 * moment**2)) / 2
        ahead = stepped + (moment - 1) / following * (stepped - weights)
        weights, moment = stepped, following
        thresholds = np.maximum.accumulate(thresholds + 2 * slack.mean(0))
    used = weights != 0
    return SeverityModel(buckets[used], weights[used], thresholds)


def _features(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and owner of each word, and of the stems of longer words, which catch inflected forms."""
    words, prefix = find_words(slab, ALPHANUMERIC), prefix_hashes(slab.data)
    hashes, owners = [words.hash], [words.owner]
    for size in STEMS:
        longer = words.end - words.start > size
        start = words.start[longer]
        hashes.append(span_hashes(prefix, start, start + size) ^ np.uint64(size))
        owners.append(words.owner[longer])
    return (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))


def _score(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = model.chances(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chances.sum(1)), pa.array(chances[:, 0]),
                 pa.array(chances[:, 0] >= THRESHOLD)], ["doc_id", "severity", "toxic_chance", "toxic"])
    return run
