"""Hashed word n-grams, and bounded training samples of labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.words import Words, mix

#: Documents that are looked at for each text that a sample may hold.
TRIED = 8
_SHARES = 1 << 40


def ngram_buckets(words: Words, owner: np.ndarray, orders: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and owner of every n-gram of the given orders; n-grams stay inside one owner."""
    hashes, found, owners = words.hash, [], []
    gram = hashes
    for n in range(1, max(orders) + 1):
        if n > 1:
            gram = mix(gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[n - 1:])
        if n in orders:
            whole = owner[:len(gram)] == owner[n - 1:] if n > 1 else np.ones(len(gram), bool)
            found.append((gram[whole] >> np.uint64(64 - bits)).astype(np.int64))
            owners.append(owner[:len(gram)][whole])
    return np.concatenate(found), np.concatenate(owners)


def sampled_texts(docs: DataFrame, text: Column, usable: Column, rows: int) -> list[str]:
    """Up to ``rows`` usable texts for training, the same ones on each run.

    Documents are drawn by a hash of their id before their texts are looked at,
    ``TRIED`` for each row, so what a task sends does not grow with the corpus.
    """
    share = min(_SHARES, TRIED * rows * _SHARES // max(1, docs.count()))
    drawn = docs.where(F.expr(f"pmod(xxhash64(doc_id, 'draw'), {_SHARES})") < share)
    found = drawn.select("doc_id", text.alias("text")).where(usable)
    return found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("text").toArrow().column("text").to_pylist()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pa.Table:
    """Text and label of at most ``rows`` labelled documents for training, the same ones on each run.

    Half of the bound is kept for each value of a 0/1 label, so that a rare
    label is well covered.  Rows without a label or an id are left out.
    """
    known = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
             .where("label in (0, 1) and doc_id is not null"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(chosen, "doc_id").orderBy("doc_id").select("text", "label").toArrow())
