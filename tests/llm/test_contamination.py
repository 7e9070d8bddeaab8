"""Benchmark passages in documents against a plain search at every word.

All texts are made up for the tests.
"""

import os
import random
import re

import pytest

from metrolens.llm.contamination import benchmark_hits


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_hits(docs, items, window=10, slop=0):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + window]), set()).add(str(item) if item is not None else None)
    first = {}
    for w in windows:
        first.setdefault(w[0], []).append(w)
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for i in range(len(words)):
            begins = first.get(words[i], []) if not slop else windows
            for w in begins:
                if i + len(w) <= len(words) and all(
                        x in words[max(i + k - slop, 0):i + k + slop + 1] for k, x in enumerate(w)):
                    hit.update(range(i, i + len(w)))
                    found |= windows[w]
        out.append((doc, len(words), len(hit), sorted(found - {None})))
    return out


def rows(found):
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in found.collect()), key=str)


def test_all_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs, items = (spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))
                       for name in ("documents", "benchmark"))
        expected = plain_hits(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
        assert rows(benchmark_hits(docs, items)) == sorted(expected, key=str)


@pytest.mark.parametrize("slop", [0, 1, 2])
def test_odd_rows_and_words_out_of_order(spark, monkeypatch, slop):
    monkeypatch.setattr("metrolens.llm.contamination.STARTS", 64)
    draw = random.Random(3)
    letters = "abcdefgh"
    docs = [(i, " ".join(draw.choices(letters, k=draw.randrange(60)))) for i in range(60)]
    docs += [(None, "a b c"), (7, None), (7, ""), (8, "A-b, C!"), (8, "A-b, C!")]
    items = [(1, "a b c"), (2, "A, b. c d e f"), (3, None), (4, "..."), (None, "h g f e d"), (5, "a a a a a")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id int, text string, slab string, place int")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(frame.repartition(5), table, window=5, slop=slop)
    assert rows(got) == sorted(plain_hits(docs, items, 5, slop), key=str)
    for r in got.collect():
        assert sum(r["spans"][1::2]) - sum(r["spans"][::2]) == r["n_hit"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_hits(docs.limit(0), items).count() == 0
    assert rows(benchmark_hits(docs, items.limit(0))) == [(1, 2, 0, [])]
