"""Phrases against a plain count of every run of up to four words."""

import os
import re
from collections import Counter, defaultdict

import pytest

from metrolens.llm import phrases, queries


def plain_phrases(docs, least=30, first=None):
    times, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang if lang is not None else "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                times[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in times.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i:i + n]] = max(around[p[i:i + n]], a)
        rows = []
        for p, a in often.items():
            if 100 * around[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:first], 1)]
    return out


@pytest.mark.parametrize("numbered", [1 << 16, 256])
def test_all_documents(spark, data_root, monkeypatch, numbered):
    # With few numbers most pairs go the way of the rarer words.
    monkeypatch.setattr(phrases, "NUMBERED", numbered)
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text").collect()
        got = queries.common_phrases(spark, data_dir).collect()
        assert sorted(map(tuple, got)) == sorted(plain_phrases(docs, first=2000)) and got


def test_odd_rows(spark):
    rows = [("x", "New York city. new\tYORK, a b c d; a b c d e"), ("x", "new york city\na b"), (None, "New York new york"),
            ("y", None), ("y", ""), (None, "new york: Ünder ünder ünder Ünder"), ("x", "a b c d")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long")
    got = [(r["lang"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"])
           for r in phrases.phrases(docs.repartition(3), least=2).collect()]
    assert sorted(got) == sorted((a, c, *rest) for a, _, c, *rest in plain_phrases(rows, least=2))
    assert ("und", "new york", 3, 3, 3, 10, 1_000_000) in got
    assert phrases.phrases(docs.limit(0)).count() == 0
