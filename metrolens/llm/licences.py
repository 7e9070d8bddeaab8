"""Licence notices in documents, on one line or wrapped over several.

A logistic regression over hashed word n-grams names the licence family of a
paragraph, with a class of its own for text that is no notice.  It is trained
on the notices below, whole, cut and set into other words, and on paragraphs
of the corpus.  A prediction counts if its chance, scaled on held-back
examples, is high enough and the paragraph shares enough of its n-grams with a
notice of that family.  Notices of other licences, those that reserve all
rights and those whose family is not clear are reported as family "unknown".

Each line is read as a paragraph first.  Neighbouring lines that speak in a
notice's words, none of them a whole notice, are then joined and read again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.features import ngram_buckets, sampled_texts
from metrolens.llm.words import ALPHANUMERIC, Slab, Words, find_words, slabs

#: The family of notices that belong to no other one.
UNKNOWN = "unknown"
#: Typical notices of each family; a version number may stand in them or not, and a star stands for any name.
NOTICES = {
    "apache": ["SPDX-License-Identifier: Apache-2.0", "Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the Apache License."],
    "bsd": ["SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Released under the BSD 3-Clause License.", "Use of this code is governed by a BSD-style license."],
    "cc-by": ["SPDX-License-Identifier: CC-BY-4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."],
    "cc-by-nc": ["SPDX-License-Identifier: CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["SPDX-License-Identifier: CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["SPDX-License-Identifier: CC0-1.0",
            "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal.",
            "Released under CC0 1.0, dedicated to the public domain."],
    "gpl": ["SPDX-License-Identifier: GPL-3.0-or-later",
            "This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
            "Released under the GPL version 2 or later."],
    "lgpl": ["SPDX-License-Identifier: LGPL-2.1-only",
             "Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL version 3."],
    "mit": ["SPDX-License-Identifier: MIT", "Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["SPDX-License-Identifier: MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."],
    UNKNOWN: ["SPDX-License-Identifier: *", "All rights reserved.", "Copyright (c) 2020 * All rights reserved.", "Alle Rechte vorbehalten.",
              "Tous droits réservés.", "Todos los derechos reservados.", "Licensed under the * License.",
              "Released under the * License.", "This work is licensed under the * Public License.",
              "Distributed under the terms of the * License."],
}
FAMILIES = sorted(NOTICES)
BITS = 18
ORDERS = (1, 2, 3)
#: Words that a paragraph may be a notice by, in the languages of the notices.
SPEAKS_OF_RIGHTS = ("li[cz]en[csz]|copyright|©|permission|gpl|cc0|public domain|redistribut"
                    "|rights|reserved|rechte|vorbehalten|droits|derechos")
#: Corpus paragraphs that stand for text without a notice in training.
SAMPLE_PARAGRAPHS = 1200
#: Examples made from each notice.
VARIANTS = 25
STEPS = 150
#: Least chance of a family, and least share of the paragraph's n-grams or the notice's that they have in common.
CHANCE = 0.7
SHARED = 0.6
#: A line with this share of a notice's word pairs is a whole notice.
WHOLE = 0.8


@dataclass(frozen=True)
class LicenceModel:
    """Weights of the known buckets for each class, the last one for no notice, and the scale of the scores."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    scale: float
    templates: tuple[tuple[int, frozenset[int]], ...]

    @property
    def wording(self) -> list[int]:
        """Buckets of all word pairs in notices."""
        return sorted(frozenset().union(*(grams for _, grams in self.templates)))


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Every paragraph that is a licence notice: doc_id, paragraph (line from 0), family, chance and shared.

    Reads doc_id and text.  Null and empty texts have no notices, and an empty
    table gives no rows.  A wrapped notice counts at its first line.  Documents
    with one id are read apart from each other.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _scan(model), f"doc_id {kind}, paragraph long, family string, chance double, shared double")


def fit_licences(docs: DataFrame) -> LicenceModel:
    """Trains on the notices and on up to ``SAMPLE_PARAGRAPHS`` paragraphs of the corpus.

    A sampled paragraph that speaks of a licence or of rights is left out, as it may be a notice.
    """
    last = F.element_at(F.split(F.col("text").cast("string"), "\n"), F.lit(-1))
    plain = F.length("text").between(1, 2000) & ~F.col("text").rlike(f"(?i){SPEAKS_OF_RIGHTS}")
    return train(sampled_texts(docs, last, plain, SAMPLE_PARAGRAPHS))


def train(other: list[str]) -> LicenceModel:
    """Multinomial logistic regression by gradient steps; a fifth of the examples only sets the scale."""
    draw = np.random.default_rng(23)
    corpus = [w for text in other for w in text.split()] or ["text"]
    texts, classes = list(other), [len(FAMILIES)] * len(other)
    common = sorted({w for notices in NOTICES.values() for n in notices for w in n.split()})
    for family, notices in enumerate(NOTICES[f] for f in FAMILIES):
        for notice in notices:
            words = notice.split()
            for variant in range(VARIANTS):
                kept = [w for w in words if variant < 10 or draw.random() > 0.08]
                kept = [n for w in kept for n in (draw.choice(corpus, draw.integers(1, 4)) if w == "*" else [w])]
                around = [str(w) for w in draw.choice(corpus, draw.integers(0, 6))] if variant % 2 else []
                texts.append(" ".join(around + kept))
                classes.append(family)
                if variant % 3 == 0:  # the same words without their order, and few of them: no notice
                    loose = [str(w) for w in draw.choice(common, 3)] + [str(w) for w in draw.choice(corpus, 12)]
                    texts.append(" ".join(loose))
                    classes.append(len(FAMILIES))
                    if FAMILIES[family] == UNKNOWN:  # nor is the wording around a licence that is not named
                        plain = [w for w in kept if not re.search(SPEAKS_OF_RIGHTS, w, re.IGNORECASE)]
                        texts.append(" ".join(plain + [str(w) for w in draw.choice(corpus, 4)]))
                        classes.append(len(FAMILIES))
    slab = next(slabs(pa.array(texts, pa.string()), size=1 << 40))
    words = find_words(slab, ALPHANUMERIC)
    bucket, row = ngram_buckets(words, words.owner, ORDERS, BITS)
    notice = np.isin(np.arange(len(texts)), np.flatnonzero(np.array(classes) < len(FAMILIES)))
    buckets = np.unique(bucket[notice[row]])
    place = np.minimum(np.searchsorted(buckets, bucket), len(buckets) - 1)
    known = buckets[place] == bucket
    dense = np.zeros((len(texts), len(buckets)), np.float32)
    dense[row[known], place[known]] = 1
    target = np.eye(len(FAMILIES) + 1, dtype=np.float32)[classes]
    held = np.arange(len(texts)) % 5 == 4
    weights, bias = np.zeros((len(buckets), target.shape[1]), np.float32), np.zeros(target.shape[1], np.float32)
    for _ in range(STEPS):
        slack = _softmax(dense[~held] @ weights + bias) - target[~held]
        weights -= 2 * (dense[~held].T @ slack / len(slack) + 1e-4 * weights)
        bias -= 2 * slack.mean(0)
    scores = dense[held] @ weights + bias
    scale = min((0.5, 0.75, 1, 1.5, 2, 3), key=lambda s: -np.log(
        (_softmax(scores * s) * target[held]).sum(1) + 1e-9).mean())
    return LicenceModel(buckets, weights, bias, scale, tuple(
        (family, frozenset(_grams(text))) for family, name in enumerate(FAMILIES) for text in NOTICES[name]))


def _grams(text: str) -> list[int]:
    words = find_words(next(slabs(pa.array([text]))), ALPHANUMERIC)
    return ngram_buckets(words, words.owner, (2,), BITS)[0].tolist()


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _paragraphs(slab: Slab) -> tuple[Slab, np.ndarray, np.ndarray]:
    """The slab cut at line ends, with the text that each paragraph belongs to and its number there."""
    ends = np.flatnonzero(slab.data == 0x0A) + 1
    offsets = np.unique(np.concatenate([slab.offsets, ends]))
    owner = np.searchsorted(slab.offsets, offsets[:-1], "right") - 1
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return slab._replace(offsets=offsets), owner, number


def _notices(model: LicenceModel, parts: Slab, words: Words) -> Iterator[tuple[int, int, float, float, bool]]:
    """Paragraphs that are notices, with family, chance, share of common word pairs, and whether they are whole."""
    none, unknown = len(FAMILIES), FAMILIES.index(UNKNOWN)
    bucket, owner = ngram_buckets(words, words.owner, ORDERS, BITS)
    place = np.minimum(np.searchsorted(model.buckets, bucket), len(model.buckets) - 1)
    known = model.buckets[place] == bucket
    pairs = np.unique(owner[known] * len(model.buckets) + place[known])
    rows, columns = np.divmod(pairs, len(model.buckets))
    if not len(rows):
        return
    seen, begins = np.unique(rows, return_index=True)
    scores = np.add.reduceat(model.weights[columns], begins) + model.bias
    chances = _softmax(scores * model.scale)
    family = chances[:, :none].argmax(1)
    chance = chances[np.arange(len(seen)), family]
    unclear = (chance < CHANCE) | (family == unknown)
    family[unclear], chance[unclear] = unknown, 1 - chances[unclear, none]
    for at in np.flatnonzero(chance >= CHANCE):
        a, b = parts.offsets[seen[at]], parts.offsets[seen[at] + 1]
        grams = set(_grams(parts.data[a:b].tobytes().decode(errors="replace")))
        common = [(len(grams & t), len(t)) for f, t in model.templates if family[at] in (f, unknown)]
        shared = max((n / max(1, min(size, len(grams))) for n, size in common), default=0)
        if shared >= SHARED:
            yield (int(seen[at]), int(family[at]), float(chance[at]), shared,
                   any(n >= WHOLE * size for n, size in common))


def _wrapped(wording: list[int], words: Words, text: np.ndarray, apart: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring lines, half of whose word pairs or more stand in notices, without those set ``apart``."""
    pair, owner = ngram_buckets(words, words.owner, (2,), BITS)
    spoken = np.bincount(owner[np.isin(pair, wording)], minlength=len(text))
    close = (spoken > 0) & (2 * spoken >= np.bincount(owner, minlength=len(text)))
    close[apart] = False
    starts = np.flatnonzero(close & ~np.append(False, close[:-1] & (text[1:] == text[:-1])))
    for start in starts.tolist():
        end = start + 1
        while end < len(text) and close[end] and text[end] == text[start]:
            end += 1
        if end > start + 1:
            yield start, end


def _scan(model: LicenceModel):
    wording = model.wording

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column("text")):
                if not len(slab.data):
                    continue
                parts, text, number = _paragraphs(slab)
                words = find_words(parts, ALPHANUMERIC)
                notices = {at: about for at, *about in _notices(model, parts, words)}
                whole_ones = [at for at, (*_, complete) in notices.items() if complete]
                for first, end in _wrapped(wording, words, text, whole_ones):
                    whole = parts.data[parts.offsets[first]:parts.offsets[end]]
                    joined = Slab(0, 1, whole, np.array([0, len(whole)]))
                    for _, *about in _notices(model, joined, find_words(joined, ALPHANUMERIC)):
                        notices = {at: n for at, n in notices.items() if not first <= at < end} | {first: about}
                if notices:
                    at, about = np.array(sorted(notices)), [notices[n] for n in sorted(notices)]
                    family, chance, shared, _ = zip(*about, strict=True)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array(slab.first + text[at])), pa.array(number[at]),
                        pa.array([FAMILIES[f] for f in family]), pa.array(chance), pa.array(shared, pa.float64())],
                        ["doc_id", "paragraph", "family", "chance", "shared"])
    return run
