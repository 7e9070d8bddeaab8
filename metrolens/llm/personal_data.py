"""Personal data in documents: fixed patterns, widened by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The same person's number may stand elsewhere in the text in a form that no
pattern takes, say without its country code.  So every token with a digit or
an at sign is a node of a conditional random field: neighbours are linked, and
so are distant tokens that are equal or end in the same digits.  Messages pass
along both kinds of links until the labels of a document agree, and tokens
labelled as personal data add spans to those of the patterns.  An added span
has to look like its kind: a card number passes its check digit, say.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.features import sampled_texts

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: Most documents that the field is fitted on, of those with a digit or an at sign.
SAMPLE_ROWS = 3000
FEATURES = 1 << 12
STEPS = 150
ROUNDS = 6
#: Least marginal chance of a label that adds a span.
CHANCE = 0.6
#: Added to the score of ordinary text, so that a token of a new shape stays one unless its links say otherwise.
DOUBT = 2.0
#: Digits from which the ends of two numbers link them.
TAIL = 7

_CLUE = re.compile("[0-9@]")
_TOKEN = re.compile(r"\S+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EDGES = " \t\r\n.,;:!?()[]{}<>\"'|#*$%&"


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) and the index of their kind."""

    start: int
    kind: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind, without overlaps inside a kind; the order is by start, then kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            spans.append(Span(start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(Span(m.start(), 3, m.end()))
    return sorted(spans)


def plausible(kind: int, text: str) -> bool:
    """Whether a text without white space around it can be of a kind, in a wider form than the kind's pattern."""
    digits = re.sub("[^0-9]", "", text)
    if KINDS[kind] == "email":
        return re.fullmatch(r"[^\s@]+@[^\s@]*\w", text) is not None
    if KINDS[kind] == "ip":
        return re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text) is not None and all(int(p) <= 255 for p in text.split("."))
    if KINDS[kind] == "card":
        return re.fullmatch("[0-9 -]+", text) is not None and 14 <= len(digits) <= 19 and _luhn(digits)
    return re.fullmatch(r"\+?[0-9 ()./-]+", text) is not None and TAIL <= len(digits) <= 15


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


class Nodes(NamedTuple):
    """Tokens of a text with a clue: their spans, feature buckets, and links to tokens beside and far away."""

    start: np.ndarray
    end: np.ndarray
    features: list[list[int]]
    beside: np.ndarray
    alike: np.ndarray


def nodes(text: str) -> Nodes:
    """The graph of a text; each token is linked with the last one before it that is alike."""
    spans, features, beside, alike, last = [], [], [], [], {}
    before, index = "", -2
    for place, m in enumerate(_TOKEN.finditer(text)):
        token = m[0]
        if _CLUE.search(token):
            bare = token.strip(_EDGES)
            start = m.start() + token.find(bare) if bare else m.start()
            digits = re.sub("[^0-9]", "", bare)
            shape = re.sub("a+", "a", re.sub("[^\\W0-9_]", "a", re.sub("[0-9]", "0", bare[:40])))
            features.append([_bucket(f"s{shape}"), _bucket(f"n{len(digits)}"),
                             _bucket(f"p{re.sub('[0-9]', '0', before[-12:])}"), _bucket(f"f{token[0]}")])
            if place == index + 1:
                beside.append((len(spans) - 1, len(spans)))
            for key in {bare.lower() if len(bare) >= 5 else "", digits[-TAIL:] if len(digits) >= TAIL else ""} - {""}:
                if key in last:
                    alike.append((last[key], len(spans)))
                last[key] = len(spans)
            spans.append((start, start + (len(bare) or len(token))))
            index = place
        before = token
    ends = np.array(spans, np.int64).reshape(-1, 2)
    return Nodes(ends[:, 0], ends[:, 1], features, np.array(beside, np.int64).reshape(-1, 2),
                 np.array(alike, np.int64).reshape(-1, 2))


def _bucket(feature: str) -> int:
    value = 2166136261
    for byte in feature.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return value % FEATURES


def node_labels(graph: Nodes, spans: list[Span]) -> np.ndarray:
    """The kind of the span over each token's first character or last one; ``OTHER`` for none."""
    labels = np.full(len(graph.start), OTHER)
    for span in reversed(spans):
        first = np.searchsorted(graph.end, span.start, "right")
        labels[first:np.searchsorted(graph.start, span.end)] = span.kind
    return labels


@dataclass(frozen=True)
class Field:
    """Log potentials: of features for labels, of neighbours' labels, and of alike tokens' labels."""

    weights: np.ndarray
    beside: np.ndarray
    alike: np.ndarray

    def chances(self, graph: Nodes) -> np.ndarray:
        """Marginal chances of each token's labels after rounds of loopy message passing."""
        own = np.array([self.weights[f].sum(0) for f in graph.features]) + self.weights[-1]
        own[:, OTHER] += DOUBT
        one, two = np.concatenate([graph.beside, graph.alike]), None
        if len(one):
            potentials = np.concatenate([np.repeat(self.beside[None], len(graph.beside), 0),
                                         np.repeat(self.alike[None], len(graph.alike), 0)])
            two = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
            source, target = np.concatenate([one, one[:, ::-1]]).T
            back = np.roll(np.arange(len(source)), len(one))
            messages = np.zeros((len(source), OTHER + 1))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, messages)
                fresh = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + two, axis=1)
                messages = (messages + fresh - fresh.max(1, keepdims=True)) / 2
            np.add.at(own, target, messages)
        powers = np.exp(own - own.max(1, keepdims=True))
        return powers / powers.sum(1, keepdims=True)


def fit_field(docs: DataFrame) -> Field:
    """Fits the field on up to ``SAMPLE_ROWS`` documents, with the patterns' matches as labels."""
    return train(sampled_texts(docs, F.col("text").cast("string"), F.col("text").rlike("[0-9@]"), SAMPLE_ROWS))


def train(texts: list[str]) -> Field:
    """Piecewise training: features by logistic regression, links by how often their ends agree."""
    features, labels = [], []
    beside, alike = (np.full((OTHER + 1, OTHER + 1), 0.5) for _ in range(2))
    for text in texts:
        graph = nodes(text)
        own = node_labels(graph, pattern_spans(text))
        features += graph.features
        labels += own.tolist()
        for counts, links in ((beside, graph.beside), (alike, graph.alike)):
            np.add.at(counts, (own[links[:, 0]], own[links[:, 1]]), 1)
    weights = np.zeros((FEATURES + 1, OTHER + 1))
    weights[-1, OTHER] = 1
    if labels:
        columns, target = np.array(features), np.eye(OTHER + 1)[labels]
        for _ in range(STEPS):
            scores = weights[columns].sum(1) + weights[-1]
            powers = np.exp(scores - scores.max(1, keepdims=True))
            slack = (powers / powers.sum(1, keepdims=True) - target) / len(target)
            slope = np.zeros_like(weights)
            for column in columns.T:
                np.add.at(slope, column, slack)
            slope[-1] = slack.sum(0)
            weights -= 4 * slope + 1e-5 * weights
    # An agreement counts by how much likelier it is than between tokens that have nothing to do with each other.
    alike += np.eye(OTHER + 1) * 5
    return Field(weights, *(np.log(c / c.sum() / np.outer(c.sum(1), c.sum(0)) * c.sum()**2) for c in (beside, alike)))


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the spans that the field adds beside them."""
    if not _CLUE.search(text):
        return [], []
    base = pattern_spans(text)
    graph = nodes(text)
    chances = field.chances(graph)
    free = node_labels(graph, base) == OTHER
    label = np.where(free & (chances[:, :OTHER].max(1) >= CHANCE), chances[:, :OTHER].argmax(1), OTHER)
    linked = {tuple(x) for x in graph.beside.tolist()}
    runs: list[list[int]] = []
    for node in np.flatnonzero(label != OTHER).tolist():
        if runs and runs[-1][-1] == node - 1 and (node - 1, node) in linked and label[node - 1] == label[node]:
            runs[-1].append(node)
        else:
            runs.append([node])
    added: list[Span] = []
    for run in runs:
        # A number beside the real one may have taken its label.
        for part in filter(None, (run, run[1:], run[:-1])):
            kind, start, end = int(label[part[0]]), int(graph.start[part[0]]), int(graph.end[part[-1]])
            if plausible(kind, text[start:end]):
                opened = text[start - 1:start] == "(" and text.count(")", start, end) > text.count("(", start, end)
                added.append(Span(start - opened, kind, end))
                break
    return base, sorted(base + added)


def personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Spans of personal data in whole texts, one row for each input row.

    Returns doc_id and two lists of (start, kind, end) in code points, end
    exclusive: ``base`` from the patterns, ``spans`` with those of the field
    too.  Null and empty texts have none, repeated rows are read alike, and an
    empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text or "", field) for text in batch.column("text").to_pylist()]
            columns = [pa.array([[{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in row[i]]
                                 for row in found], kind_of) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    kind_of = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    spans = "array<struct<start: long, kind: string, end: long>>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, base {spans}, spans {spans}")


def masked(docs: DataFrame, field: Field) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind in angle brackets; other columns stay."""
    return docs.mapInArrow(_each_text(lambda text: _mask(text, all_spans(text, field)[1])), docs.schema)


def _each_text(change: Callable[[str], str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else change(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    return run


def _mask(text: str, spans: list[Span]) -> str:
    out, done = [], 0
    for span in spans:
        if span.end > done:
            if span.start >= done:
                out += [text[done:span.start], f"<{KINDS[span.kind]}>"]
            done = span.end
    return "".join(out) + text[done:]
