"""Each corpus operator against a plain restatement, on small rows with odd ones among them.

All texts, addresses and numbers are made up for the tests.
"""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from metrolens.llm import archives, licences, personal_data, quality, toxicity
from metrolens.llm import near_duplicates as near_duplicates_module
from metrolens.llm.contamination import benchmark_hits
from metrolens.llm.groups import connected, shared_folder
from metrolens.llm.near_duplicates import near_duplicates
from metrolens.llm.near_vectors import near_vectors
from metrolens.llm.packing import pack
from metrolens.llm.repeated_passages import without_repeats

WORDS = [a + b for a in ("ba", "ko", "lu", "né", "si", "ta") for b in ("ra", "mi", "do", "fe", "gu", "ß", "xo")]


def prose(draw, count):
    return " ".join(draw.choices(WORDS, k=count))


def documents(spark, texts):
    """Documents with columns whose names operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id long, n string")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    out = [None, "", " \n", "one", "One", "two words", prose(draw, 3000)]
    for _ in range(12):
        words = prose(draw, draw.randint(20, 200)).split()
        for _ in range(4):  # each copy changes the one before it
            out.append(" ".join(words))
            words[draw.randrange(len(words))] = "changed"
    return out + out[-3:]


def test_near_duplicates(spark, texts):
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), 2, 80).collect()}
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low)) for t in texts]
    sets = [set(zip(w, w[1:], strict=False)) or ({tuple(w)} if w else set()) for w in words]
    root = list(range(len(texts)))
    for a, b in combinations(root.copy(), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low_root, high = sorted((root[a], root[b]))
            root = [low_root if r == high else r for r in root]
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [
        (len(s), r) for s, r in zip(sets, root, strict=True)]


def test_near_duplicates_in_large_families(spark, monkeypatch):
    """Families of texts that share much, most of them too little to link, in bands of many blocks."""
    monkeypatch.setattr("metrolens.llm.near_duplicates.BLOCK", 8)
    draw = random.Random(8)
    texts = []
    for _ in range(3):
        base = [f"w{draw.randrange(10**6)}" for _ in range(200)]
        for _ in range(60):
            words = base.copy()
            for at in draw.sample(range(200), draw.choice([2, 8, 18, 24])):
                words[at] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(words))
    test_near_duplicates(spark, texts)


def test_cells_bound_their_members_and_hold_each_pair_once(spark):
    members = spark.range(3000).selectExpr("1 as band", "binary('k') as key", "3000L as n", "id as doc_id")
    components = spark.range(1500).selectExpr("id as node", "0L as component_id")
    sketches = spark.range(3000).selectExpr("id as doc_id", "binary('r') as registers", "9L as n_shingles")
    cells = {}
    for row in near_duplicates_module._cells(members, components, sketches).collect():
        cells.setdefault((row["i"], row["j"]), {}).setdefault(row["own"], []).append(row["doc_id"])
    assert max(len(ids) for own in cells.values() for ids in own.values()) < 1.3 * near_duplicates_module.BLOCK
    met = np.zeros((3000, 3000), int)
    for (i, j), own in cells.items():
        met[np.ix_(own[i], own[j])] += 1
        if i != j:
            met[np.ix_(own[j], own[i])] += 1
    assert (met[1500:] == 1).all() and (met[:1500, :1500] == 0).all()


def test_connected_finds_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (5, 5), (None, 3)], "a long, b long")
    found = {r["node"]: r["component_id"] for r in connected(links).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_repeated_passages(spark, texts):
    got = without_repeats(documents(spark, texts), least=64).collect()
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 63):
            seen[d[i:i + 64]] = seen.get(d[i:i + 64], 0) + 1
    for row in got:
        d = data[row["doc_id"]]
        gone = {i + k for i in range(len(d) - 63) if seen[d[i:i + 64]] > 1 for k in range(64)}
        assert bytes(row["rest"]) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert sum(row["removed"][1::2]) - sum(row["removed"][::2]) == len(gone)


def test_passages_that_very_many_texts_share(spark, monkeypatch):
    """One passage with other text around it in every document, its occurrences dealt over many tasks."""
    monkeypatch.setattr("metrolens.llm.repeated_passages.PART", 8)
    draw = random.Random(5)
    passage = prose(draw, 30)
    texts = [prose(draw, draw.randint(0, 9)) + passage[draw.randint(0, 9):len(passage) - draw.randint(0, 9)]
             + draw.choice("abc") * draw.randint(0, 4) + prose(draw, draw.randint(0, 9)) for _ in range(150)]
    test_repeated_passages(spark, texts)


def test_benchmark_hits(spark, texts):
    item = " ".join(texts[8].split()[3:18])
    items = spark.createDataFrame([(1, item), (2, "two, WORDS"), (3, None), (4, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in benchmark_hits(documents(spark, texts), items).collect()}
    assert len(got) == len(texts)
    assert (got[8]["n_hit"], got[8]["item_ids"], got[8]["spans"]) == (15, ["1"], [3, 18])
    assert (got[5]["n_hit"], got[5]["item_ids"]) == (2, ["2"])
    assert got[0]["n_words"] == got[1]["n_hit"] == 0
    swapped = documents(spark, ["words two"])
    assert benchmark_hits(swapped, items).first()["n_hit"] == 0


def test_archives_come_back_as_written(spark):
    html = ["<p>é</p>", None, "", "x" * 3_000_000, "<p>é</p>", "\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, "http://a\r\nb", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    index = archives.write_archives(pages, shared_folder(spark, "test"))
    rows = {r["page_id"]: r for r in archives.read_archives(index).collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {0: 4, 1: 2, 2: None, 3: None, 4: None, 5: None}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert rows[i]["payload_bytes"] == len(payload)
        assert rows[i]["payload"] is None or bytes(rows[i]["payload"]) == payload
    assert rows[0]["payload_digest"] == rows[4]["payload_digest"]


def test_packing(spark, texts):
    rows = pack(documents(spark, texts), capacity=256).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    filled, places = {}, {}
    for r in rows:
        sizes[r["doc_id"]] -= r["n_words"]
        if r["sequence_id"]:
            filled.setdefault(r["sequence_id"], []).append(r)
            places.setdefault(r["sequence_id"], []).append((r["position"], r["n_words"]))
    assert not any(sizes.values())
    for sequence, parts in filled.items():
        end = 0
        for position, count in sorted(places[sequence]):
            assert position == end
            end += count
        assert end <= 256
        sources = [r["doc_id"] % 3 for r in parts if r["doc_id"] % 5]
        assert len(set(sources)) == len(sources)
        assert len({texts[r["doc_id"]] for r in parts}) == len(parts)


@pytest.mark.parametrize("block", [2048, 16])
def test_near_vectors(spark, monkeypatch, block):
    """All links of small labels, and nearly all once labels are cut into buckets."""
    monkeypatch.setattr("metrolens.llm.near_vectors.BLOCK", block)
    draw = np.random.default_rng(2)
    base = draw.standard_normal((90, 48))
    vectors = [(base[i % 90] + draw.choice([0.15, 0.25, 0.3]) * draw.standard_normal(48)).tolist() for i in range(600)]
    vectors += [vectors[0], [0.0] * 48, None, [float("nan")] * 48, [1.0, None], vectors[0]]
    rows = [(i, v, None if i == 7 else i % 2, "x") for i, v in enumerate(vectors)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, bucket string"))
    got = {r["vec_id"]: r for r in found.collect()}
    usable = [i for i, v, label, _ in rows if label is not None and i not in (601, 602, 603, 604)]
    units = np.array([vectors[i] for i in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.array(usable)[:, None] % 2 == np.array(usable) % 2)
    np.fill_diagonal(linked, False)
    links = dict.fromkeys(got, 0) | dict(zip(usable, linked.sum(1).tolist(), strict=True))
    lowest = dict(zip(usable, usable, strict=True))
    before = None
    while lowest != before:
        before = lowest
        lowest = {i: min([before[i], *(before[usable[j]] for j in np.flatnonzero(linked[at]))]) for at, i in enumerate(usable)}
    assert len(got) == len(vectors) and linked.sum() > 1000
    assert all(r["kept"] == (i == r["component_id"]) and r["n_links"] <= links[i] for i, r in got.items())
    if block == 2048:
        assert {i: (r["n_links"], r["component_id"]) for i, r in got.items()} == {i: (links[i], lowest.get(i, i)) for i in got}
    else:
        assert sum(r["n_links"] for r in got.values()) > 0.97 * linked.sum()
        assert all(r["component_id"] >= lowest.get(i, i) for i, r in got.items())


def test_personal_data_patterns_and_links():
    text = "Ring +1 (843) 555-4223 or joe@mail.example.com, at 10.0.0.7 not 10.0.0.700; 4111 1111 1111 1111."
    spans = personal_data.pattern_spans(text)
    assert [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in spans] == [
        ("phone", "+1 (843) 555-4223"), ("email", "joe@mail.example.com"), ("ip", "10.0.0.7"),
        ("card", "4111 1111 1111 1111")]
    assert personal_data.all_spans("", personal_data.train([])) == ([], [])


def test_field_finds_what_the_patterns_miss():
    """Phone numbers that are repeated without their country code, among numbers that are none; all are made up."""
    draw = random.Random(1)

    def text(again=True):
        area, local = draw.randint(200, 999), f"{draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
        begin = (f"{prose(draw, 9)} call +1 ({area}) {local} or {draw.choice(WORDS)}@example.com from 10.{area % 256}.0.7, "
                 f"card 4111111111111111 {prose(draw, 5)} or ")
        again = f"({area}) {local}" if again else "none"
        return begin + again + (f" {prose(draw, 5)}, order {draw.randint(10**15, 10**16 - 1)} of {draw.randint(1, 28)}-12-2020, "
                                f"room {draw.randint(1, 99)}"), (len(begin), 3, len(begin) + len(again))

    field = personal_data.train([text(again=False)[0] for _ in range(300)])
    right = wrong = 0
    for _ in range(300):
        made, missed = text()
        base, spans = personal_data.all_spans(made, field)
        added = set(spans) - set(base)
        assert set(base) <= set(spans) and missed not in base
        right += missed in added
        wrong += len(added - {missed})
    assert right > 240 and not wrong


def test_severity_grades_are_ordered_and_held_out_texts_are_told_apart():
    draw = random.Random(8)
    bad = [i % 3 == 0 for i in range(900)]
    texts = pa.array([prose(draw, 40) + (" vilewordy" * draw.randint(1, 3) if b else "") for b in bad])
    model = toxicity.fit_ordinal(texts[:600], np.array(bad[:600], int), 2)
    assert ((model.chances(texts[600:])[:, 0] >= 0.5) == bad[600:]).mean() > 0.98
    assert model.chances(pa.array([None, ""], pa.string())).max() < 0.5


def test_quality_network_learns_and_reads_to_the_last_byte():
    draw = random.Random(3)
    good = np.array([i % 2 for i in range(1000)], np.float32)
    texts = [np.frombuffer((prose(draw, 60) + ("" if g else " $#$#&&$# " * 3)).encode(), np.uint8) for g in good]
    net = quality.train(texts[:880], good[:880])
    assert np.mean([(net.probability(t) >= 0.5) == g for t, g in zip(texts[880:], good[880:], strict=True)]) > 0.95
    assert 0 <= net.probability(np.zeros(0, np.uint8)) <= 1


def test_licence_notices():
    draw = random.Random(6)
    model = licences.train([prose(draw, 12) for _ in range(300)])
    text = "\n".join([prose(draw, 9), "Released under the MIT License.", prose(draw, 9), "Licensed under CC BY-NC 4.0."])
    batch = pa.RecordBatch.from_pydict({"doc_id": [5, 6], "text": [text, None]})
    found = [r for b in licences._scan(model)([batch]) for r in b.to_pylist()]
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in found] == [(5, 1, "mit"), (5, 3, "cc-by-nc")]


def test_wrapped_licence_notices():
    draw = random.Random(6)
    model = licences.train([prose(draw, 12) for _ in range(300)])
    texts = [f"{prose(draw, 9)}\n# Permission is hereby granted,\n# free of charge, to any person\n# obtaining a copy\n"
             f"{prose(draw, 9)}", "// SPDX-License-Identifier: MIT\n" + prose(draw, 9),
             f"{prose(draw, 9)}\nReleased under the\nMIT License.", "Released under the MIT License.\nAll rights reserved."]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": texts})
    found = [r for b in licences._scan(model)([batch]) for r in b.to_pylist()]
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in found] == [
        (1, 1, "mit"), (2, 0, "mit"), (3, 1, "mit"), (4, 0, "mit"), (4, 1, "unknown")]


def test_notices_of_no_known_family(spark):
    draw = random.Random(6)
    notices = ["All rights reserved.", "Released under the Boost Software License, version 1.0."]
    docs = documents(spark, [prose(draw, 12) for _ in range(300)] + notices * 20 + ["He has rights under the old law."])
    found = licences.licence_notices(docs, licences.fit_licences(docs)).collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == [(i, "unknown") for i in range(300, 340)]


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    assert near_duplicates(docs).count() == without_repeats(docs).count() == pack(docs).count() == 0
