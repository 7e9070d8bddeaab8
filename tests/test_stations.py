"""Routes, alike weeks, typing errors, closures and waits against plain restatements in Python."""

import os
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from metrolens.operators import arrivals
from metrolens.plans import arrivals as feed_jobs
from metrolens.plans import reports, ridership
from metrolens.plans.common import fact_rollup
from metrolens.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_fewest_changes_against_search_by_hand(spark, data_dir):
    served = defaultdict(set)
    for name, line in fact_rollup(spark, data_dir).select("sub_sta_nm", "line_num").distinct().collect():
        served[name].add(line)
    start = "청량리"
    changes, lines, n = {start: 0}, set(served[start]), 0
    while True:
        new = {s for s in served if s not in changes and served[s] & lines}
        if not new:
            break
        changes |= dict.fromkeys(new, n)
        lines, n = set().union(*(served[s] for s in new)), n + 1
    del changes[start]
    got = {r["sub_sta_nm"]: r for r in ridership.fewest_changes(spark, data_dir).collect()}
    assert {s: r["changes"] for s, r in got.items()} == changes
    for name, r in got.items():
        assert len(r["lines"]) == r["changes"] + 1 == len(r["change_at"]) + 1
        calls = [start, *r["change_at"], name]
        assert all(line in served[a] & served[b] for line, a, b in zip(r["lines"], calls[:-1], calls[1:], strict=True))


def _errors(term, name):
    """Least edits that turn the term into some part of the name."""
    row = [0] * (len(name) + 1)
    for i, a in enumerate(term, 1):
        new = [i]
        for j, b in enumerate(name, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_typing_errors_against_every_name(spark, data_dir):
    def letters(text):
        return unicodedata.normalize("NFD", text.lower()).replace(" ", "")

    names = {r["sub_sta_nm"] for r in reports.station_names(spark, data_dir).collect()}
    expected = set()
    for request in tables.user_requests(spark, data_dir).collect():
        term = request["term"]
        if not term.strip(" ") or any(term.lower() in n.lower() for n in names):
            continue
        errors = {n: _errors(letters(term), letters(n)) for n in names}
        least = min(errors.values())
        if least <= len(letters(term)) // 4:
            expected |= {(request["request_id"], term, n, least) for n, e in errors.items() if e == least}
    got = [tuple(r) for r in reports.station_search_typos(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def _errors(term, name):
    """Letters to change until the term is in the name."""
    row = [0] * (len(name) + 1)
    for i, letter in enumerate(term, 1):
        before, row = row, [i]
        for j, other in enumerate(name, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (letter != other)))
    return min(row)


def _cost(values, cuts, penalty):
    ends = [*cuts[1:], len(values)]
    return sum(((values[a:b] - values[a:b].mean())**2).sum() + penalty for a, b in zip(cuts, ends, strict=True))


def test_headways_against_sorted_lists(spark, data_dir):
    found = {(r["statnNm"], r["trainLineNm"].split(" (")[0], r["recptnDt"], r["btrainNo"])
             for r in feed_jobs.arrival_records(spark, data_dir).where("arvlCd = '1'").collect()
             if None not in (r["statnNm"], r["trainLineNm"], r["recptnDt"], r["btrainNo"])}
    trains = defaultdict(set)
    for station, direction, text, number in found:
        try:
            trains[station, direction].add((datetime.fromisoformat(text), number))
        except ValueError:
            continue
    waits = defaultdict(list)
    for (station, direction), calls in trains.items():
        calls = sorted(calls)
        for (a, one), (b, other) in zip(calls[:-1], calls[1:], strict=True):
            if one != other and (a - timedelta(hours=4)).date() == (b - timedelta(hours=4)).date():
                waits[station, direction, b.hour].append((b - a).total_seconds())
    expected = {k: (len(v), sorted(v)[-(-len(v) // 2) - 1], sorted(v)[-(-len(v) * 9 // 10) - 1])
                for k, v in waits.items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in feed_jobs.headway_percentiles(spark, data_dir).collect()}
    assert got == expected and got


def test_calls_need_a_train_a_station_and_a_time(spark):
    rows = [("1", "가온", "1", "2021-07-19 08:00:00.5"), ("1", "가온", "1", "2021-07-19 08:00:00.5"),
            ("1", "가온", "3", "2021-07-19 08:00:00"), (None, "가온", "1", "2021-07-19 08:00:00"),
            ("1", None, "1", "2021-07-19 08:00:00"), ("1", "가온", "0", "2021-07-19"), ("1", "가온", "0", None)]
    records = spark.createDataFrame(rows, "btrainNo string, statnNm string, arvlCd string, recptnDt string")
    assert [tuple(r) for r in arrivals.train_calls(records).collect()] == [
        ("1", "가온", datetime(2021, 7, 19, 8, 0, 0, 500000))]
