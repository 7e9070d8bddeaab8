"""Hand-worked arrival board: collapsing, sorting, decoding and labels."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from metrolens.operators import arrivals as ops
from metrolens.sources import arrival_feed as feed
from metrolens.sources.tables import ARRIVAL_SNAPSHOTS_SCHEMA
from tests import golden

EXPECTED = {
    ("동행 - 가방면", 1): ("1002", "일반", "전역도착", "1분 10초 후 도착 예정", "23시 59분 50초"),
    ("동행 - 가방면", 2): ("1001", None, "전역출발", "50초 후 도착 예정", "23시 59분 30초"),
    ("서행 - 나(다)방면", 1): ("2001", "일반", "도착", "-", "00시 00분 4초"),
    ("서행 - 나(다)방면", 2): ("2002", "일반", "7", "-1분 55초 후 도착 예정", "23시 59분 60초"),
    ("남행 - 라방면", 1): ("3001", "급행", "진입", "-1439분 2초 후 도착 예정", "00시 00분 12초"),
}


@pytest.fixture(scope="module")
def parsed(spark):
    return feed.parse_snapshots(golden.snapshots(spark))


def board(parsed, clamp=False):
    records = feed.unnest(parsed)
    directions = ops.station_directions(records)
    trains = ops.collapse_trains(ops.cap_records(records.where(F.col("station").isNotNull())))
    return ops.decode(ops.trains_by_direction(trains, directions), F.col("poll_ts"), clamp=clamp)


def test_directions(parsed):
    row = ops.station_directions(feed.unnest(parsed)).first()
    assert row["direction_val"] == "동행 - 가방면,서행 - 나(다)방면,남행 - 라방면"


def test_board(parsed):
    got = {(r["direction"], r["slot"]): (r["btrainNo"], r["service_class"], r["status"], r["eta_label"],
                                         r["received_label"]) for r in board(parsed).collect()}
    assert got == EXPECTED


def test_clamped(parsed):
    got = {r["btrainNo"]: r["eta_s"] for r in board(parsed, clamp=True).collect()}
    assert got["2002"] == 0 and got["3001"] == 60


def test_this_and_next(parsed):
    rows = {r["direction"]: r for r in ops.this_and_next(board(parsed)).collect()}
    assert rows["남행 - 라방면"]["next_train"] == "-" and rows["남행 - 라방면"]["next_eta"] == "-"
    assert rows["동행 - 가방면"]["this_train"] == "1002" and rows["동행 - 가방면"]["next_train"] == "1001"


def test_board_document_order(parsed):
    import json
    docs = {r["direction"]: r["doc"] for r in ops.board_documents(board(parsed)).collect()}
    doc = json.loads(docs["동행 - 가방면"])
    assert list(doc) == ["1002", "1001"]
    assert doc["1002"]["barvlDt2"] == 90 and doc["1001"]["btrainSttus"] is None


def test_board_document_of_train_without_number(spark):
    import json
    records = [(0, None, "동행 - 가방면", None, "60", "99", "2021-07-24 00:00:00.0")]
    parsed = feed.parse_snapshots(golden.snapshots(spark, [
        (3, golden.POLL, golden.STATION, golden.POLL, golden.body(records))])).where("snapshot_id <> 2")
    assert [list(json.loads(r["doc"])) for r in ops.board_documents(board(parsed)).collect()] == [["null"]]


def test_rejects_and_empty(spark):
    t = datetime(2021, 7, 24, 1, 0, 0)
    # Made-up bodies: an error response, truncated text, no body and an empty list.
    rows = [(10, t, "가온", t, '{"status": 500, "code": "ERROR-337"}'),
            (11, t, "가온", t, '{"errorMessage": {"status": 200}, "realtimeArr'),
            (12, t, "가온", t, None),
            (13, t, "가온", t, '{"realtimeArrivalList": []}'),
            (13, t, "가온", t, '{"realtimeArrivalList": []}')]
    parsed = feed.parse_snapshots(spark.createDataFrame(rows, ARRIVAL_SNAPSHOTS_SCHEMA))
    reasons = {r["snapshot_id"]: r["reason"] for r in parsed.collect()}
    assert reasons == {10: "no_list", 11: "malformed", 12: "null_body", 13: None}
    assert feed.unnest(parsed).count() == 0
    latest = ops.latest_per_station(feed.accepted(parsed)).first()
    assert latest["snapshot_id"] == 13 and latest["records"] == 0


def test_cap_keeps_fifty_lowest(spark):
    many = [(i, f"{9000 + i}", "동행 - 가방면", None, str(30 * i), "0", "2021-07-24 00:00:00.0")
            for i in range(60)]
    rows = [(5, golden.POLL, golden.STATION, golden.POLL, golden.body(many))]
    records = feed.unnest(feed.parse_snapshots(spark.createDataFrame(rows, ARRIVAL_SNAPSHOTS_SCHEMA)))
    capped = ops.cap_records(records)
    assert sorted(r["pos"] for r in capped.collect()) == list(range(50))


def test_newest_before_request(spark):
    def t(hour):
        return datetime(2021, 7, 24, hour, 0, 0)

    snaps = spark.createDataFrame(
        [(1, t(1), "가온", t(1), golden.body([])), (2, t(3), "가온", t(3), golden.body([])),
         (3, t(3), "가온", t(5), golden.body([])), (4, t(2), "나루", t(2), golden.body([]))],
        ARRIVAL_SNAPSHOTS_SCHEMA)
    requests = spark.createDataFrame(
        [(100, t(0), "가온"), (101, t(2), "가온"), (102, t(3), "가온"), (103, t(9), "나루"), (104, t(9), "없음")],
        "request_id long, requested_at timestamp_ntz, term string")
    accepted = feed.accepted(feed.parse_snapshots(snaps))
    got = {r["request_id"]: r["snapshot_id"] for r in
           ops.newest_before(requests, accepted, "term", "requested_at", bucket="MINUTE").collect()}
    assert got == {100: None, 101: 1, 102: 3, 103: 4, 104: None}
