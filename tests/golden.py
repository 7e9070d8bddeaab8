"""Small hand-built inputs in the landed table layouts.  All names and
numbers are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from metrolens.sources.tables import ARRIVAL_SNAPSHOTS_SCHEMA, RIDERSHIP_RAW_SCHEMA

# use_dt, line_num, sub_sta_nm, ride, alight, work_dt (one landed file, rows in order)
RIDERSHIP_ROWS = [
    ("20150101", "2호선", "가람", "2000000000", "1900000000", "20150104"),
    ("20150101", "경부선", "나루", "300", "100", "20150104"),
    ("20150102", "중앙선", "청량리(지하)", "200", "250", "20150105"),
    ("20160229", "2호선", "가람", "2000000000", "1800000000", "20160303"),
    ("20160301", "일산선", "나루(구청)", "100", "400", "20160304"),
    ("20160301", "1호선", "청량리", "200", "50.7", "20160304"),
    ("20200101", "안산선", "나루(대학)", "100", "junk", "20200104"),
    ("20201231", "분당선", "다솜 (공원)", "50", "70", "20210103"),
    ("20201231", "수인선", "다솜", "40", "70", "20210103"),
    ("20220201", "공항철도 1호선", "라온", "7", "7", "20220204"),
]


def ridership_raw(spark, copies: bool = False):
    rows = [(*r, "golden.csv", i + 1) for i, r in enumerate(RIDERSHIP_ROWS)]
    if copies:
        rows = rows + rows[:3]
    return spark.createDataFrame(rows, RIDERSHIP_RAW_SCHEMA)


POLL = datetime(2021, 7, 24, 0, 0, 10)

# pos, btrainNo, trainLineNm, btrainSttus, barvlDt, arvlCd, recptnDt
BOARD_RECORDS = [
    (0, "1002", "동행 - 가방면", None, "400", "99", "2021-07-23 23:59:00.0"),
    (1, "1001", "동행 - 가방면 (급행)", None, "90", "3", "2021-07-23 23:59:30.0"),
    (2, "1002", "동행 - 가방면", None, "90", "5", "2021-07-23 23:59:50.0"),
    (3, "1003", "동행 - 가방면", None, "1000", "99", "2021-07-24 00:00:00.0"),
    (4, "2001", "서행 - 나(다)방면", None, "0", "1", "2021-07-24 00:00:04.5"),
    (5, "2002", "서행 - 나(다)방면 (막차)", None, "5", "7", "2021-07-23 23:59:59.5"),
    (6, "3001", "남행 - 라방면 (급행)", "급행", "60", "0", "2021-07-24 00:00:12.0"),
]

STATION = "가온"


def body(records, station=STATION):
    items = [{"statnNm": station, "btrainNo": no, "trainLineNm": line, "updnLine": "상행",
              "subwayHeading": "왼쪽", "btrainSttus": cls, "barvlDt": eta, "arvlMsg3": "앞역",
              "arvlCd": code, "recptnDt": rec, "rowNum": pos + 1}
             for pos, no, line, cls, eta, code, rec in records]
    return json.dumps({"errorMessage": {"status": 200}, "realtimeArrivalList": items}, ensure_ascii=False)


def network_body():
    """A network-wide response that catalogues the station's three directions."""
    return body([r for r in BOARD_RECORDS if r[1] in ("1002", "2002", "3001")])


def snapshots(spark, extra=()):
    rows = [
        (1, datetime(2021, 7, 23, 23, 0, 0), None, datetime(2021, 7, 23, 23, 0, 1), network_body()),
        (2, POLL, STATION, datetime(2021, 7, 24, 0, 0, 11), body(BOARD_RECORDS)),
        *extra,
    ]
    return spark.createDataFrame(rows, ARRIVAL_SNAPSHOTS_SCHEMA)
