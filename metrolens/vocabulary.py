"""Fixed vocabularies of the metro network: line renamings, status words and
display labels.  These values define what the reports show and must stay as
written."""

from __future__ import annotations

# Old line spellings merged into today's line names (old -> current).
LINE_RECODE = {
    "경부선": "1호선",
    "경인선": "1호선",
    "장항선": "1호선",
    "일산선": "3호선",
    "과천선": "4호선",
    "안산선": "4호선",
    "경의선": "경의중앙선",
    "중앙선": "경의중앙선",
    "공항철도 1호선": "공항철도선",
    "수인선": "수인분당선",
    "분당선": "수인분당선",
}

# Interchange whose bracketed variants all collapse to the bare name.
INTERCHANGE_OVERRIDE = "청량리"

# Years the clean fact keeps.
FACT_YEARS = ("2015", "2016", "2017", "2018", "2019", "2020")

# Arrival status codes and their display words.
ARRIVAL_STATUS = {
    "0": "진입",
    "1": "도착",
    "2": "출발",
    "3": "전역출발",
    "4": "전역진입",
    "5": "전역도착",
    "99": "운행중",
}

#: Status code of a train that has arrived.
ARRIVED_CODE = "1"

#: Status codes of a train at a station: entering, arrived, departed.
CALLING_CODES = ("0", "1", "2")

# Express marker inside a train's line text, and the class shown for local trains.
EXPRESS_MARKER = "(급행)"
LOCAL_CLASS = "일반"

# Label words: network-wide scope, other-lines slice, count, rank, hour, minute, second.
ALL_LABEL = "전체"
OTHER_LINES_LABEL = "기타 호선합"
COUNT_SUFFIX = "건"
RANK_SUFFIX = "위"
HOUR_WORD = "시"
MINUTE_WORD = "분"
SECOND_WORD = "초"
ARRIVAL_SUFFIX = "후 도착 예정"

# Leaderboard colours of the total and other-lines slices.
ALL_COLOR = "black"
OTHER_LINES_COLOR = "silver"

# Station count of the whole network as the profile report states it.
NETWORK_STATION_COUNT = 519

# Records the feed returns per station request (records 0 to 50).
FEED_RECORD_CAP = 50
