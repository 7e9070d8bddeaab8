"""Hand-worked ridership case: cleaning rules, totals, ranks, lists, profiles."""

import pytest
from pyspark.sql import functions as F

from metrolens.operators import cleaning, reports, ridership
from tests import golden


@pytest.fixture(scope="module")
def raw(spark):
    return golden.ridership_raw(spark, copies=True)


@pytest.fixture(scope="module")
def roll(raw):
    return ridership.rollup(cleaning.clean_ridership(raw)).cache()


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_casts_and_copies(raw):
    typed = {r["line_no"]: r for r in cleaning.typed_ridership(raw).collect()}
    assert len(typed) == 10
    assert typed[6]["alight_pasgr_num"] == 50
    assert typed[7]["alight_pasgr_num"] is None


def test_names_and_years(raw):
    clean = {r["line_no"]: r for r in cleaning.clean_ridership(raw).collect()}
    assert len(clean) == 9 and 10 not in clean
    assert clean[2]["sub_sta_nm"] == "나루(구청)"
    assert clean[7]["sub_sta_nm"] == "나루(대학)"
    assert clean[3]["sub_sta_nm"] == "청량리" and clean[6]["sub_sta_nm"] == "청량리"
    assert clean[8]["sub_sta_nm"] == "다솜 (공원)" and clean[9]["sub_sta_nm"] == "다솜"
    assert clean[2]["line_num"] == "1호선" and clean[3]["line_num"] == "경의중앙선"


def test_cleaning_is_idempotent(spark, raw):
    once = cleaning.clean_ridership(raw)
    again = cleaning.clean_ridership(once.drop("year"))
    assert sorted(once.collect()) == sorted(again.collect())


def test_totals(roll):
    row = ridership.grand_totals(roll).first()
    assert (row["ara_idx"], row["ride_all"], row["alight_all"]) == (0, 4000000990, 3700000940)
    years = as_dict(ridership.yearly_totals(roll), "year", "ride_year", "alight_year")
    assert years == {"2015": (2000000500, 1900000350), "2016": (2000000300, 1800000450), "2020": (190, 140)}


def test_line_ranks(roll):
    ride = as_dict(ridership.line_ranking(roll, "ride"), "line_num", "ride_line", "rank")
    assert ride == {"2호선": (4000000000, 1), "1호선": (500, 2), "경의중앙선": (200, 3), "3호선": (100, 4),
                    "4호선": (100, 4), "수인분당선": (90, 6)}
    alight = as_dict(ridership.line_ranking(roll, "alight"), "line_num", "alight_line", "rank")
    assert alight == {"2호선": (3700000000, 1), "3호선": (400, 2), "경의중앙선": (250, 3), "1호선": (150, 4),
                      "수인분당선": (140, 5), "4호선": (None, 6)}
    idx = sorted((r["lra_alight_idx"], r["line_num"]) for r in ridership.line_ranking(roll, "alight").collect())
    assert [i for i, _ in idx] == list(range(6)) and idx[-1][1] == "4호선"


def test_station_ranks_and_lines(roll):
    ride = as_dict(ridership.station_ranking(roll, "ride"), "sub_sta_nm", "ride_name", "rank")
    assert ride == {"가람": (4000000000, 1), "나루(구청)": (400, 2), "청량리": (400, 2), "나루(대학)": (100, 4),
                    "다솜 (공원)": (50, 5), "다솜": (40, 6)}
    lines = as_dict(ridership.station_lines(roll), "sub_sta_nm", "line_num")
    assert lines["나루(구청)"] == ("1호선,3호선",)
    assert lines["청량리"] == ("경의중앙선,1호선",)


def test_top_two_keeps_ties(roll):
    board = reports.station_leaderboard("ride", ridership.station_ranking(roll, "ride"),
                                        ridership.station_lines(roll), top=2)
    assert board.count() == 3


def test_remainder_and_missing_color(spark, roll):
    totals = ridership.grand_totals(roll)
    ranking = ridership.line_ranking(roll, "ride")
    colors = spark.createDataFrame([("2호선", "#00A84D"), ("1호선", "#0052A4")], "line_num string, color string")
    board = {r["label"]: r for r in reports.line_leaderboard("ride", ranking, colors, totals, top=2).collect()}
    assert board["기타 호선합"]["value"] == 490
    assert board["전체"]["share"] is None and board["전체"]["rank_label"] == "-"
    only_two = colors.where(F.col("line_num") == "2호선")
    board = {r["label"]: r for r in reports.line_leaderboard("ride", ranking, only_two, totals, top=2).collect()}
    assert board["기타 호선합"]["value"] == 990


def test_profile(roll):
    profiles = reports.station_profiles(
        ridership.station_ranking(roll, "ride"), ridership.station_ranking(roll, "alight"),
        ridership.line_station_ranking(roll, "ride"), ridership.line_station_ranking(roll, "alight"),
        ridership.station_counts(roll))
    got = {r["scope"]: (r["peer_count"], r["ride_value"], r["ride_rank"], r["alight_value"], r["alight_rank"])
           for r in profiles.where(F.col("sub_sta_nm") == "청량리").collect()}
    assert got == {"전체": (6, 400, 2, 300, 3), "1호선": (2, 200, 2, 50, 2), "경의중앙선": (1, 200, 1, 250, 1)}


def test_supplied_profile(spark, roll):
    profiles = reports.station_profiles(
        ridership.station_ranking(roll, "ride"), ridership.station_ranking(roll, "alight"),
        ridership.line_station_ranking(roll, "ride"), ridership.line_station_ranking(roll, "alight"),
        ridership.station_counts(roll))
    sizes = spark.createDataFrame([("1호선", 98), ("9호선", 3)], "line_num string, line_cnt int")
    got = reports.station_profiles_supplied(profiles, sizes).where(F.col("sub_sta_nm") == "청량리")
    assert got.columns == profiles.columns
    assert sorted(map(tuple, got.collect())) == [
        ("청량리", "1호선", 98, 2, 200, "200건", 2, 50, "50건"), ("청량리", "전체", 519, 2, 400, "400건", 3, 300, "300건")]


def test_share_rounding(spark):
    df = spark.createDataFrame([(1, 8), (1, 16), (5, 40), (0, 7), (1, 0)], "v long, t long")
    got = [r[0] for r in df.select(reports.share_tenths(F.col("v"), F.col("t"))).collect()]
    # 12.5 -> 12.5, 6.25 -> 6.3, 12.5, 0.0, no total
    assert got == [125, 63, 125, 0, None]
