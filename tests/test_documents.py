"""JSON documents and the catalogue agree with the tables they fold."""

import json
import os

from pyspark.sql import functions as F

from metrolens.plans import arrivals, reports


def test_yearly_document_follows_report(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    doc = json.loads(reports.yearly_json_document(spark, data_dir).first()["doc"])
    report = sorted(reports.yearly_report(spark, data_dir).collect(), key=lambda r: r["seq"])
    assert list(doc) == [r["year"] for r in report]
    assert all(doc[r["year"]] == {"ride": r["ride_text"], "alight": r["alight_text"]} for r in report)


def test_profile_document_members(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = {r["sub_sta_nm"]: json.loads(r["doc"]) for r in reports.station_profile_documents(spark, data_dir).collect()}
    profiles = reports.station_profiles(spark, data_dir).collect()
    for name, doc in docs.items():
        scopes = list(doc["value"])
        assert scopes[0] == "전체" and scopes[1:] == doc["line_num"]
    for r in profiles:
        member = docs[r["sub_sta_nm"]]["value"][r["scope"]]
        assert member == {"cnt": str(r["peer_count"]), "ride_rank": str(r["ride_rank"]), "ride_value": r["ride_label"],
                          "alight_rank": str(r["alight_rank"]), "alight_value": r["alight_label"]}


def test_network_catalog_sections(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    catalog = reports.network_catalog(spark, data_dir)
    names = {r[0] for r in reports.station_names(spark, data_dir).select("sub_sta_nm").collect()}
    assert {r["name"] for r in catalog.where(F.col("section") == "station").collect()} == names
    directions = arrivals.directions_catalogue(spark, data_dir).collect()
    one = directions[0]
    chosen = reports.network_catalog(spark, data_dir, station=one["sub_sta_nm"]).where(
        F.col("section") == "direction").orderBy("pos").collect()
    assert [r["value"] for r in chosen] == one["direction_val"].split(",")
