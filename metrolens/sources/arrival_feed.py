"""Parsing landed arrival-feed responses.

A response body is parsed once into a JSON tree, which tells malformed text
from a valid response without a list and gives the fields of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIST_KEY = "realtimeArrivalList"

RECORD_FIELDS = ["statnNm", "btrainNo", "trainLineNm", "updnLine", "subwayHeading", "btrainSttus",
                 "barvlDt", "arvlMsg3", "arvlCd", "recptnDt"]

RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RECORD_FIELDS])

RECORDS_TYPE = T.ArrayType(RECORD_SCHEMA)


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per distinct snapshot with its parsed ``records`` array and a
    ``reason`` that is null for accepted responses and otherwise one of
    'null_body', 'malformed' or 'no_list'.  Copies landed twice count once."""
    return parse_bodies(snapshots.repartition("snapshot_id").dropDuplicates(["snapshot_id"]))


def parse_bodies(distinct: DataFrame) -> DataFrame:
    """Parse every row's body once, as it comes (for streams, where copies are
    handled by the stream's own deduplication or are harmless).

    In brackets a body has to be exactly one JSON value, so text after it and
    empty text are malformed.  A list entry that is no object is a record
    without fields.  The generators keep the parse from being copied into the
    filters that follow.
    """
    tree = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    once = distinct.select("snapshot_id", "poll_ts", "station", "landed_ts", F.col("body").isNull().alias("_empty"),
                           F.explode(F.array(tree)).alias("_tree"))
    values = F.try_variant_get("_tree", "$", "array<variant>")
    entries = F.try_variant_get("_tree", f"$[0].{LIST_KEY}", "array<variant>")
    reason = (
        F.when(F.col("_empty"), F.lit("null_body"))
        .when(F.coalesce(F.size(values), F.lit(0)) != 1, F.lit("malformed"))
        .when(entries.isNull(), F.lit("no_list"))
    )
    records = F.transform(entries, lambda e: F.struct(*[
        F.try_variant_get(e, f"$.{name}", "string").alias(name) for name in RECORD_FIELDS]))
    return once.select("snapshot_id", "poll_ts", "station", "landed_ts",
                       F.explode(F.array(F.struct(records.alias("records"), reason.alias("reason")))).alias("_p"),
                       ).select("snapshot_id", "poll_ts", "station", "landed_ts", "_p.records", "_p.reason")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("snapshot_id", "poll_ts", "station", "reason")


def unnest(parsed: DataFrame) -> DataFrame:
    """One row per record of the accepted responses, with its 0-based position."""
    return accepted(parsed).select(
        "snapshot_id", "poll_ts", "station",
        F.posexplode("records").alias("pos", "_r"),
    ).select("snapshot_id", "poll_ts", "station", F.col("pos").cast("int").alias("pos"),
             *[F.col("_r").getField(n).alias(n) for n in RECORD_FIELDS])
