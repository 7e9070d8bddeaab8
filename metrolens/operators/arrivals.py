"""Arrival-feed operators: capping, collapsing repeated trains, decoding,
the direction catalogue, next trains per direction and the boards built from
them.  A response's records are bounded by the feed (one JSON body), so the
per-response windows below never gather more than one response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens import vocabulary as V
from metrolens.functions import arrivals as A
from metrolens.functions.text import join_list, split_list
from metrolens.operators.ordering import with_index
from metrolens.operators.prefix import prefix_max

LAST_LISTING = ["trainLineNm", "updnLine", "subwayHeading", "btrainSttus", "barvlDt", "arvlMsg3",
                "arvlCd", "recptnDt"]


def cap_records(records: DataFrame, cap: int = V.FEED_RECORD_CAP) -> DataFrame:
    """Keep the ``cap`` lowest positions per (response, station name)."""
    w = Window.partitionBy("snapshot_id", "statnNm").orderBy("pos")
    return records.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= cap).drop("_n")


def collapse_trains(records: DataFrame) -> DataFrame:
    """One row per (response, station name, train): the last listing's values
    and the first listing's position."""
    last = F.max_by(F.struct(*LAST_LISTING), F.col("pos"))
    extra = [c for c in ("poll_ts", "station") if c in records.columns]
    return records.groupBy("snapshot_id", "statnNm", "btrainNo").agg(
        *[F.first(c).alias(c) for c in extra],
        F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"), last.alias("_last"),
    ).select("snapshot_id", *extra, "statnNm", "btrainNo", "first_pos", "last_pos",
             *[F.col("_last").getField(c).alias(c) for c in LAST_LISTING])


def decode(records: DataFrame, as_of: Column, clamp: bool = False) -> DataFrame:
    """Add the display fields of each record, ages measured at ``as_of``."""
    received = A.received_ts(F.col("recptnDt"))
    age = A.age_full(as_of, received) if clamp else A.age_time_of_day(as_of, received)
    eta = A.corrected_eta(F.col("barvlDt"), age, clamp)
    return records.select(
        "*",
        A.train_line(F.col("trainLineNm")).alias("train_line"),
        A.service_class(F.col("trainLineNm"), F.col("btrainSttus")).alias("service_class"),
        A.status_word(F.col("arvlCd")).alias("status"),
        A.eta_raw(F.col("barvlDt")).alias("eta_raw"),
        age.cast("long").alias("age_s"),
        eta.alias("eta_s"),
    ).withColumn("eta_label", A.eta_label(F.col("eta_s"))).withColumn(
        "received_label", A.received_label(F.col("recptnDt")))


def direction_of(train_line_text: Column) -> Column:
    """A record's direction: the line text before ' (' when it has a bracket."""
    return F.when(train_line_text.contains("("), F.substring_index(train_line_text, " (", 1)).otherwise(
        train_line_text)


def station_directions(records: DataFrame) -> DataFrame:
    """Each station's distinct directions from network-wide responses, in
    first-seen order (poll time, response, position)."""
    seen = F.struct(F.col("poll_ts"), F.col("snapshot_id"), F.col("pos"))
    usable = records.where(F.col("station").isNull() & F.col("statnNm").isNotNull()
                           & F.col("trainLineNm").isNotNull())
    pairs = usable.groupBy(F.col("statnNm").alias("sub_sta_nm"),
                           direction_of(F.col("trainLineNm")).alias("direction")).agg(
        F.min(seen).alias("first_seen"))
    # A station has a handful of directions, so its list is small.
    per_station = pairs.groupBy("sub_sta_nm").agg(
        join_list(F.transform(F.array_sort(F.collect_list(F.struct("first_seen", "direction"))),
                              lambda s: s["direction"])).alias("direction_val"),
        F.min("first_seen").alias("first_seen"))
    indexed = with_index(per_station, [F.col("first_seen").asc()], "direction_idx", "int")
    return indexed.select("direction_idx", "sub_sta_nm", "direction_val")


def trains_by_direction(trains: DataFrame, directions: DataFrame, station_col: str = "station",
                        direction_col: str | None = None, k: int = 2) -> DataFrame:
    """The next ``k`` trains per response and direction.

    Without ``direction_col`` each response is matched against its station's
    catalogued directions (an equi-join on the station; the catalogue holds a
    few directions per station) and a train whose line text contains a
    direction serves it.  With ``direction_col`` the direction comes from the
    row itself.  Trains sort by raw estimate, then first position.
    """
    if direction_col is None:
        catalogue = directions.select(F.col("sub_sta_nm").alias("_st"),
                                      F.explode(split_list(F.col("direction_val"))).alias("direction"))
        matched = trains.join(catalogue, (F.col(station_col) == F.col("_st"))
                              & F.col("trainLineNm").contains(F.col("direction"))).drop("_st")
        group = ["snapshot_id", "direction"]
    else:
        matched = trains.where(F.col("trainLineNm").contains(F.col(direction_col)))
        group = ["_group"]
    w = Window.partitionBy(*group).orderBy(A.eta_raw(F.col("barvlDt")).asc_nulls_last(), F.col("first_pos"))
    return matched.withColumn("slot", F.row_number().over(w).cast("int")).where(F.col("slot") <= k)


def this_and_next(board: DataFrame) -> DataFrame:
    """Slots 1 and 2 of each response and direction side by side; '-' when
    there is no second train."""
    def at(slot: int, col: str) -> Column:
        return F.max_by(F.col(col), F.when(F.col("slot") == slot, F.lit(1)))

    has_next = F.max(F.when(F.col("slot") == 2, F.lit(True))).isNotNull()
    return board.groupBy("snapshot_id", "station", "direction").agg(
        at(1, "btrainNo").alias("this_train"), at(1, "eta_label").alias("this_eta"),
        F.when(has_next, at(2, "btrainNo")).otherwise(F.lit("-")).alias("next_train"),
        F.when(has_next, at(2, "eta_label")).otherwise(F.lit("-")).alias("next_eta"))


def json_object(entries: Column) -> Column:
    """JSON object text from an array of (k, v) structs, in array order.

    Written as text rather than through a map so that key order is kept and
    a repeated or missing key never fails the row; a missing key is "null".
    """
    def member(e: Column) -> Column:
        key_json = F.regexp_extract(F.to_json(F.struct(F.coalesce(e["k"], F.lit("null")).alias("k"))),
                                    r'^\{"k":(.*)\}$', 1)
        return F.concat(key_json, F.lit(":"), F.to_json(e["v"], {"ignoreNullFields": "false"}))

    return F.concat(F.lit("{"), F.array_join(F.transform(entries, member), ","), F.lit("}"))


def board_documents(board: DataFrame) -> DataFrame:
    """One JSON document per response and direction, keyed by train number."""
    value = F.struct(
        F.col("train_line").alias("trainLineNm"), F.col("updnLine"), F.col("subwayHeading"),
        F.col("service_class").alias("btrainSttus"), F.col("eta_label").alias("barvlDt"),
        F.col("eta_raw").alias("barvlDt2"), F.col("arvlMsg3"), F.col("status").alias("arvlCd"),
        F.col("received_label").alias("recptnDt"))
    # At most two slots per direction.
    entries = F.array_sort(F.collect_list(F.struct(F.col("slot").alias("o"), F.col("btrainNo").alias("k"),
                                                   value.alias("v"))))
    return board.groupBy("snapshot_id", "direction").agg(json_object(entries).alias("doc"))


def latest_per_station(accepted: DataFrame) -> DataFrame:
    """Each polled station's newest accepted response (poll time, then id)."""
    pick = F.max_by(F.struct("snapshot_id", "poll_ts", F.size("records").cast("int").alias("records")),
                    F.struct("poll_ts", "snapshot_id"))
    return accepted.where(F.col("station").isNotNull()).groupBy("station").agg(pick.alias("_s")).select(
        "station", "_s.snapshot_id", "_s.poll_ts", "_s.records")


def late_snapshots(accepted: DataFrame, id_bucket: int = 1 << 20) -> DataFrame:
    """Responses that landed after an already-landed response of the same
    station with a strictly newer poll time."""
    snaps = accepted.where(F.col("station").isNotNull()).select("snapshot_id", "station", "poll_ts",
                                                                 "landed_ts")
    flagged = prefix_max(snaps, ["station"], [F.col("snapshot_id")],
                         F.floor(F.col("snapshot_id") / F.lit(id_bucket)), F.col("poll_ts"),
                         "newer_poll_ts", inclusive=False)
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("poll_ts"), F.col("landed_ts"))
    lag = ((lag_micros - F.pmod(lag_micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    return flagged.where(F.col("newer_poll_ts") > F.col("poll_ts")).select(
        "snapshot_id", "station", "poll_ts", "newer_poll_ts", lag.alias("lag_s"))


def newest_before(requests: DataFrame, accepted: DataFrame, station_col: str, ts_col: str,
                  bucket: str = "HOUR") -> DataFrame:
    """For each request row, the id of the newest accepted response of its
    station polled at or before its time (ties to the greater id).

    Requests and responses are merged into one timeline per station and a
    bucketed running maximum finds the answer, so no request is compared with
    every response of its station.
    """
    snaps = accepted.where(F.col("station").isNotNull()).select(
        F.col("station").alias("_key"), F.col("poll_ts").alias("_ts"), F.lit(0).alias("_kind"),
        F.struct(F.col("poll_ts"), F.col("snapshot_id")).alias("_snap"),
        F.lit(None).cast("long").alias("_req"))
    asks = requests.select(
        F.col(station_col).alias("_key"), F.col(ts_col).alias("_ts"), F.lit(1).alias("_kind"),
        F.lit(None).cast(snaps.schema["_snap"].dataType).alias("_snap"),
        F.col("request_id").alias("_req"))
    timeline = snaps.unionByName(asks)
    found = prefix_max(timeline, ["_key"], [F.col("_ts"), F.col("_kind"), F.col("_snap")],
                       F.date_trunc(bucket, F.col("_ts")), F.col("_snap"), "_newest")
    return found.where(F.col("_kind") == 1).select(
        F.col("_req").alias("request_id"), F.col("_key").alias(station_col), F.col("_ts").alias(ts_col),
        F.col("_newest").getField("snapshot_id").alias("snapshot_id"),
        F.col("_newest").getField("poll_ts").alias("poll_ts"))


def request_latency(requests: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per station as typed: board requests, those without any response yet, and
    how old the newest response was when the others were made."""
    stale = F.timestamp_diff("MICROSECOND", F.col("poll_ts"), F.col("requested_at")) / F.lit(1e6)
    return newest_before(requests, accepted, "term", "requested_at").groupBy(F.col("term").alias("station")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("snapshot_id").isNull()).alias("unanswered"),
        F.avg(stale).alias("avg_stale_s"), F.max(stale).alias("max_stale_s"))


def eta_accuracy(records: DataFrame, hours: int = 12) -> DataFrame:
    """Per station: the feed's arrival estimates against when the trains arrived.

    Equal listings in several responses are one report.  A report of an
    arrival settles the predictions made for that train at that station in the
    ``hours`` before it; errors are positive for late trains.
    """
    reports = records.select("statnNm", "btrainNo", "arvlCd", "barvlDt", "recptnDt").distinct()
    arrived = F.coalesce(F.col("arvlCd") == V.ARRIVED_CODE, F.lit(False))
    wait = F.when(F.col("barvlDt").rlike(r"^[0-9]+\z"), F.col("barvlDt").try_cast("double"))
    events = reports.select(
        "statnNm", "btrainNo", arrived.alias("_arrived"), wait.alias("_wait"),
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                         A.report_ts(F.col("recptnDt"))).alias("_at"),
    ).where(F.col("statnNm").isNotNull() & F.col("btrainNo").isNotNull() & F.col("_at").isNotNull()
            & (F.col("_arrived") | (F.col("_wait") > 0)))
    # Backwards in time, the next arrival is the running maximum of negated arrival times.
    hour = F.lit(3_600_000_000)
    found = prefix_max(events, ["statnNm", "btrainNo"], [-F.col("_at"), F.col("_arrived").desc()],
                       -F.floor(F.col("_at") / hour), F.when(F.col("_arrived"), -F.col("_at")), "_next")
    after = -F.col("_next") - F.col("_at")
    error = F.when(after <= hour * hours, after / F.lit(1e6) - F.col("_wait"))
    return found.where(~F.col("_arrived")).groupBy("statnNm").agg(
        F.count(F.lit(1)).alias("predictions"), F.count(error).alias("checked"),
        F.avg(error).alias("mean_error_s"), F.avg(F.abs(error)).alias("mean_abs_error_s"))


def train_calls(records: DataFrame, codes: Sequence[str] = V.CALLING_CODES, *extra: Column) -> DataFrame:
    """Distinct (btrainNo, statnNm, at) at which trains stood at a station, by the feed's status codes.

    Records without a train, a station or a readable time are left out;
    ``extra`` columns, none of them null, come along and count as well.
    """
    calls = records.where(F.col("arvlCd").isin(list(codes))).select(
        "btrainNo", "statnNm", A.report_ts(F.col("recptnDt")).alias("at"), *extra)
    return calls.dropna().distinct()


def headway_percentiles(records: DataFrame, day_starts: int = 4) -> DataFrame:
    """Waits between trains per station, direction and hour: how many, their median and ninth decile.

    A service day begins at the hour ``day_starts``, so the nightly pause is no
    wait, and a window holds one day of one station's direction.  A percentile
    is an actual wait; it comes from counts of equal waits, which combine
    before the shuffle.
    """
    direction = direction_of(F.col("trainLineNm")).alias("direction")
    arrivals = train_calls(records, [V.ARRIVED_CODE], direction).withColumn(
        "_day", F.to_date(F.col("at") - F.expr(f"interval {day_starts} hours")))
    before = Window.partitionBy("statnNm", "direction", "_day").orderBy("at", "btrainNo")
    last = F.lag(F.struct("at", "btrainNo")).over(before)
    waits = arrivals.withColumn("_last", last).where(F.col("_last.btrainNo") != F.col("btrainNo"))
    wait = F.timestamp_diff("MICROSECOND", F.col("_last.at"), F.col("at")) / F.lit(1e6)
    return (waits.select("statnNm", "direction", F.hour("at").alias("hour"), wait.alias("_wait"))
            .groupBy("statnNm", "direction", "hour").agg(
                F.count(F.lit(1)).alias("headways"),
                F.expr("percentile_disc(0.5) within group (order by _wait)").alias("p50_s"),
                F.expr("percentile_disc(0.9) within group (order by _wait)").alias("p90_s")))
