"""Report views over the summary tables: formatted totals, leaderboards with
colours and shares, station profiles and their JSON documents, and answers to
logged front-end requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens import vocabulary as V
from metrolens.functions.numbers import grouped, with_suffix
from metrolens.functions.text import split_list

JSON_NULLS = {"ignoreNullFields": "false"}

#: Tasks over which the names of one search term are dealt.
DEALS = 16


def overview(totals: DataFrame) -> DataFrame:
    """Grand totals with thousands separators."""
    return totals.select("ride_all", "alight_all",
                         grouped(F.col("ride_all")).alias("ride_text"),
                         grouped(F.col("alight_all")).alias("alight_text"))


def yearly(years: DataFrame) -> DataFrame:
    """Yearly totals in calendar order (at most one row per year, so a small window)."""
    w = Window.orderBy(F.col("year").cast("int").asc_nulls_last(), F.col("year"))
    return years.select("year", F.row_number().over(w).cast("int").alias("seq"), "ride_year", "alight_year",
                        grouped(F.col("ride_year")).alias("ride_text"),
                        grouped(F.col("alight_year")).alias("alight_text"))


def yearly_document(report: DataFrame) -> DataFrame:
    """One JSON object keyed by year (ascending) with the formatted totals."""
    entries = F.array_sort(F.collect_list(F.struct(
        F.col("year").cast("int").alias("k"), F.col("year"),
        F.struct(F.col("ride_text").alias("ride"), F.col("alight_text").alias("alight")).alias("v"))))
    doc = F.to_json(F.map_from_arrays(F.transform(entries, lambda e: e["year"]),
                                      F.transform(entries, lambda e: e["v"])), JSON_NULLS)
    return report.agg(doc.alias("doc"))


def share_tenths(value: Column, total: Column) -> Column:
    """100 * value / total in tenths, rounded half up (away from zero), exactly."""
    v = value.cast("decimal(38,0)")
    t = total.cast("decimal(38,0)")
    over, under = F.lit(2000) * F.abs(v) + F.abs(t), F.lit(2) * F.abs(t)
    # Without its remainder the quotient is whole, so the division can't round.
    return F.when(t != 0, F.signum(v) * F.signum(t) * ((over - over % under) / under))


def one_decimal_text(tenths: Column) -> Column:
    """Tenths as text with exactly one decimal: 123 -> '12.3', -5 -> '-0.5'."""
    a = F.abs(tenths).cast("long")
    return F.concat(F.when(tenths < 0, F.lit("-")).otherwise(F.lit("")),
                    (a / 10).cast("long").cast("string"), F.lit("."), F.pmod(a, F.lit(10)).cast("string"))


def _share_columns(df: DataFrame, total: Column) -> DataFrame:
    tenths = F.when(F.col("label") != F.lit(V.ALL_LABEL), share_tenths(F.col("value"), total)).cast("long")
    return df.withColumn("share", (tenths / F.lit(10.0)).cast("double")).withColumn(
        "share_label",
        F.when(tenths.isNotNull(), F.concat(F.col("label"), F.lit("("), one_decimal_text(tenths), F.lit("%)"))))


def line_leaderboard(measure: str, ranking: DataFrame, colors: DataFrame, totals: DataFrame,
                     top: int = 10) -> DataFrame:
    """Top lines of one measure with colour, a total row, an other-lines row and shares.

    Lines without a colour drop out after ranking and so count towards the
    other-lines remainder.  ``totals`` is the one-row grand total; its value
    and the sum of the shown lines enter as scalar subqueries.
    """
    value = f"{measure}_line"
    total_col = f"{measure}_all"
    shown = (ranking.where(F.col("rank") <= top)
             .join(colors, "line_num")
             .select(F.col("line_num").alias("label"), "rank",
                     F.concat(F.col("rank").cast("string"), F.lit(V.RANK_SUFFIX)).alias("rank_label"),
                     F.col(value).alias("value"), "color"))
    total = totals.select(F.col(total_col)).scalar()
    shown_sum = shown.agg(F.coalesce(F.sum(F.coalesce(F.col("value"), F.lit(0))), F.lit(0))).scalar()
    total_row = totals.select(F.lit(V.ALL_LABEL).alias("label"), F.lit(None).cast("int").alias("rank"),
                              F.lit("-").alias("rank_label"), F.col(total_col).alias("value"),
                              F.lit(V.ALL_COLOR).alias("color"))
    other_row = totals.select(F.lit(V.OTHER_LINES_LABEL).alias("label"), F.lit(None).cast("int").alias("rank"),
                              F.lit(None).cast("string").alias("rank_label"),
                              (F.col(total_col) - shown_sum).cast("long").alias("value"),
                              F.lit(V.OTHER_LINES_COLOR).alias("color"))
    rows = total_row.unionByName(shown).unionByName(other_row)
    out = _share_columns(rows, total)
    return out.select(F.lit(measure).alias("measure"), "label", "rank", "rank_label", "value", "color",
                      "share", "share_label")


def station_leaderboard(measure: str, ranking: DataFrame, lines: DataFrame, top: int = 10) -> DataFrame:
    """Top stations of one measure (ties kept) with their lines."""
    value = f"{measure}_name"
    shown = ranking.where(F.col("rank") <= top)
    return shown.join(lines.select("sub_sta_nm", F.col("line_num").alias("lines")), "sub_sta_nm", "left").select(
        F.lit(measure).alias("measure"), "sub_sta_nm", "rank", F.col(value).alias("value"),
        grouped(F.col(value)).alias("value_text"), "lines")


def top_station_line_colors(board: DataFrame, colors: DataFrame) -> DataFrame:
    lines = board.select(F.explode(split_list(F.col("lines"))).alias("line_num")).distinct()
    return lines.join(colors, "line_num").select("line_num", "color")


def leaderboard_palette(board: DataFrame, colors: DataFrame, spark) -> DataFrame:
    shown = (board.where(~F.col("label").isin(V.ALL_LABEL, V.OTHER_LINES_LABEL))
             .select(F.col("label").alias("line_num")).distinct())
    fixed = spark.createDataFrame([(V.ALL_LABEL, V.ALL_COLOR), (V.OTHER_LINES_LABEL, V.OTHER_LINES_COLOR)],
                                  "line_num string, color string")
    return shown.join(colors, "line_num").select("line_num", "color").unionByName(fixed)


def station_profiles(station_ride: DataFrame, station_alight: DataFrame, pair_ride: DataFrame,
                     pair_alight: DataFrame, counts: DataFrame) -> DataFrame:
    """Per station: the network-wide row (scope '전체') and one row per line.

    ``counts`` holds stations per line plus the network row (line_num null);
    every profile row finds its peer count through a null-safe equi-join.
    """
    overall = station_ride.join(station_alight, "sub_sta_nm").select(
        "sub_sta_nm", F.lit(None).cast("string").alias("_line"), F.lit(V.ALL_LABEL).alias("scope"),
        station_ride["rank"].alias("ride_rank"),
        F.col("ride_name").alias("ride_value"),
        station_alight["rank"].alias("alight_rank"), F.col("alight_name").alias("alight_value"))
    per_line = pair_ride.join(pair_alight, ["line_num", "sub_sta_nm"]).select(
        "sub_sta_nm", F.col("line_num").alias("_line"), F.col("line_num").alias("scope"),
        pair_ride["rank"].alias("ride_rank"), F.col("ride_line_name").alias("ride_value"),
        pair_alight["rank"].alias("alight_rank"), F.col("alight_line_name").alias("alight_value"))
    rows = overall.unionByName(per_line)
    c = counts.select(F.col("line_num").alias("_cl"), F.col("stations").alias("peer_count"))
    joined = rows.join(c, rows["_line"].eqNullSafe(c["_cl"]), "left")
    return joined.select(
        "sub_sta_nm", "scope", F.col("peer_count").cast("long").alias("peer_count"),
        "ride_rank", "ride_value", with_suffix(F.col("ride_value"), V.COUNT_SUFFIX).alias("ride_label"),
        "alight_rank", "alight_value", with_suffix(F.col("alight_value"), V.COUNT_SUFFIX).alias("alight_label"))


def station_profiles_supplied(profiles: DataFrame, sizes: DataFrame,
                              network_count: int = V.NETWORK_STATION_COUNT) -> DataFrame:
    """Profiles with supplied peer counts: a fixed network count and the
    supplied per-line sizes; lines missing from the sizes give no row."""
    overall = profiles.where(F.col("scope") == V.ALL_LABEL).withColumn(
        "peer_count", F.lit(network_count).cast("long"))
    lines = profiles.where(F.col("scope") != V.ALL_LABEL).drop("peer_count").join(
        sizes.select(F.col("line_num").alias("scope"), F.col("line_cnt").cast("long").alias("peer_count")),
        "scope")
    cols = ["sub_sta_nm", "scope", "peer_count", "ride_rank", "ride_value", "ride_label", "alight_rank",
            "alight_value", "alight_label"]
    return overall.select(*cols).unionByName(lines.select(*cols))


def profile_documents(profiles: DataFrame, station_lines: DataFrame) -> DataFrame:
    """One JSON document per station: its lines and a member per profile scope,
    the network scope first, then its lines in list order."""
    lines = station_lines.select("sub_sta_nm", split_list(F.col("line_num")).alias("_lines"))
    rows = profiles.join(lines, "sub_sta_nm")
    order = F.when(F.col("scope") == V.ALL_LABEL, F.lit(0)).otherwise(
        F.array_position(F.col("_lines"), F.col("scope")))
    member = F.struct(
        F.col("peer_count").cast("string").alias("cnt"),
        F.col("ride_rank").cast("string").alias("ride_rank"),
        F.col("ride_label").alias("ride_value"),
        F.col("alight_rank").cast("string").alias("alight_rank"),
        F.col("alight_label").alias("alight_value"))
    # One entry per scope of a station: bounded by the lines serving it.
    grouped_rows = rows.groupBy("sub_sta_nm").agg(
        F.first("_lines").alias("_lines"),
        F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("scope").alias("k"), member.alias("v"))))
        .alias("_entries"))
    doc = F.to_json(F.struct(
        F.col("sub_sta_nm"), F.col("_lines").alias("line_num"),
        F.map_from_arrays(F.transform("_entries", lambda e: e["k"]),
                          F.transform("_entries", lambda e: e["v"])).alias("value")), JSON_NULLS)
    return grouped_rows.select("sub_sta_nm", doc.alias("doc"))


def requests_for(requests: DataFrame, route: str) -> DataFrame:
    return requests.where(F.col("route") == route)


def profile_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    asked = requests_for(requests, "profile").select("request_id", F.col("term").alias("sub_sta_nm"))
    return asked.join(profiles, "sub_sta_nm").select(
        "request_id", "sub_sta_nm", "scope", "peer_count", "ride_rank", "ride_value", "alight_rank",
        "alight_value")


def simple_lower(text: Column) -> Column:
    """Lower case character by character, so that a letter maps alike wherever it stands in a word."""
    return F.array_join(F.transform(F.split(text, ""), lambda c: F.substring(F.lower(c), 1, 1)), "")


def substrings(text: Column, sizes: list[int]) -> Column:
    """The substrings of ``text`` with the given lengths as an array (with repeats)."""
    n = F.length(text)
    return F.flatten(F.transform(
        F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda size: size <= n),
        lambda size: F.transform(F.sequence(F.lit(1), n - size + 1), lambda i: F.substring(text, i, size))))


def name_index(asked: DataFrame, names: DataFrame) -> DataFrame:
    """Lower-cased names' substrings (``_needle``) of the lengths that occur among the asked ones."""
    sizes = [row[0] for row in asked.select(F.length("_needle")).distinct().collect()]
    return spread(names.where(F.length("sub_sta_nm") >= 1), "sub_sta_nm").select(
        "sub_sta_nm", F.explode(F.array_distinct(substrings(simple_lower(F.col("sub_sta_nm")), sizes))).alias("_needle"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deals rows over as many tasks as shuffles have, however small they are now: what follows makes many of each."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def dealt_join(asked: DataFrame, index: DataFrame, key: str, name: str) -> DataFrame:
    """Joins on ``key`` where some keys are in a good part of all names: each key's names are dealt over many tasks."""
    copies = asked.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    dealt = index.withColumn("_deal", F.pmod(F.xxhash64(name), F.lit(DEALS)).cast("int"))
    return spread(copies, key, "_deal").join(spread(dealt, key, "_deal"), [key, "_deal"]).drop("_deal")


def station_search(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Stations whose lower-cased name contains the lower-cased search term.

    Names are indexed by their substrings, so the search is an equi-join
    instead of a comparison of every request with every station.
    """
    asked = requests_for(requests, "search").where(F.length("term") >= 1).select(
        "request_id", "term", simple_lower(F.col("term")).alias("_needle"))
    return dealt_join(asked, name_index(asked, names), "_needle", "sub_sta_nm").select("request_id", "term", "sub_sta_nm")


def direction_requests(requests: DataFrame, directions: DataFrame) -> DataFrame:
    asked = requests_for(requests, "directions").select("request_id", F.col("term").alias("sub_sta_nm"))
    return asked.join(directions, "sub_sta_nm").select(
        "request_id", F.posexplode(split_list(F.col("direction_val"))).alias("pos", "direction")
    ).select("request_id", F.col("pos").cast("int").alias("pos"), "direction")


def station_names(station_lines: DataFrame, directions: DataFrame) -> DataFrame:
    a = station_lines.select("sub_sta_nm", F.lit(True).alias("in_lines"), F.lit(False).alias("in_directions"))
    b = directions.select("sub_sta_nm", F.lit(False).alias("in_lines"), F.lit(True).alias("in_directions"))
    return a.unionByName(b).groupBy("sub_sta_nm").agg(
        F.max("in_lines").alias("in_lines"), F.max("in_directions").alias("in_directions"))


def network_catalog(names: DataFrame, colors: DataFrame, directions: DataFrame,
                    station: str | None = None) -> DataFrame:
    """The search pages' catalogue in one long table: every station name, every
    line colour and the direction choices (of one station when given)."""
    d = directions if station is None else directions.where(F.col("sub_sta_nm") == F.lit(station))
    stations = names.select(F.lit("station").alias("section"),
                            F.col("sub_sta_nm").alias("name"), F.lit(None).cast("string").alias("value"),
                            F.lit(None).cast("int").alias("pos"))
    line_colors = colors.select(F.lit("line_color").alias("section"), F.col("line_num").alias("name"),
                                F.col("color").alias("value"), F.lit(None).cast("int").alias("pos"))
    choices = d.select(F.lit("direction").alias("section"), F.col("sub_sta_nm").alias("name"),
                       F.posexplode(split_list(F.col("direction_val"))).alias("pos", "value")).select(
        "section", "name", "value", F.col("pos").cast("int").alias("pos"))
    return stations.unionByName(line_colors).unionByName(choices)
