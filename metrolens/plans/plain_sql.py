"""The jobs restated in plain SQL over the landed tables (registered as
views under their table names).  The tests run it on DuckDB and
compare the Spark jobs with it; it is a second statement of what each job
returns, not the way the jobs compute it."""

from __future__ import annotations

from metrolens import vocabulary as V


def _recode_case(col: str) -> str:
    arms = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in V.LINE_RECODE.items())
    return f"CASE {col} {arms} ELSE {col} END"


def _count_text(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract(trim({col}), '^[+-]?[0-9]+') AS INTEGER) END")


_YEARS = ", ".join(f"'{y}'" for y in V.FACT_YEARS)

# Distinct source rows with integer counts.
TYPED_CTE = f"""
typed AS (
  SELECT extract_file, line_no, use_dt, substr(use_dt, 1, 4) AS year, line_num, sub_sta_nm,
         {_count_text('ride_pasgr_num')} AS ride_pasgr_num,
         {_count_text('alight_pasgr_num')} AS alight_pasgr_num,
         work_dt
  FROM (SELECT DISTINCT ON (extract_file, line_no) * FROM ridership_raw)
)"""

# Bare station names -> first-seen bracketed variant, and every raw name -> clean name.
NAME_CTES = f"""
firsts AS (
  SELECT sub_sta_nm, extract_file, line_no FROM (
    SELECT sub_sta_nm, extract_file, line_no,
           row_number() OVER (PARTITION BY sub_sta_nm ORDER BY extract_file, line_no) AS rn
    FROM ridership_raw) WHERE rn = 1
),
variants AS (
  SELECT split_part(sub_sta_nm, '(', 1) AS base, sub_sta_nm, extract_file, line_no
  FROM firsts WHERE contains(sub_sta_nm, '(')
),
resolved AS (
  SELECT base, sub_sta_nm AS resolved FROM (
    SELECT *, row_number() OVER (PARTITION BY base ORDER BY extract_file, line_no) AS rn FROM variants)
  WHERE rn = 1
),
alias AS (
  SELECT f.sub_sta_nm, r.resolved FROM firsts f JOIN resolved r ON f.sub_sta_nm = r.base
  WHERE NOT contains(f.sub_sta_nm, '(')
),
name_map AS (
  SELECT n.sub_sta_nm,
         CASE WHEN contains(coalesce(a.resolved, n.sub_sta_nm), '{V.INTERCHANGE_OVERRIDE}')
              THEN '{V.INTERCHANGE_OVERRIDE}' ELSE coalesce(a.resolved, n.sub_sta_nm) END AS clean
  FROM (SELECT DISTINCT sub_sta_nm FROM ridership_raw) n LEFT JOIN alias a USING (sub_sta_nm)
)"""

# The clean fact.
CLEAN_CTES = f"""WITH {TYPED_CTE}, {NAME_CTES},
clean AS (
  SELECT t.extract_file, t.line_no, t.use_dt, t.year, {_recode_case('t.line_num')} AS line_num,
         m.clean AS sub_sta_nm, t.ride_pasgr_num, t.alight_pasgr_num, t.work_dt
  FROM typed t JOIN name_map m USING (sub_sta_nm)
  WHERE t.year IN ({_YEARS})
)"""

RIDERSHIP_TYPED = f"WITH {TYPED_CTE} SELECT * FROM typed"

STATION_ALIAS_MAP = f"WITH {NAME_CTES} SELECT sub_sta_nm, resolved FROM alias"

STATION_NAME_MAP = f"WITH {NAME_CTES} SELECT sub_sta_nm, clean FROM name_map"

LINE_RECODE_MAP = f"""
SELECT line_num, {_recode_case('line_num')} AS canonical, {_recode_case('line_num')} <> line_num AS recoded
FROM (SELECT DISTINCT line_num FROM ridership_raw)"""

RIDERSHIP_QUALITY_REPORT = f"""
WITH per_row AS (
  SELECT extract_file, line_no, count(*) AS copies, any_value(ride_pasgr_num) AS ride,
         any_value(alight_pasgr_num) AS alight, any_value(use_dt) AS use_dt, any_value(work_dt) AS work_dt
  FROM ridership_raw GROUP BY extract_file, line_no)
SELECT extract_file, count(*)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS extra_copies,
       count(*) FILTER (WHERE ({_count_text('ride')}) IS NULL)::BIGINT AS bad_ride,
       count(*) FILTER (WHERE ({_count_text('alight')}) IS NULL)::BIGINT AS bad_alight,
       count(*) FILTER (WHERE coalesce(substr(use_dt, 1, 4) NOT IN ({_YEARS}), true))::BIGINT AS outside_years,
       count(*) FILTER (WHERE work_dt IS NULL)::BIGINT AS missing_work_dt
FROM per_row GROUP BY extract_file"""

CLEAN_RIDERSHIP = f"{CLEAN_CTES} SELECT * FROM clean"

FACT_TABLE = f"""{CLEAN_CTES}
SELECT (row_number() OVER (ORDER BY extract_file, line_no) - 1)::BIGINT AS idx,
       use_dt, line_num, sub_sta_nm, ride_pasgr_num, alight_pasgr_num, work_dt FROM clean"""

GRAND_TOTALS = f"""{CLEAN_CTES}
SELECT 0::INTEGER AS ara_idx, sum(ride_pasgr_num)::BIGINT AS ride_all, sum(alight_pasgr_num)::BIGINT AS alight_all
FROM clean"""

YEARLY_TOTALS = f"""{CLEAN_CTES}
SELECT (row_number() OVER (ORDER BY ride_year DESC NULLS LAST, alight_year DESC NULLS LAST, year) - 1)::INTEGER AS yra_idx,
       year, ride_year, alight_year
FROM (SELECT year, sum(ride_pasgr_num)::BIGINT AS ride_year, sum(alight_pasgr_num)::BIGINT AS alight_year
      FROM clean GROUP BY year)"""


def _line_ranking(measure: str) -> str:
    col = f"{measure}_pasgr_num"
    return f"""{CLEAN_CTES}
SELECT (row_number() OVER (ORDER BY rank, line_num) - 1)::INTEGER AS lra_{measure}_idx, line_num, {measure}_line, rank
FROM (SELECT line_num, {measure}_line, rank() OVER (ORDER BY {measure}_line DESC NULLS LAST)::INTEGER AS rank
      FROM (SELECT line_num, sum({col})::BIGINT AS {measure}_line FROM clean GROUP BY line_num))"""


def _station_ranking(measure: str) -> str:
    col = f"{measure}_pasgr_num"
    return f"""{CLEAN_CTES}
SELECT (row_number() OVER (ORDER BY rank, sub_sta_nm) - 1)::INTEGER AS nra_{measure}_idx, sub_sta_nm, {measure}_name, rank
FROM (SELECT sub_sta_nm, {measure}_name, rank() OVER (ORDER BY {measure}_name DESC NULLS LAST)::INTEGER AS rank
      FROM (SELECT sub_sta_nm, sum({col})::BIGINT AS {measure}_name FROM clean GROUP BY sub_sta_nm))"""


def _line_station_ranking(measure: str) -> str:
    col = f"{measure}_pasgr_num"
    total = f"{measure}_line_name"
    return f"""{CLEAN_CTES}
SELECT (row_number() OVER (ORDER BY line_num, rank, sub_sta_nm) - 1)::INTEGER AS nrl_{measure}_idx,
       line_num, sub_sta_nm, {total}, rank
FROM (SELECT line_num, sub_sta_nm, {total},
             rank() OVER (PARTITION BY line_num ORDER BY {total} DESC NULLS LAST)::INTEGER AS rank
      FROM (SELECT line_num, sub_sta_nm, sum({col})::BIGINT AS {total} FROM clean GROUP BY line_num, sub_sta_nm))"""


LINE_RIDE_RANKING = _line_ranking("ride")
LINE_ALIGHT_RANKING = _line_ranking("alight")
STATION_RIDE_RANKING = _station_ranking("ride")
STATION_ALIGHT_RANKING = _station_ranking("alight")
LINE_STATION_RIDE_RANKING = _line_station_ranking("ride")
LINE_STATION_ALIGHT_RANKING = _line_station_ranking("alight")

STATION_LINES_CTE = """
station_lines AS (
  SELECT (row_number() OVER (ORDER BY s_file, s_line) - 1)::INTEGER AS lsn_idx, sub_sta_nm, line_num FROM (
    SELECT sub_sta_nm, string_agg(line_num, ',' ORDER BY p_file, p_line) AS line_num,
           min((p_file, p_line)) AS s_first, arg_min(p_file, (p_file, p_line)) AS s_file,
           arg_min(p_line, (p_file, p_line)) AS s_line
    FROM (SELECT sub_sta_nm, line_num, arg_min(extract_file, (extract_file, line_no)) AS p_file,
                 arg_min(line_no, (extract_file, line_no)) AS p_line
          FROM clean GROUP BY sub_sta_nm, line_num)
    GROUP BY sub_sta_nm))"""

STATION_LINES = f"{CLEAN_CTES}, {STATION_LINES_CTE} SELECT * FROM station_lines"

LINE_COLOR_TABLE = """
SELECT (row_number() OVER (ORDER BY line_num) - 1)::INTEGER AS lc_idx, line_num, color FROM line_colors"""

LINE_SIZE_TABLE = """
SELECT (row_number() OVER (ORDER BY line_num) - 1)::INTEGER AS lct_idx, line_num,
       CASE WHEN regexp_full_match(trim(line_cnt), '[+-]?[0-9]+') THEN TRY_CAST(trim(line_cnt) AS INTEGER) END AS line_cnt
FROM line_sizes"""

LINE_STATION_TOTALS = f"""{CLEAN_CTES}
SELECT line_num, sub_sta_nm, sum(ride_pasgr_num)::BIGINT AS ride, sum(alight_pasgr_num)::BIGINT AS alight,
       count(*)::BIGINT AS rows
FROM clean GROUP BY line_num, sub_sta_nm"""

DISTINCT_LINES = f"{CLEAN_CTES} SELECT DISTINCT line_num FROM clean"

STATION_COUNTS = f"""{CLEAN_CTES}
SELECT line_num, count(DISTINCT sub_sta_nm)::BIGINT AS stations FROM clean GROUP BY line_num
UNION ALL
SELECT NULL AS line_num, count(DISTINCT sub_sta_nm)::BIGINT AS stations FROM clean"""

STATION_RIDE_POSITIONS = f"""{CLEAN_CTES}
SELECT sub_sta_nm, ride_name, rank() OVER (ORDER BY ride_name DESC NULLS LAST)::INTEGER AS rank,
       row_number() OVER (ORDER BY ride_name DESC NULLS LAST, sub_sta_nm)::INTEGER AS position
FROM (SELECT sub_sta_nm, sum(ride_pasgr_num)::BIGINT AS ride_name FROM clean GROUP BY sub_sta_nm)"""

LINES_WITHOUT_COLOR = f"""{CLEAN_CTES}
SELECT line_num, count(*)::BIGINT AS rows FROM clean
WHERE line_num NOT IN (SELECT line_num FROM line_colors) GROUP BY line_num"""


# ---------------------------------------------------------------- arrival feed

_STATUS_CASE = "CASE arvlCd " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in V.ARRIVAL_STATUS.items()) + \
    " ELSE arvlCd END"

ARRIVAL_CTES = f"""WITH snaps AS (SELECT DISTINCT ON (snapshot_id) * FROM arrival_snapshots),
parsed AS (
  SELECT snapshot_id, poll_ts, station, landed_ts, body,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body) <> 'OBJECT'
                   OR coalesce(json_type(body, '$.realtimeArrivalList'), '') <> 'ARRAY' THEN 'no_list'
         END AS reason
  FROM snaps),
records AS (
  SELECT p.snapshot_id, p.poll_ts, p.station, CAST(e.key AS INTEGER) AS pos,
         e.value ->> 'statnNm' AS statnNm, e.value ->> 'btrainNo' AS btrainNo,
         e.value ->> 'trainLineNm' AS trainLineNm, e.value ->> 'updnLine' AS updnLine,
         e.value ->> 'subwayHeading' AS subwayHeading, e.value ->> 'btrainSttus' AS btrainSttus,
         e.value ->> 'barvlDt' AS barvlDt, e.value ->> 'arvlMsg3' AS arvlMsg3,
         e.value ->> 'arvlCd' AS arvlCd, e.value ->> 'recptnDt' AS recptnDt
  FROM parsed p, json_each(p.body, '$.realtimeArrivalList') e
  WHERE p.reason IS NULL),
capped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, statnNm ORDER BY pos) AS n FROM records)
  WHERE n <= {V.FEED_RECORD_CAP}),
direction_pairs AS (
  SELECT statnNm AS sub_sta_nm,
         CASE WHEN contains(trainLineNm, '(') THEN split_part(trainLineNm, ' (', 1) ELSE trainLineNm END AS direction,
         min((poll_ts, snapshot_id, pos)) AS first_seen
  FROM records WHERE station IS NULL AND statnNm IS NOT NULL AND trainLineNm IS NOT NULL
  GROUP BY ALL),
directions AS (
  SELECT (row_number() OVER (ORDER BY first_seen) - 1)::INTEGER AS direction_idx, sub_sta_nm, direction_val
  FROM (SELECT sub_sta_nm, string_agg(direction, ',' ORDER BY first_seen) AS direction_val,
               min(first_seen) AS first_seen FROM direction_pairs GROUP BY sub_sta_nm)),
station_trains AS (
  SELECT g.snapshot_id, c.poll_ts, c.station, g.statnNm, g.btrainNo, g.first_pos, c.trainLineNm, c.updnLine,
         c.subwayHeading, c.btrainSttus, c.barvlDt, c.arvlMsg3, c.arvlCd, c.recptnDt
  FROM (SELECT snapshot_id, statnNm, btrainNo, min(pos) AS first_pos, max(pos) AS last_pos
        FROM capped WHERE station IS NOT NULL GROUP BY ALL) g
  JOIN capped c ON c.snapshot_id = g.snapshot_id AND c.pos = g.last_pos),
next_trains AS (
  SELECT * FROM (
    SELECT t.*, d.direction,
           row_number() OVER (PARTITION BY t.snapshot_id, d.direction
                              ORDER BY TRY_CAST(trim(t.barvlDt) AS INTEGER) NULLS LAST, t.first_pos)::INTEGER AS slot
    FROM station_trains t
    JOIN (SELECT sub_sta_nm, unnest(string_split(direction_val, ',')) AS direction FROM directions) d
      ON t.station = d.sub_sta_nm AND contains(t.trainLineNm, d.direction))
  WHERE slot <= 2)"""


def _decoded(source: str, as_of: str) -> str:
    """Display fields of the rows of ``source`` measured at ``as_of``."""
    rec = "TRY_CAST(recptnDt AS TIMESTAMP)"
    tod = "(epoch_us({t}) - epoch_us(date_trunc('day', {t})))"
    diff = f"({tod.format(t=as_of)} - {tod.format(t=rec)})"
    age = f"(((floor({diff} / 1000000.0))::BIGINT % 86400 + 86400) % 86400)"
    eta_raw = "TRY_CAST(trim(barvlDt) AS INTEGER)"
    eta = f"(CASE WHEN barvlDt = '0' THEN NULL ELSE ({eta_raw} - {age})::INTEGER END)"
    clock = "split_part(recptnDt, ' ', 2)"
    return f"""(SELECT *,
       CASE WHEN contains(trainLineNm, '{V.EXPRESS_MARKER}') THEN split_part(trainLineNm, ' (', 1)
            ELSE trainLineNm END AS train_line,
       CASE WHEN contains(trainLineNm, '{V.EXPRESS_MARKER}') THEN btrainSttus
            ELSE coalesce(btrainSttus, '{V.LOCAL_CLASS}') END AS service_class,
       {_STATUS_CASE} AS status,
       {eta_raw} AS eta_raw,
       {eta} AS eta_s,
       CASE WHEN {eta} IS NULL THEN '-'
            WHEN floor({eta} / 60) = 0 THEN ({eta} - 60 * floor({eta} / 60))::BIGINT::VARCHAR || '초 후 도착 예정'
            ELSE floor({eta} / 60)::BIGINT::VARCHAR || '분 ' || ({eta} - 60 * floor({eta} / 60))::BIGINT::VARCHAR
                 || '초 후 도착 예정' END AS eta_label,
       split_part({clock}, ':', 1) || '시 ' || split_part({clock}, ':', 2) || '분 '
         || round_even(TRY_CAST(split_part({clock}, ':', 3) AS DECIMAL(12, 6)), 0)::BIGINT::VARCHAR || '초'
         AS received_label
  FROM {source})"""


ARRIVAL_RECORDS = f"""{ARRIVAL_CTES}
SELECT snapshot_id, poll_ts, station, pos, statnNm, btrainNo, trainLineNm, updnLine, subwayHeading, btrainSttus,
       barvlDt, arvlMsg3, arvlCd, recptnDt FROM records"""

SNAPSHOT_REJECTS = f"{ARRIVAL_CTES} SELECT snapshot_id, poll_ts, station, reason FROM parsed WHERE reason IS NOT NULL"

LATEST_SNAPSHOTS = f"""{ARRIVAL_CTES}
SELECT station, snapshot_id, poll_ts, records FROM (
  SELECT station, snapshot_id, poll_ts, json_array_length(body, '$.realtimeArrivalList')::INTEGER AS records,
         row_number() OVER (PARTITION BY station ORDER BY poll_ts DESC, snapshot_id DESC) AS rn
  FROM parsed WHERE reason IS NULL AND station IS NOT NULL) WHERE rn = 1"""

SNAPSHOT_CAP = f"""{ARRIVAL_CTES}
SELECT snapshot_id, pos, statnNm, btrainNo, trainLineNm, barvlDt, arvlCd, recptnDt FROM capped"""

ARRIVAL_DEDUP = f"""{ARRIVAL_CTES}
SELECT g.snapshot_id, g.statnNm, g.btrainNo, g.first_pos, g.last_pos, r.trainLineNm, r.btrainSttus, r.barvlDt,
       r.arvlCd, r.recptnDt
FROM (SELECT snapshot_id, statnNm, btrainNo, min(pos)::INTEGER AS first_pos, max(pos)::INTEGER AS last_pos
      FROM records GROUP BY ALL) g
JOIN records r ON r.snapshot_id = g.snapshot_id AND r.pos = g.last_pos"""

ARRIVAL_DECODE = f"""{ARRIVAL_CTES}
SELECT snapshot_id, pos, train_line, service_class, status, eta_raw, eta_s, eta_label, received_label
FROM {_decoded('records', 'poll_ts')}"""

STATION_DIRECTIONS = f"{ARRIVAL_CTES} SELECT * FROM directions"

NEXT_TRAINS = f"""{ARRIVAL_CTES}
SELECT snapshot_id, station, direction, slot, btrainNo, first_pos, TRY_CAST(trim(barvlDt) AS INTEGER) AS eta_raw
FROM next_trains"""

ARRIVAL_BOARD = f"""{ARRIVAL_CTES}
SELECT snapshot_id, station, direction, slot, btrainNo, train_line, service_class, status, eta_raw, eta_s,
       eta_label, received_label
FROM {_decoded('next_trains', 'poll_ts')}"""

THIS_AND_NEXT = f"""{ARRIVAL_BOARD.replace('SELECT snapshot_id, station, direction, slot, btrainNo, train_line',
                                           ', board AS (SELECT snapshot_id, station, direction, slot, btrainNo, train_line', 1)})
SELECT snapshot_id, station, direction,
       max(btrainNo) FILTER (WHERE slot = 1) AS this_train, max(eta_label) FILTER (WHERE slot = 1) AS this_eta,
       CASE WHEN count(*) FILTER (WHERE slot = 2) > 0 THEN max(btrainNo) FILTER (WHERE slot = 2) ELSE '-' END
         AS next_train,
       CASE WHEN count(*) FILTER (WHERE slot = 2) > 0 THEN max(eta_label) FILTER (WHERE slot = 2) ELSE '-' END
         AS next_eta
FROM board GROUP BY snapshot_id, station, direction"""

LATE_SNAPSHOTS = f"""{ARRIVAL_CTES}
SELECT snapshot_id, station, poll_ts, newer_poll_ts,
       floor((epoch_us(landed_ts) - epoch_us(poll_ts)) / 1000000.0)::BIGINT AS lag_s
FROM (SELECT *, max(poll_ts) OVER (PARTITION BY station ORDER BY snapshot_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_poll_ts
      FROM parsed WHERE reason IS NULL AND station IS NOT NULL)
WHERE newer_poll_ts > poll_ts"""

DIRECTION_REQUESTS = f"""{ARRIVAL_CTES}
SELECT r.request_id, (u.pos - 1)::INTEGER AS pos, u.direction
FROM user_requests r JOIN directions d ON r.term = d.sub_sta_nm,
     LATERAL (SELECT unnest(string_split(d.direction_val, ',')) AS direction,
                     generate_subscripts(string_split(d.direction_val, ','), 1) AS pos) u
WHERE r.route = 'directions'"""

BOARD_REQUESTS = f"""{ARRIVAL_CTES},
asked AS (
  SELECT r.request_id, r.requested_at, r.direction AS wanted, s.snapshot_id FROM user_requests r
  JOIN LATERAL (SELECT p.snapshot_id FROM parsed p
                WHERE p.reason IS NULL AND p.station = r.term AND p.poll_ts <= r.requested_at
                ORDER BY p.poll_ts DESC, p.snapshot_id DESC LIMIT 1) s ON true
  WHERE r.route = 'board' AND r.direction IS NOT NULL),
picked AS (
  SELECT * FROM (
    SELECT a.request_id, a.requested_at, t.*,
           row_number() OVER (PARTITION BY a.request_id
                              ORDER BY TRY_CAST(trim(t.barvlDt) AS INTEGER) NULLS LAST, t.first_pos)::INTEGER AS slot
    FROM asked a JOIN station_trains t ON t.snapshot_id = a.snapshot_id AND contains(t.trainLineNm, a.wanted))
  WHERE slot <= 2)
SELECT request_id, slot, snapshot_id, btrainNo, train_line, service_class, status, eta_raw, eta_s, eta_label,
       received_label
FROM {_decoded('picked', 'requested_at')}"""


# ---------------------------------------------------------------- reports

_NUM = "format('{{:,}}', {c})"


def _grouped(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE {_NUM.format(c=col)} END"


OVERVIEW_REPORT = f"""{CLEAN_CTES}
SELECT ride_all, alight_all, {_grouped('ride_all')} AS ride_text, {_grouped('alight_all')} AS alight_text
FROM (SELECT sum(ride_pasgr_num)::BIGINT AS ride_all, sum(alight_pasgr_num)::BIGINT AS alight_all FROM clean)"""

YEARLY_REPORT = f"""{CLEAN_CTES}
SELECT year, row_number() OVER (ORDER BY year::INTEGER)::INTEGER AS seq, ride_year, alight_year,
       {_grouped('ride_year')} AS ride_text, {_grouped('alight_year')} AS alight_text
FROM (SELECT year, sum(ride_pasgr_num)::BIGINT AS ride_year, sum(alight_pasgr_num)::BIGINT AS alight_year
      FROM clean GROUP BY year)"""

_STATION_RANKS = """
station_ranks AS (
  SELECT m.measure, s.sub_sta_nm,
         CASE m.measure WHEN 'ride' THEN s.ride ELSE s.alight END AS value,
         rank() OVER (PARTITION BY m.measure
                      ORDER BY CASE m.measure WHEN 'ride' THEN s.ride ELSE s.alight END DESC NULLS LAST)::INTEGER
           AS rank
  FROM (SELECT sub_sta_nm, sum(ride_pasgr_num)::BIGINT AS ride, sum(alight_pasgr_num)::BIGINT AS alight
        FROM clean GROUP BY sub_sta_nm) s,
       (SELECT unnest(['ride', 'alight']) AS measure) m)"""

STATION_LEADERBOARD = f"""{CLEAN_CTES}, {STATION_LINES_CTE}, {_STATION_RANKS}
SELECT r.measure, r.sub_sta_nm, r.rank, r.value, {_grouped('r.value')} AS value_text, l.line_num AS lines
FROM station_ranks r LEFT JOIN station_lines l USING (sub_sta_nm) WHERE r.rank <= 10"""

TOP_STATION_LINE_COLORS = f"""{STATION_LEADERBOARD.replace('SELECT r.measure, r.sub_sta_nm, r.rank',
                                                            ', board AS (SELECT r.measure, r.sub_sta_nm, r.rank', 1)}
)
SELECT DISTINCT c.line_num, c.color
FROM (SELECT unnest(string_split(lines, ',')) AS line_num FROM board) b JOIN line_colors c USING (line_num)"""

STATION_PROFILES = f"""{CLEAN_CTES},
counts AS (
  SELECT line_num, count(DISTINCT sub_sta_nm)::BIGINT AS stations FROM clean GROUP BY line_num),
network AS (SELECT count(DISTINCT sub_sta_nm)::BIGINT AS stations FROM clean),
overall AS (
  SELECT sub_sta_nm, '{V.ALL_LABEL}' AS scope, (SELECT stations FROM network) AS peer_count,
         rank() OVER (ORDER BY ride DESC NULLS LAST)::INTEGER AS ride_rank, ride AS ride_value,
         rank() OVER (ORDER BY alight DESC NULLS LAST)::INTEGER AS alight_rank, alight AS alight_value
  FROM (SELECT sub_sta_nm, sum(ride_pasgr_num)::BIGINT AS ride, sum(alight_pasgr_num)::BIGINT AS alight
        FROM clean GROUP BY sub_sta_nm)),
per_line AS (
  SELECT p.sub_sta_nm, p.line_num AS scope, c.stations AS peer_count,
         rank() OVER (PARTITION BY p.line_num ORDER BY ride DESC NULLS LAST)::INTEGER AS ride_rank, ride AS ride_value,
         rank() OVER (PARTITION BY p.line_num ORDER BY alight DESC NULLS LAST)::INTEGER AS alight_rank,
         alight AS alight_value
  FROM (SELECT line_num, sub_sta_nm, sum(ride_pasgr_num)::BIGINT AS ride, sum(alight_pasgr_num)::BIGINT AS alight
        FROM clean GROUP BY line_num, sub_sta_nm) p JOIN counts c USING (line_num)),
profiles AS (
  SELECT sub_sta_nm, scope, peer_count, ride_rank, ride_value,
         CASE WHEN ride_value IS NULL THEN NULL ELSE {_NUM.format(c='ride_value')} || '건' END AS ride_label,
         alight_rank, alight_value,
         CASE WHEN alight_value IS NULL THEN NULL ELSE {_NUM.format(c='alight_value')} || '건' END AS alight_label
  FROM (SELECT * FROM overall UNION ALL SELECT * FROM per_line))
SELECT * FROM profiles"""

PROFILE_REQUESTS = f"""{STATION_PROFILES.rsplit('SELECT * FROM profiles', 1)[0]}
SELECT r.request_id, p.sub_sta_nm, p.scope, p.peer_count, p.ride_rank, p.ride_value, p.alight_rank, p.alight_value
FROM user_requests r JOIN profiles p ON r.term = p.sub_sta_nm WHERE r.route = 'profile'"""

STATION_SEARCH = f"""{CLEAN_CTES}
SELECT r.request_id, r.term, s.sub_sta_nm
FROM user_requests r JOIN (SELECT DISTINCT sub_sta_nm FROM clean) s
  ON contains(lower(s.sub_sta_nm), lower(r.term))
WHERE r.route = 'search' AND length(r.term) >= 1"""

STATION_YEARLY_TREND = f"""{CLEAN_CTES}
SELECT sub_sta_nm, year, ride, alight,
       (ride - lag(ride) OVER (PARTITION BY sub_sta_nm ORDER BY year))::BIGINT AS ride_change
FROM (SELECT sub_sta_nm, year, sum(ride_pasgr_num)::BIGINT AS ride, sum(alight_pasgr_num)::BIGINT AS alight
      FROM clean GROUP BY sub_sta_nm, year)"""

LINE_SHARE_BY_YEAR = f"""{CLEAN_CTES}
SELECT year, line_num, ride, rank() OVER (PARTITION BY year ORDER BY ride DESC NULLS LAST)::INTEGER AS rank,
       CASE WHEN year_ride IS NULL OR year_ride = 0 THEN NULL
            ELSE sign(ride) * sign(year_ride) * floor((2000 * abs(ride::HUGEINT) + abs(year_ride))
                                                      / (2 * abs(year_ride))) / 10.0 END::DOUBLE AS share
FROM (SELECT year, line_num, sum(ride_pasgr_num)::BIGINT AS ride,
             sum(sum(ride_pasgr_num)) OVER (PARTITION BY year)::BIGINT AS year_ride
      FROM clean GROUP BY year, line_num)"""

FACT_UPSERT = f"""{CLEAN_CTES},
base AS (SELECT * FROM clean WHERE NOT ends_with(extract_file, '_rev.csv')),
delta AS (SELECT * FROM clean WHERE ends_with(extract_file, '_rev.csv'))
SELECT extract_file, line_no, use_dt, line_num, sub_sta_nm, ride_pasgr_num, alight_pasgr_num, work_dt
FROM base b
WHERE NOT EXISTS (SELECT 1 FROM delta d
                  WHERE d.use_dt = b.use_dt AND d.line_num = b.line_num AND d.sub_sta_nm = b.sub_sta_nm)
UNION ALL
SELECT extract_file, line_no, use_dt, line_num, sub_sta_nm, ride_pasgr_num, alight_pasgr_num, work_dt FROM delta"""

YEARLY_EXTRACT_EXPORT = f"{CLEAN_CTES} SELECT year, count(*)::BIGINT AS rows FROM clean GROUP BY year"

STATION_LINES_EXPORT = f"{CLEAN_CTES}, {STATION_LINES_CTE} SELECT sub_sta_nm, line_num FROM station_lines"

BY_QUERY = {
    "fact_upsert": FACT_UPSERT,
    "yearly_extract_export": YEARLY_EXTRACT_EXPORT,
    "station_lines_export": STATION_LINES_EXPORT,
    "station_yearly_trend": STATION_YEARLY_TREND,
    "line_share_by_year": LINE_SHARE_BY_YEAR,
    "ridership_typed": RIDERSHIP_TYPED,
    "ridership_quality_report": RIDERSHIP_QUALITY_REPORT,
    "station_alias_map": STATION_ALIAS_MAP,
    "station_name_map": STATION_NAME_MAP,
    "line_recode_map": LINE_RECODE_MAP,
    "clean_ridership": CLEAN_RIDERSHIP,
    "fact_table": FACT_TABLE,
    "grand_totals": GRAND_TOTALS,
    "yearly_totals": YEARLY_TOTALS,
    "line_ride_ranking": LINE_RIDE_RANKING,
    "line_alight_ranking": LINE_ALIGHT_RANKING,
    "station_ride_ranking": STATION_RIDE_RANKING,
    "station_alight_ranking": STATION_ALIGHT_RANKING,
    "line_station_ride_ranking": LINE_STATION_RIDE_RANKING,
    "line_station_alight_ranking": LINE_STATION_ALIGHT_RANKING,
    "station_lines": STATION_LINES,
    "line_color_table": LINE_COLOR_TABLE,
    "line_size_table": LINE_SIZE_TABLE,
    "line_station_totals": LINE_STATION_TOTALS,
    "distinct_lines": DISTINCT_LINES,
    "station_counts": STATION_COUNTS,
    "station_ride_positions": STATION_RIDE_POSITIONS,
    "lines_without_color": LINES_WITHOUT_COLOR,
    "arrival_records": ARRIVAL_RECORDS,
    "snapshot_rejects": SNAPSHOT_REJECTS,
    "latest_snapshots": LATEST_SNAPSHOTS,
    "snapshot_cap": SNAPSHOT_CAP,
    "arrival_dedup": ARRIVAL_DEDUP,
    "arrival_decode": ARRIVAL_DECODE,
    "station_directions": STATION_DIRECTIONS,
    "next_trains": NEXT_TRAINS,
    "arrival_board": ARRIVAL_BOARD,
    "this_and_next": THIS_AND_NEXT,
    "late_snapshots": LATE_SNAPSHOTS,
    "direction_requests": DIRECTION_REQUESTS,
    "board_requests": BOARD_REQUESTS,
    "overview_report": OVERVIEW_REPORT,
    "yearly_report": YEARLY_REPORT,
    "station_leaderboard": STATION_LEADERBOARD,
    "top_station_line_colors": TOP_STATION_LINE_COLORS,
    "station_profiles": STATION_PROFILES,
    "profile_requests": PROFILE_REQUESTS,
    "station_search": STATION_SEARCH,
}
