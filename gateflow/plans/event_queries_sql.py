"""Reference SQL (DuckDB dialect) for the catalog's event queries.

Each constant states, over views named like the tables, what the catalog
query of the same name returns with the catalog's defaults: "now" is the
newest stored event and the period is its calendar month.  Copies of a
stored row count once (`SELECT DISTINCT`), instants are read in UTC, and
direction is the gate suffix.  The statements are written independently of
the Spark plans (joins and subqueries where the plans use windows and
grouping sets), so agreement is a real check.
"""

_EV = """
WITH ev AS (
  SELECT DISTINCT insertion_id, license_plate, category, color,
         timezone('UTC', "timestamp") AS ts, gate, zone, description
  FROM gate_events),
cls AS (
  SELECT *,
         CASE WHEN ends_with(lower(gate), '_in') THEN 'entry'
              WHEN ends_with(lower(gate), '_out') THEN 'exit' END AS direction,
         coalesce(category <> 'pedestrian', false) AS vehicle
  FROM ev),
now AS (SELECT max(ts) AS as_of FROM ev),
month AS (
  SELECT c.* FROM cls c, now
  WHERE c.ts >= date_trunc('month', now.as_of) AND c.ts <= now.as_of),
kept AS (SELECT * FROM month WHERE vehicle)
"""

CATEGORY_COUNTS_SQL = _EV + """
SELECT category, count(*) AS count FROM ev GROUP BY category
"""

TODAY_COUNTS_SQL = _EV + """
SELECT count(*) FILTER (WHERE vehicle AND direction = 'entry') AS entries,
       count(*) FILTER (WHERE vehicle AND direction = 'exit') AS exits,
       count(*) AS total
FROM cls, now
WHERE ts >= date_trunc('day', as_of) AND ts <= as_of
"""

RECENT_COUNTS_SQL = _EV + """
SELECT count(*) FILTER (WHERE direction = 'entry') AS entries,
       count(*) FILTER (WHERE direction = 'exit') AS exits
FROM cls, now
WHERE ts >= as_of - INTERVAL 10 MINUTE AND ts <= as_of
"""

DAY_OVER_DAY_SQL = _EV + """
, c AS (
  SELECT count(*) FILTER (WHERE direction = 'entry' AND ts >= date_trunc('day', as_of)) AS te,
         count(*) FILTER (WHERE direction = 'exit' AND ts >= date_trunc('day', as_of)) AS tx,
         count(*) FILTER (WHERE direction = 'entry' AND ts < date_trunc('day', as_of)) AS ye,
         count(*) FILTER (WHERE direction = 'exit' AND ts < date_trunc('day', as_of)) AS yx
  FROM cls, now
  WHERE ts >= date_trunc('day', as_of) - INTERVAL 1 DAY AND ts <= as_of),
m AS (
  SELECT 'entries' AS metric, te AS today, ye AS yesterday FROM c
  UNION ALL SELECT 'exits', tx, yx FROM c
  UNION ALL SELECT 'total', te + tx, ye + yx FROM c)
SELECT metric, today, yesterday,
       CASE WHEN yesterday = 0 THEN '0%'
            ELSE (CASE WHEN today >= yesterday THEN '+' ELSE '' END)
                 || CAST(CAST(round((today - yesterday) * 100.0 / yesterday, 0) AS BIGINT) AS VARCHAR) || '%'
       END AS change_label
FROM m
"""

TRAFFIC_TOTALS_SQL = _EV + """
SELECT count(*) FILTER (WHERE direction = 'entry') AS entries,
       count(*) FILTER (WHERE direction = 'exit') AS exits,
       count(*) AS total
FROM kept
"""

DIMENSION_COUNTS_SQL = _EV + """
SELECT 'category' AS dimension, category AS value, count(*) AS count FROM kept GROUP BY category
UNION ALL SELECT 'gate', gate, count(*) FROM kept GROUP BY gate
UNION ALL SELECT 'color', color, count(*) FROM kept GROUP BY color
UNION ALL SELECT 'zone', zone, count(*) FROM kept GROUP BY zone
"""

ENTRY_EXIT_BY_CATEGORY_SQL = _EV + """
SELECT category,
       count(*) FILTER (WHERE direction = 'entry') AS entries,
       count(*) FILTER (WHERE direction = 'exit') AS exits
FROM kept WHERE direction IS NOT NULL GROUP BY category
"""

ACTIVITY_TIMELINE_SQL = _EV + """
SELECT ts AS "timestamp", count(*) AS count FROM kept GROUP BY ts
"""

HOURLY_PROFILE_SQL = _EV + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS count FROM kept GROUP BY 1
"""

DAILY_COUNTS_SQL = _EV + """
SELECT CAST(ts AS DATE) AS day, count(*) AS count FROM kept GROUP BY 1
"""

RESAMPLE_COUNTS_SQL = _EV + """
, hours AS (SELECT date_trunc('hour', ts) AS bucket, count(*) AS n FROM month GROUP BY 1),
grid AS (
  SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
  FROM hours HAVING count(*) > 0)
SELECT g.bucket, coalesce(h.n, 0) AS count FROM grid g LEFT JOIN hours h ON h.bucket = g.bucket
"""

WEEKDAY_HOUR_COUNTS_SQL = _EV + """
SELECT CAST(dayofweek(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS count
FROM kept GROUP BY 1, 2
"""

BUSIEST_HOUR_SQL = _EV + """
, h AS (SELECT hour(ts) AS hour, count(*) AS n FROM kept GROUP BY 1)
SELECT (SELECT CAST(hour AS INTEGER) FROM h ORDER BY n DESC, hour LIMIT 1) AS hour,
       coalesce((SELECT max(n) FROM h), 0) AS count
"""

HOURLY_AVERAGE_SQL = _EV + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS count,
       count(*) / (SELECT count(DISTINCT CAST(ts AS DATE)) FROM kept) AS average
FROM kept GROUP BY 1
"""

FACET_VALUES_SQL = """
SELECT DISTINCT 'category' AS facet, category AS value FROM gate_events WHERE category IS NOT NULL
UNION SELECT DISTINCT 'color', color FROM gate_events WHERE color IS NOT NULL
UNION SELECT DISTINCT 'gate', gate FROM gate_events WHERE gate IS NOT NULL
"""

CATEGORY_CHANGE_SQL = _EV + """
, bounds AS (
  SELECT date_trunc('month', as_of) AS cs, as_of AS ce,
         date_trunc('month', as_of) - INTERVAL 1 MONTH AS ps, as_of - INTERVAL 1 MONTH AS pe
  FROM now),
c AS (
  SELECT category,
         count(*) FILTER (WHERE ts BETWEEN cs AND ce) AS current,
         count(*) FILTER (WHERE ts BETWEEN ps AND pe) AS previous
  FROM cls, bounds
  WHERE vehicle AND (ts BETWEEN cs AND ce OR ts BETWEEN ps AND pe)
  GROUP BY category)
SELECT category, current, previous,
       CASE WHEN previous = 0 THEN (CASE WHEN current > 0 THEN 100.0 ELSE 0.0 END)
            ELSE round((current - previous) * 100.0 / previous, 2) END AS change_pct
FROM c
"""

SHARE_OF_TOTAL_SQL = _EV + """
SELECT category AS value, count(*) AS count,
       round(count(*) * 100.0 / (SELECT count(*) FROM kept), 0) AS share
FROM kept GROUP BY category
"""

TOP_VALUES_SQL = _EV + """
SELECT
  coalesce((SELECT category FROM kept WHERE category IS NOT NULL AND lower(category) <> 'pedestrian'
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'N/A') AS category,
  coalesce((SELECT gate FROM kept WHERE gate IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'N/A') AS gate,
  coalesce((SELECT color FROM kept WHERE color IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'N/A') AS color,
  coalesce((SELECT CAST(hour(ts) AS VARCHAR) FROM kept GROUP BY hour(ts) ORDER BY count(*) DESC, hour(ts) LIMIT 1), 'N/A') AS hour,
  coalesce((SELECT dayname(ts) FROM kept GROUP BY dayofweek(ts), dayname(ts)
            ORDER BY count(*) DESC, dayofweek(ts) LIMIT 1), 'N/A') AS weekday
"""

TRAFFIC_SUMMARY_SQL = _EV + """
, d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM kept GROUP BY 1),
t AS (SELECT count(*) FILTER (WHERE direction = 'entry') AS e, count(*) FILTER (WHERE direction = 'exit') AS x,
             count(*) AS total FROM kept)
SELECT e + x AS total_traffic,
       (SELECT count(*) FROM d) AS days,
       CASE WHEN (SELECT count(*) FROM d) > 0 THEN CAST(round(total / (SELECT count(*) FROM d), 0) AS BIGINT)
            ELSE 0 END AS daily_average,
       CASE WHEN (SELECT count(*) FROM d) > 0 THEN total / (SELECT count(*) FROM d) * 7 END AS weekly_projection,
       (SELECT day FROM d ORDER BY n DESC, day LIMIT 1) AS peak_day,
       CASE WHEN x > 0 THEN round(e / x, 1) END AS entry_exit_ratio
FROM t
"""

HEATMAP_INTENSITY_SQL = _EV + """
, c AS (SELECT dayofweek(ts) AS d, hour(ts) AS h, count(*) AS n FROM kept GROUP BY 1, 2),
grid AS (SELECT d.d, h.h FROM range(7) d(d), range(24) h(h))
SELECT CAST(g.d AS INTEGER) AS day_of_week, CAST(g.h AS INTEGER) AS hour, coalesce(c.n, 0) AS count,
       CASE WHEN c.n IS NULL THEN 0.0 ELSE least(c.n / (SELECT max(n) FROM c) + 0.1, 1.0) END AS intensity
FROM grid g LEFT JOIN c ON c.d = g.d AND c.h = g.h
"""

RECENT_DAYS_VS_AVERAGE_SQL = _EV + """
, d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS count FROM kept GROUP BY 1)
SELECT day, count, count > (SELECT avg(count) FROM d) AS above_average
FROM d ORDER BY day DESC LIMIT 5
"""

LIVE_DASHBOARD_SQL = _EV + """
, w AS (SELECT c.*, date_trunc('day', as_of) AS mid, as_of FROM cls c, now
        WHERE ts >= date_trunc('day', as_of) - INTERVAL 1 DAY AND ts <= as_of),
c AS (
  SELECT count(*) FILTER (WHERE ts >= mid AND vehicle AND direction = 'entry') AS today_entries,
         count(*) FILTER (WHERE ts >= mid AND vehicle AND direction = 'exit') AS today_exits,
         count(*) FILTER (WHERE ts >= mid) AS today_total,
         count(*) FILTER (WHERE ts >= as_of - INTERVAL 10 MINUTE AND direction = 'entry') AS recent_entries,
         count(*) FILTER (WHERE ts >= as_of - INTERVAL 10 MINUTE AND direction = 'exit') AS recent_exits,
         count(*) FILTER (WHERE ts >= mid AND direction = 'entry') AS te,
         count(*) FILTER (WHERE ts >= mid AND direction = 'exit') AS tx,
         count(*) FILTER (WHERE ts < mid AND direction = 'entry') AS ye,
         count(*) FILTER (WHERE ts < mid AND direction = 'exit') AS yx
  FROM w)
SELECT today_entries, today_exits, today_total, recent_entries, recent_exits,
  CASE WHEN ye = 0 THEN '0%' ELSE (CASE WHEN te >= ye THEN '+' ELSE '' END)
       || CAST(CAST(round((te - ye) * 100.0 / ye, 0) AS BIGINT) AS VARCHAR) || '%' END AS entries_change,
  CASE WHEN yx = 0 THEN '0%' ELSE (CASE WHEN tx >= yx THEN '+' ELSE '' END)
       || CAST(CAST(round((tx - yx) * 100.0 / yx, 0) AS BIGINT) AS VARCHAR) || '%' END AS exits_change,
  CASE WHEN ye + yx = 0 THEN '0%' ELSE (CASE WHEN te + tx >= ye + yx THEN '+' ELSE '' END)
       || CAST(CAST(round((te + tx - ye - yx) * 100.0 / (ye + yx), 0) AS BIGINT) AS VARCHAR) || '%' END
       AS total_change
FROM c
"""

_EVENT_COLS = "insertion_id, license_plate, category, color, ts AS \"timestamp\", gate, zone, description"

FILTER_TIME_SQL = _EV + f"""
SELECT {_EVENT_COLS} FROM ev
WHERE ts >= TIMESTAMP '2025-10-01 06:00:00' AND ts <= TIMESTAMP '2025-10-01 18:00:00'
"""

FILTER_PERIOD_SQL = _EV + f"""
, b AS (SELECT date_trunc('week', as_of) AS cs, as_of AS ce FROM now)
SELECT {_EVENT_COLS},
       ts BETWEEN cs AND ce AS is_current,
       ts BETWEEN cs - INTERVAL 7 DAY AND ce - INTERVAL 7 DAY AS is_previous
FROM ev, b
WHERE ts BETWEEN cs AND ce OR ts BETWEEN cs - INTERVAL 7 DAY AND ce - INTERVAL 7 DAY
"""

FILTER_PLATE_PREFIX_SQL = _EV + f"""
SELECT {_EVENT_COLS} FROM ev
WHERE starts_with(lower(license_plate), 'qb') OR starts_with(lower(license_plate), 'zd')
"""

FILTER_VALUES_SQL = _EV + f"""
SELECT {_EVENT_COLS} FROM ev
WHERE category IN ('car', 'van') AND color IN ('white', 'undefined')
"""

SEARCH_TEXT_SQL = _EV + f"""
SELECT {_EVENT_COLS} FROM ev
WHERE license_plate ILIKE '%exit counter 2%' OR category ILIKE '%exit counter 2%'
   OR color ILIKE '%exit counter 2%' OR gate ILIKE '%exit counter 2%'
   OR zone ILIKE '%exit counter 2%' OR description ILIKE '%exit counter 2%'
"""

CLASSIFY_EVENTS_SQL = _EV + f"""
SELECT {_EVENT_COLS}, direction FROM cls
"""

SEARCH_EVENTS_SQL = _EV + f"""
, m AS (
  SELECT * FROM ev
  WHERE ts >= TIMESTAMP '2025-10-01 00:00:00' AND ts <= TIMESTAMP '2025-10-31 23:59:59'
    AND starts_with(lower(license_plate), 'zd') AND category IN ('car'))
SELECT {_EVENT_COLS}, (SELECT count(*) FROM m) AS total_records,
       CAST(ceil((SELECT count(*) FROM m) / 10) AS BIGINT) AS total_pages
FROM m ORDER BY ts DESC NULLS LAST, gate, insertion_id LIMIT 10 OFFSET 10
"""

LATEST_EVENTS_SQL = _EV + f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, gate, insertion_id) AS INTEGER) AS rank,
       {_EVENT_COLS}
FROM ev ORDER BY ts DESC NULLS LAST, gate, insertion_id LIMIT 5
"""

ACTIVITY_FEED_SQL = _EV + f"""
SELECT {_EVENT_COLS}, direction FROM cls WHERE vehicle
ORDER BY ts DESC NULLS LAST, gate, insertion_id LIMIT 10
"""

LATEST_PER_GATE_SQL = _EV + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY gate ORDER BY ts DESC NULLS LAST, insertion_id) AS INTEGER) AS rank,
         {_EVENT_COLS}
  FROM ev) WHERE rank <= 5
"""

SITE_OCCUPANCY_SQL = _EV + """
, h AS (
  SELECT split_part(gate, '_', 1) AS site, date_trunc('hour', ts) AS hour,
         count(*) FILTER (WHERE direction = 'entry') AS entries,
         count(*) FILTER (WHERE direction = 'exit') AS exits
  FROM kept WHERE direction IS NOT NULL GROUP BY 1, 2)
SELECT site, hour, entries, exits, entries - exits AS net,
       CAST(sum(entries - exits) OVER (PARTITION BY site ORDER BY hour) AS BIGINT) AS occupancy
FROM h
"""

GATE_DAILY_HEALTH_SQL = _EV + """
, d AS (
  SELECT gate, CAST(ts AS DATE) AS day, count(*) AS events,
         count(*) FILTER (WHERE license_plate IS NULL OR license_plate = '-') / count(*) AS unread_share,
         count(*) FILTER (WHERE category IS NULL OR category = 'N/A') / count(*) AS unknown_share
  FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, avg(events) OVER (PARTITION BY gate ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
              AS trailing_events,
            avg(unread_share) OVER (PARTITION BY gate ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
              AS trailing_unread_share
  FROM d)
SELECT gate, day, events, unread_share, unknown_share, trailing_events, trailing_unread_share,
       CASE WHEN events < 0.5 * trailing_events THEN 'volume_drop'
            WHEN unread_share > 2.0 * trailing_unread_share THEN 'unread_spike' END AS flag
FROM w
"""
