"""Reference SQL (DuckDB dialect) for the catalog's visit queries.

Written with DuckDB's ASOF join (the nearest later exit per entry), then a
second lookup that breaks ties between exits at the same instant by the
lowest (gate, insertion_id) -- a different formulation from the Spark window
kernel.
"""

_ROWS = """
WITH ev AS (
  SELECT DISTINCT insertion_id, license_plate, category, color,
         timezone('UTC', "timestamp") AS ts, gate, zone, description
  FROM gate_events),
cls AS (
  SELECT *,
         CASE WHEN ends_with(lower(gate), '_in') THEN 'entry'
              WHEN ends_with(lower(gate), '_out') THEN 'exit' END AS direction
  FROM ev WHERE ts IS NOT NULL),
plated_exits AS (
  SELECT license_plate, ts, gate, insertion_id FROM cls
  WHERE direction = 'exit' AND license_plate IS NOT NULL AND license_plate <> '-')
"""

_PAIR = """
, paired AS (
  SELECT e.*, a.ts AS exit_ts
  FROM entries e ASOF LEFT JOIN plated_exits a
    ON e.license_plate = a.license_plate AND a.ts {op} e.ts),
best AS (
  SELECT p.*, (SELECT x.gate FROM plated_exits x
               WHERE x.license_plate = p.license_plate AND x.ts = p.exit_ts
               ORDER BY x.gate, x.insertion_id LIMIT 1) AS exit_gate
  FROM paired p),
visits AS (
  SELECT b.insertion_id, b.license_plate, b.category, b.color, b.gate AS entry_gate, b.ts AS entry_time,
         b.exit_gate, b.exit_ts AS exit_time, b.zone, b.description,
         (SELECT min(x.insertion_id) FROM plated_exits x
          WHERE x.license_plate = b.license_plate AND x.ts = b.exit_ts AND x.gate = b.exit_gate)
           AS exit_insertion_id,
         (epoch_us(b.exit_ts) - epoch_us(b.ts)) / 1000000.0 AS duration
  FROM best b)
"""

_VEHICLE_ENTRIES = """
, entries AS (
  SELECT * FROM cls
  WHERE direction = 'entry' AND coalesce(category <> 'pedestrian', false)
    AND license_plate IS NOT NULL AND license_plate <> '-')
"""

MATCH_VISITS_SQL = _ROWS + _VEHICLE_ENTRIES + _PAIR.format(op=">") + """
SELECT * FROM visits
"""

MATCH_VISITS_WITHIN_SQL = _ROWS + """
, entries AS (SELECT * FROM cls WHERE direction = 'entry')
""" + _PAIR.format(op=">=") + """
SELECT insertion_id, license_plate, category, color, entry_gate, entry_time,
       CASE WHEN duration <= 604800 THEN exit_gate END AS exit_gate,
       CASE WHEN duration <= 604800 THEN exit_time END AS exit_time,
       zone, description,
       CASE WHEN duration <= 604800 THEN exit_insertion_id END AS exit_insertion_id,
       CASE WHEN duration <= 604800 THEN duration END AS duration
FROM visits
"""

ENTRY_DURATIONS_SQL = _ROWS + """
, entries AS (SELECT * FROM cls WHERE direction = 'entry' AND ts >= TIMESTAMP '2025-11-01 00:00:00')
""" + _PAIR.format(op=">") + """
SELECT entry_gate, insertion_id AS entry_id, license_plate, entry_time, exit_time, duration FROM visits
"""

SEARCH_VISITS_SQL = _ROWS + """
, entries AS (
  SELECT * FROM cls
  WHERE direction = 'entry' AND coalesce(category <> 'pedestrian', false)
    AND license_plate IS NOT NULL AND license_plate <> '-'
    AND ts <= TIMESTAMP '2025-11-30 23:59:59')
""" + _PAIR.format(op=">").replace(
    "ON e.license_plate = a.license_plate AND a.ts > e.ts",
    "ON e.license_plate = a.license_plate AND a.ts > e.ts AND a.ts <= TIMESTAMP '2025-11-30 23:59:59'") + """
, picked AS (
  SELECT * FROM visits
  WHERE entry_time >= TIMESTAMP '2025-11-01 00:00:00' AND category IN ('car')
    AND (license_plate ILIKE '%car%' OR category ILIKE '%car%' OR color ILIKE '%car%'
         OR entry_gate ILIKE '%car%' OR zone ILIKE '%car%' OR description ILIKE '%car%'))
SELECT *, (SELECT count(*) FROM picked) AS total_records,
       CAST(ceil((SELECT count(*) FROM picked) / 10) AS BIGINT) AS total_pages
FROM picked ORDER BY entry_time DESC, entry_gate, insertion_id LIMIT 10
"""

DWELL_SUMMARY_SQL = MATCH_VISITS_SQL.replace("SELECT * FROM visits", """
SELECT count(*) AS visits, avg(duration) AS mean_seconds, median(duration) AS median_seconds
FROM visits WHERE duration > 0
""")
