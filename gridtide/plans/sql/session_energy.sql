-- Energy added per plug-in session: clipped level change times the latest reported capacity.
WITH ev AS (
  SELECT DISTINCT * FROM vehicle_event WHERE is_plugged_in IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN is_plugged_in AND coalesce(NOT lag(is_plugged_in) OVER w, true) THEN 1 ELSE 0 END AS is_start
  FROM ev WINDOW w AS (PARTITION BY vehicle_id ORDER BY created_at, seq)
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY created_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM flagged
), per AS (
  SELECT vehicle_id,
         arg_min(seq, created_at) AS first_seq,
         min(created_at) AS session_start, max(created_at) AS session_end,
         arg_min(battery_level_pct, (created_at, seq)) FILTER (WHERE battery_level_pct IS NOT NULL) AS level_start,
         arg_max(battery_level_pct, (created_at, seq)) FILTER (WHERE battery_level_pct IS NOT NULL) AS level_end,
         arg_max(battery_capacity_kwh, (created_at, seq)) FILTER (WHERE battery_capacity_kwh IS NOT NULL) AS capacity_kwh
  FROM numbered WHERE is_plugged_in GROUP BY vehicle_id, run_no
)
SELECT vehicle_id, first_seq, session_start, session_end, level_start, level_end, capacity_kwh,
       CASE WHEN level_start IS NOT NULL AND level_end IS NOT NULL
            THEN (least(100, greatest(0, level_end)) - least(100, greatest(0, level_start))) / 100.0 * capacity_kwh END AS energy_kwh
FROM per
