-- Plug-in sessions: maximal runs of plugged-in readings per vehicle (copies once, null flags ignored).
WITH ev AS (
  SELECT DISTINCT * FROM vehicle_event WHERE is_plugged_in IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN is_plugged_in AND coalesce(NOT lag(is_plugged_in) OVER w, true) THEN 1 ELSE 0 END AS is_start
  FROM ev WINDOW w AS (PARTITION BY vehicle_id ORDER BY created_at, seq)
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY created_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM flagged
)
SELECT vehicle_id,
       arg_min(seq, created_at) AS first_seq,
       min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_readings,
       arg_min(battery_level_pct, (created_at, seq)) FILTER (WHERE battery_level_pct IS NOT NULL) AS level_start,
       arg_max(battery_level_pct, (created_at, seq)) FILTER (WHERE battery_level_pct IS NOT NULL) AS level_end
FROM numbered WHERE is_plugged_in GROUP BY vehicle_id, run_no
