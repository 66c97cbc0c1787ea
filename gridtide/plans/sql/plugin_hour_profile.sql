-- Plug-in session starts per vehicle and hour of the UTC week (0 = Monday 00:00).
WITH ev AS (
  SELECT DISTINCT * FROM vehicle_event WHERE is_plugged_in IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN is_plugged_in AND coalesce(NOT lag(is_plugged_in) OVER w, true) THEN 1 ELSE 0 END AS is_start
  FROM ev WINDOW w AS (PARTITION BY vehicle_id ORDER BY created_at, seq)
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY created_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM flagged
), sessions AS (
  SELECT vehicle_id, min(created_at) AS session_start FROM numbered WHERE is_plugged_in GROUP BY vehicle_id, run_no
)
SELECT vehicle_id, CAST(((epoch_us(session_start) // 3600000000) + 72) % 168 AS INTEGER) AS hour_of_week, count(*) AS n_sessions
FROM sessions GROUP BY 1, 2
