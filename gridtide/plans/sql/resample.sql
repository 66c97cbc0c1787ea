-- Vehicle series on the full grid: last level and capacity, most frequent plug flag, forward filled.
WITH ev AS (
  SELECT *, epoch_us(created_at) // 900000000 AS b
  FROM vehicle_event
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, b ORDER BY created_at DESC, seq DESC) AS rn FROM ev
), blk AS (
  SELECT vehicle_id, b,
         max(battery_level_pct) FILTER (WHERE rn = 1) AS battery_level_pct,
         max(battery_capacity_kwh) FILTER (WHERE rn = 1) AS battery_capacity_kwh,
         CASE WHEN count(is_plugged_in) = 0 THEN NULL
              ELSE count(*) FILTER (WHERE is_plugged_in) > count(*) FILTER (WHERE NOT is_plugged_in) END AS is_plugged_in
  FROM ranked GROUP BY 1, 2
), span AS (
  SELECT vehicle_id, min(b) AS lo, max(b) AS hi FROM blk GROUP BY 1
), grid AS (
  SELECT vehicle_id, unnest(generate_series(lo, hi)) AS b FROM span
), joined AS (
  SELECT g.vehicle_id, g.b, k.battery_level_pct, k.battery_capacity_kwh, k.is_plugged_in
  FROM grid g LEFT JOIN blk k ON k.vehicle_id = g.vehicle_id AND k.b = g.b
)
SELECT vehicle_id, to_timestamp(b * 900) AS time_block,
       last_value(battery_level_pct IGNORE NULLS) OVER w AS battery_level_pct,
       last_value(battery_capacity_kwh IGNORE NULLS) OVER w AS battery_capacity_kwh,
       last_value(is_plugged_in IGNORE NULLS) OVER w AS is_plugged_in
FROM joined
WINDOW w AS (PARTITION BY vehicle_id ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
