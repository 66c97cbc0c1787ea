-- Every block between each vehicle's first and last occupied block, marking occupied ones.
WITH occ AS (
  SELECT DISTINCT vehicle_id, (epoch_us(created_at) // 900000000) AS b
  FROM vehicle_event
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
), span AS (
  SELECT vehicle_id, min(b) AS lo, max(b) AS hi FROM occ GROUP BY 1
), grid AS (
  SELECT vehicle_id, unnest(generate_series(lo, hi)) AS b FROM span
)
SELECT g.vehicle_id, to_timestamp(g.b * 900) AS time_block, o.b IS NOT NULL AS has_rows
FROM grid g LEFT JOIN occ o ON o.vehicle_id = g.vehicle_id AND o.b = g.b
