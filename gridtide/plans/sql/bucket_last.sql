-- Battery level of the last reading (by time, then seq) of each occupied vehicle block, null kept.
WITH ev AS (
  SELECT vehicle_id, created_at, seq, battery_level_pct,
         to_timestamp((epoch_us(created_at) // 900000000) * 900) AS time_block
  FROM vehicle_event
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, time_block ORDER BY created_at DESC, seq DESC) AS rn
  FROM ev
)
SELECT vehicle_id, time_block, battery_level_pct FROM ranked WHERE rn = 1
