-- Outages between consecutive heartbeat runs: last beat + 30 s to the next run's first beat.
WITH hb AS (
  SELECT charger_id, recorded_at, lag(recorded_at) OVER (PARTITION BY charger_id ORDER BY recorded_at) AS prev_at
  FROM heartbeat WHERE charger_id <> -1
)
SELECT charger_id, prev_at + INTERVAL 30 SECOND AS outage_start, recorded_at AS outage_end,
       (epoch_us(recorded_at) - epoch_us(prev_at) - 30000000) / 1e6 AS duration_s
FROM hb WHERE prev_at IS NOT NULL AND epoch_us(recorded_at) - epoch_us(prev_at) > 30000000
