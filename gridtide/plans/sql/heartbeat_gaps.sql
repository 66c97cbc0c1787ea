-- Runs of heartbeats per charger in the window: a gap of more than 30 s starts a new run.
WITH hb AS (
  SELECT charger_id, recorded_at,
         lag(recorded_at) OVER (PARTITION BY charger_id ORDER BY recorded_at) AS prev_at
  FROM heartbeat
  WHERE recorded_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
    AND charger_id <> -1
), lab AS (
  SELECT *, sum(CASE WHEN prev_at IS NULL OR epoch_us(recorded_at) - epoch_us(prev_at) > 30000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY charger_id ORDER BY recorded_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM hb
)
SELECT charger_id, min(recorded_at) AS run_start, max(recorded_at) AS run_end, count(*) AS n_beats
FROM lab GROUP BY charger_id, run_no
