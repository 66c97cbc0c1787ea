-- Each charger's last in-window heartbeat, connected when within 30 s of the newest beat seen.
WITH last AS (
  SELECT charger_id, max(recorded_at) AS last_beat FROM heartbeat
  WHERE recorded_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
    AND charger_id <> -1
  GROUP BY 1
)
SELECT charger_id, last_beat, last_beat >= (SELECT max(last_beat) FROM last) - INTERVAL 30 SECOND AS is_connected FROM last
