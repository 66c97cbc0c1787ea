-- Status notices, fault notices and heartbeats per charger and UTC day in the window.
WITH s AS (
  SELECT charger_id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_status,
         count(*) FILTER (WHERE lower(regexp_replace(new_status, '^\s+|\s+$', '', 'g')) = 'faulted') AS n_faulted
  FROM evse_status
  WHERE updated_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00' AND charger_id <> -1
  GROUP BY 1, 2
), h AS (
  SELECT charger_id, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_beats
  FROM heartbeat
  WHERE recorded_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00' AND charger_id <> -1
  GROUP BY 1, 2
)
SELECT coalesce(s.charger_id, h.charger_id) AS charger_id, coalesce(s.day, h.day) AS day,
       coalesce(n_status, 0) AS n_status, coalesce(n_faulted, 0) AS n_faulted, coalesce(n_beats, 0) AS n_beats
FROM s FULL JOIN h ON s.charger_id = h.charger_id AND s.day = h.day
