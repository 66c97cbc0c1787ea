-- Real chargers' status notices in the window, renamed for resampling.
SELECT updated_at AS at, charger_id, connector_id, new_status AS status, seq
FROM evse_status
WHERE updated_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
  AND charger_id <> -1
