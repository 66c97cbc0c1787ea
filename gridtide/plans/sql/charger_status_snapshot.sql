-- Latest status notice of every connector at the reference date.
SELECT charger_id, connector_id, updated_at, new_status AS status FROM (
  SELECT *, row_number() OVER (PARTITION BY charger_id, connector_id ORDER BY updated_at DESC, seq DESC) AS rn
  FROM evse_status
  WHERE charger_id <> -1 AND connector_id IS NOT NULL AND updated_at <= TIMESTAMPTZ '2026-03-12 00:00:00+00'
) WHERE rn = 1
