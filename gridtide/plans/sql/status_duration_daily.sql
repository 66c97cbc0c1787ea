-- Seconds per connector, status and UTC day; the last notice holds to the input's last time.
WITH s AS (
  SELECT DISTINCT * FROM evse_status
  WHERE charger_id <> -1 AND connector_id IS NOT NULL AND new_status IS NOT NULL
), iv AS (
  SELECT charger_id, connector_id, new_status AS status, epoch_us(updated_at) AS lo,
         coalesce(lead(epoch_us(updated_at)) OVER (PARTITION BY charger_id, connector_id ORDER BY updated_at, seq),
                  (SELECT epoch_us(max(updated_at)) FROM s)) AS hi
  FROM s
), split AS (
  SELECT charger_id, connector_id, status, d, least(hi, (d + 1) * 86400000000) - greatest(lo, d * 86400000000) AS us
  FROM (SELECT *, unnest(generate_series(lo // 86400000000, (hi - 1) // 86400000000)) AS d FROM iv WHERE hi > lo)
)
SELECT charger_id, connector_id, status, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, sum(us) / 1e6 AS held_s
FROM split GROUP BY charger_id, connector_id, status, d HAVING sum(us) > 0
