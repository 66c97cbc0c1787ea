-- Status held longest per connector block; the last notice holds to the end of its block.
WITH s AS (
  SELECT charger_id, connector_id, new_status AS status, epoch_us(updated_at) AS t, seq
  FROM evse_status
  WHERE updated_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
    AND charger_id <> -1 AND connector_id IS NOT NULL AND new_status IS NOT NULL
), iv AS (
  SELECT charger_id, connector_id, status, t AS lo,
         coalesce(lead(t) OVER (PARTITION BY charger_id, connector_id ORDER BY t, seq),
                  (t // 900000000 + 1) * 900000000) AS hi
  FROM s
), split AS (
  SELECT charger_id, connector_id, status, b, least(hi, (b + 1) * 900000000) - greatest(lo, b * 900000000) AS us
  FROM (SELECT *, unnest(generate_series(lo // 900000000, (hi - 1) // 900000000)) AS b FROM iv WHERE hi > lo)
), per AS (
  SELECT charger_id, connector_id, b, status, sum(us) AS us FROM split GROUP BY ALL
)
SELECT charger_id, connector_id, to_timestamp(b * 900) AS time_block, status, us / 1e6 AS held_s FROM (
  SELECT *, row_number() OVER (PARTITION BY charger_id, connector_id, b ORDER BY us DESC, status COLLATE "binary" ASC) AS rn FROM per
) WHERE rn = 1
