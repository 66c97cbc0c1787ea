-- Most frequent status per connector block (ties to the smallest), carried into empty blocks.
WITH s AS (
  SELECT charger_id, connector_id, new_status AS status, epoch_us(updated_at) // 900000000 AS b
  FROM evse_status
  WHERE updated_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
    AND charger_id <> -1 AND connector_id IS NOT NULL
), counts AS (
  SELECT charger_id, connector_id, b, status, count(*) AS n FROM s WHERE status IS NOT NULL GROUP BY ALL
), best AS (
  SELECT charger_id, connector_id, b, status FROM (
    SELECT *, row_number() OVER (PARTITION BY charger_id, connector_id, b ORDER BY n DESC, status COLLATE "binary" ASC) AS rn FROM counts
  ) WHERE rn = 1
), occ AS (
  SELECT DISTINCT charger_id, connector_id, b FROM s
), span AS (
  SELECT charger_id, connector_id, min(b) AS lo, max(b) AS hi FROM occ GROUP BY ALL
), grid AS (
  SELECT charger_id, connector_id, unnest(generate_series(lo, hi)) AS b FROM span
)
SELECT g.charger_id, g.connector_id, to_timestamp(g.b * 900) AS time_block,
       last_value(k.status IGNORE NULLS) OVER (PARTITION BY g.charger_id, g.connector_id ORDER BY g.b
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS status
FROM grid g LEFT JOIN best k ON k.charger_id = g.charger_id AND k.connector_id = g.connector_id AND k.b = g.b
