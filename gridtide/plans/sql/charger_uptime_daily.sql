-- Seconds per charger and UTC day covered by heartbeat runs, zero days included.
WITH hb AS (
  SELECT charger_id, epoch_us(recorded_at) AS t,
         lead(epoch_us(recorded_at)) OVER (PARTITION BY charger_id ORDER BY recorded_at) AS nt
  FROM heartbeat WHERE charger_id <> -1
), pieces AS (
  SELECT charger_id, t AS lo, t + least(coalesce(nt - t, 30000000), 30000000) AS hi FROM hb
), split AS (
  SELECT charger_id, d, least(hi, (d + 1) * 86400000000) - greatest(lo, d * 86400000000) AS us
  FROM (SELECT *, unnest(generate_series(lo // 86400000000, (hi - 1) // 86400000000)) AS d FROM pieces WHERE hi > lo)
), per AS (
  SELECT charger_id, d, sum(us) AS us FROM split GROUP BY ALL
), span AS (
  SELECT charger_id, min(lo) // 86400000000 AS dlo, max(hi) // 86400000000 AS dhi FROM pieces GROUP BY ALL
), grid AS (
  SELECT charger_id, unnest(generate_series(dlo, dhi)) AS d FROM span
)
SELECT g.charger_id, DATE '1970-01-01' + CAST(g.d AS INTEGER) AS day, coalesce(p.us, 0) / 1e6 AS uptime_s
FROM grid g LEFT JOIN per p ON p.charger_id = g.charger_id AND p.d = g.d
