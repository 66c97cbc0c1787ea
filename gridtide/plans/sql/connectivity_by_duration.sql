-- Seconds of each charger block covered by heartbeat runs ([first beat, last beat + 30 s)).
WITH hb AS (
  SELECT charger_id, epoch_us(recorded_at) AS t,
         lead(epoch_us(recorded_at)) OVER (PARTITION BY charger_id ORDER BY recorded_at) AS nt
  FROM heartbeat
  WHERE recorded_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
    AND charger_id <> -1
), pieces AS (
  SELECT charger_id, t AS lo, t + least(coalesce(nt - t, 30000000), 30000000) AS hi FROM hb
), split AS (
  SELECT charger_id, b, least(hi, (b + 1) * 900000000) - greatest(lo, b * 900000000) AS us
  FROM (SELECT *, unnest(generate_series(lo // 900000000, (hi - 1) // 900000000)) AS b FROM pieces WHERE hi > lo)
), per AS (
  SELECT charger_id, b, sum(us) AS us FROM split GROUP BY ALL
), span AS (
  SELECT charger_id, min(lo) // 900000000 AS blo, (max(hi) - 1) // 900000000 AS bhi FROM pieces GROUP BY ALL
), grid AS (
  SELECT charger_id, unnest(generate_series(blo, bhi)) AS b FROM span
)
SELECT g.charger_id, to_timestamp(g.b * 900) AS time_block, coalesce(p.us, 0) / 1e6 AS uptime_s,
       coalesce(p.us, 0) >= 450000000 AS is_charger_connected
FROM grid g LEFT JOIN per p ON p.charger_id = g.charger_id AND p.b = g.b
