-- The ten chargers with most heartbeat rows and their share of all rows.
WITH c AS (
  SELECT charger_id, count(*) AS n_beats FROM heartbeat WHERE charger_id <> -1 GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, charger_id, n_beats, n_beats / (SELECT count(*) FROM heartbeat) AS share FROM (
  SELECT *, row_number() OVER (ORDER BY n_beats DESC, charger_id ASC) AS rank FROM c
) WHERE rank <= 10
