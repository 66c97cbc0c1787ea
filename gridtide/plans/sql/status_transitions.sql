-- Counts of changes of the normalised status on the same connector.
WITH s AS (
  SELECT DISTINCT * FROM evse_status
  WHERE charger_id <> -1 AND connector_id IS NOT NULL AND new_status IS NOT NULL
), n AS (
  SELECT lower(regexp_replace(new_status, '^\s+|\s+$', '', 'g')) AS st,
         lag(lower(regexp_replace(new_status, '^\s+|\s+$', '', 'g'))) OVER (PARTITION BY charger_id, connector_id ORDER BY updated_at, seq) AS prev_st
  FROM s
)
SELECT prev_st AS from_status, st AS to_status, count(*) AS n FROM n
WHERE prev_st IS NOT NULL AND prev_st <> st GROUP BY 1, 2
