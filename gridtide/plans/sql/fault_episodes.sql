-- Runs of fault notices per connector, the time of the next other notice and the run length.
WITH s AS (
  SELECT DISTINCT * FROM evse_status
  WHERE charger_id <> -1 AND connector_id IS NOT NULL AND new_status IS NOT NULL
), f AS (
  SELECT *, lower(regexp_replace(new_status, '^\s+|\s+$', '', 'g')) = 'faulted' AS faulted FROM s
), w AS (
  SELECT *, lag(faulted) OVER o AS prev_f, lead(faulted) OVER o AS next_f, lead(updated_at) OVER o AS next_at
  FROM f WINDOW o AS (PARTITION BY charger_id, connector_id ORDER BY updated_at, seq)
), r AS (
  SELECT *, sum(CASE WHEN faulted AND coalesce(NOT prev_f, true) THEN 1 ELSE 0 END)
              OVER (PARTITION BY charger_id, connector_id ORDER BY updated_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM w
)
SELECT charger_id, connector_id, arg_min(seq, (updated_at, seq)) AS first_seq, min(updated_at) AS fault_start,
       max(next_at) FILTER (WHERE next_f IS NOT NULL AND NOT next_f) AS fault_end, count(*) AS n_rows
FROM r WHERE faulted GROUP BY charger_id, connector_id, run_no
