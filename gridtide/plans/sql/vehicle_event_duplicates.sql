-- Groups of readings equal in every column but seq (nulls equal) holding more than one row.
SELECT min(seq) AS min_seq, vehicle_id, created_at, count(*) AS n_rows, count(DISTINCT seq) AS n_seq
FROM vehicle_event
GROUP BY created_at, vehicle_id, is_plugged_in, is_charging, is_fully_charged, battery_level_pct, battery_capacity_kwh
HAVING count(*) > 1
