-- Latest reading of every vehicle at the reference date, verbatim.
SELECT vehicle_id, created_at, seq, is_plugged_in, is_charging, is_fully_charged, battery_level_pct, battery_capacity_kwh
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY created_at DESC, seq DESC) AS rn
      FROM vehicle_event WHERE created_at <= TIMESTAMPTZ '2026-03-12 00:00:00+00')
WHERE rn = 1
