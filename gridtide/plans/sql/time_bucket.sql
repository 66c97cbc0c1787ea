-- Readings per vehicle and 15-minute block in the standard window.
SELECT vehicle_id,
       to_timestamp((epoch_us(created_at) // 900000000) * 900) AS time_block,
       count(*) AS n_rows
FROM vehicle_event
WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
  AND vehicle_id IS NOT NULL
GROUP BY 1, 2
