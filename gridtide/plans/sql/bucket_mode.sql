-- Most frequent non-null charging flag per vehicle block; a tie is false; null when none.
SELECT vehicle_id,
       to_timestamp((epoch_us(created_at) // 900000000) * 900) AS time_block,
       CASE WHEN count(is_charging) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE is_charging) > count(*) FILTER (WHERE NOT is_charging) END AS is_charging
FROM vehicle_event
WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
GROUP BY 1, 2
